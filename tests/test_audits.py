"""Test rejected input counts against the reference parsers."""

from collections import Counter

from daybook.plans.queries import delivery_rejections
from tests.support import plain
from tests.support.frames import read_rows, collect_rows


def test_rejection_counts_match_reference(spark, data_dir):
    lines = [
        line for line in read_rows(data_dir, "power_csv_lines") if line["line_no"] != 1
    ]
    archives, pages, files = (
        read_rows(data_dir, name)
        for name in ("bank_archives", "listing_pages", "bronze_files")
    )
    items = [
        *[
            (
                "meter_line",
                line["received_at"].date(),
                bool(plain.parse_valid_lines([line])),
            )
            for line in lines
        ],
        *[
            (
                "archive",
                archive["process_date"],
                plain.read_archive(archive)[0] == "landed",
            )
            for archive in archives
        ],
        *[("page", page["fetched_at"].date(), plain.succeeded(page)) for page in pages],
        *[
            ("stored_file", file["process_date"], plain.parse_file(file)[1] is not None)
            for file in files
        ],
    ]
    delivered_counts = Counter(item[:2] for item in items)
    rejected_counts = Counter()
    for row in collect_rows(delivery_rejections(spark, data_dir)):
        rejected_counts[row["kind"], row["process_date"]] += row["rejected"]
        assert row["delivered"] == delivered_counts[row["kind"], row["process_date"]]
    assert rejected_counts == Counter(
        (kind, day) for kind, day, is_valid in items if not is_valid
    )
