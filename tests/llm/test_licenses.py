"""Tests for license detection against a brute-force sliding-window search."""

import random
import re

import pytest

from daybook.llm import corpus, licenses, queries
from daybook.llm.license_texts import TEMPLATES
from daybook.llm.licenses import MIN_SIMILARITY, band_count, find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.frames import read_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[start : start + 3]) for start in range(len(words) - 2)]


def compute_max_containment(text, template):
    doc_shingles = shingles(text)
    template_shingles = set(shingles(template))
    window_size = len(shingles(template)) * 100 // 80
    return max(
        len(template_shingles.intersection(doc_shingles[start : start + window_size]))
        for start in range(len(doc_shingles) + 1)
    ) / len(template_shingles)


def test_band_count_bounds_false_negative_rate():
    for rows_per_band, similarity in MIN_SIMILARITY.items():
        assert (1 - similarity**rows_per_band) ** band_count(
            rows_per_band, 1e-4
        ) <= 1e-4


def test_detects_each_license_without_matching_similar_licenses(spark):
    texts = [
        f"{generate_text(n, n)}\n# {text.upper()}\n{generate_text(n, 7 * n % 30)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = collect_by_doc_id(find_licenses(documents(spark, texts)))
    assert [actual[n]["licenses"] for n in range(len(texts))] == [
        [name] for name, _ in TEMPLATES
    ]


def test_result_is_unchanged_when_templates_exceed_scan_and_broadcast_limits(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [f"{generate_text(n, n)} {text}" for n, (_, text) in enumerate(TEMPLATES)],
    )
    expected = collect_by_doc_id(find_licenses(docs_df))
    # This limit puts the two BSD licenses in separate scans; the longer one must still take precedence.
    monkeypatch.setattr(licenses, "CHARACTERS_PER_SCAN", 1600)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 10)
    assert collect_by_doc_id(find_licenses(docs_df)) == expected


def test_edited_notices_match_brute_force_across_lengths_and_offsets(spark):
    rng = random.Random(0)
    templates = [
        (f"made-up-{length}", generate_text(-length, length, 10**6))
        for length in (3, 4, 7, 12, 18, 25, 40, 90, 200)
    ]
    cases = []
    for offset in range(40):
        for name, template in templates:
            words = template.split()
            for _ in range(rng.randrange(len(words) // 10 + 2)):
                index = rng.randrange(len(words))
                words[index : index + rng.randrange(2)] = ["other"]
            text = f"{generate_text(offset, offset)} {' '.join(words)} {generate_text(offset, rng.randrange(3) * 9)}"
            cases.append((text, name, compute_max_containment(text, template)))
    actual = collect_by_doc_id(
        find_licenses(documents(spark, [text for text, _, _ in cases]), templates)
    )
    assert 100 < sum(containment >= 0.8 for _, _, containment in cases) < 300
    for doc_id, (_, name, containment) in enumerate(cases):
        notices = [
            (notice["license"], notice["containment"])
            for notice in actual[doc_id]["notices"]
        ]
        assert notices == [(name, containment)] * (containment >= 0.8)


def test_ignores_scattered_shingles_and_reports_multiple_notices(spark):
    texts = [
        f"under the MIT {generate_text(0, 20)} the MIT License",
        "Under the MIT license. All rights reserved.",
    ]
    actual = collect_by_doc_id(find_licenses(documents(spark, texts)))
    assert actual[0]["licenses"] == []
    assert [(notice["start"], notice["end"]) for notice in actual[1]["notices"]] == [
        (4, 7),
        (0, 4),
    ]


def test_sample_licenses_match_brute_force(spark, sample_dir):
    actual = collect_by_doc_id(queries.license_notices(spark, sample_dir))
    template_shingles = {text: set(shingles(text)) for _, text in TEMPLATES}
    for doc in read_rows(sample_dir, "documents"):
        doc_shingles = set(shingles(doc["text"]))
        expected = {
            name
            for name, text in TEMPLATES
            if doc_shingles & template_shingles[text]
            and compute_max_containment(doc["text"], text) >= 0.8
        }
        assert actual[doc["doc_id"]]["licenses"] == ",".join(sorted(expected))


def test_edge_case_rows_and_empty_table(spark):
    docs_df = create_edge_case_documents(spark)
    actual = collect_by_doc_id(
        find_licenses(
            docs_df, [("made-up", EDGE_CASE_TEXTS[4][-100:]), ("too-short", "last")]
        )
    )
    assert {doc_id: row["licenses"] for doc_id, row in actual.items()} == dict.fromkeys(
        EDGE_CASE_TEXTS, []
    ) | {4: ["made-up"]}
    assert find_licenses(create_empty_documents(spark)).isEmpty()
    with pytest.raises(ValueError):
        find_licenses(docs_df, [])
