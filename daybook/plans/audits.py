"""Data quality audits of the raw inputs: rejected records and duplicate uploads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from daybook.bank.records import CSV_MEMBER
from daybook.functions.sql import Sql, columns, literal, alias_exprs
from daybook.power.csv_lines import validate_lines
from daybook.sources.archives import validate_archives
from daybook.sources.stored_files import parse_files
from daybook.web.extraction import validate_fetches


def summarize_rejections(
    lines: DataFrame, archives: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Count rejected items by input kind, date and reason, alongside the total delivered.

    This surfaces upstream format changes before they show up as missing data in a report.
    """
    validated = {
        "meter_line": validate_lines(lines).selectExpr(
            "date(received_at) AS process_date", "reason"
        ),
        "archive": validate_archives(
            archives.select("process_date", "content"), CSV_MEMBER
        ),
        "page": validate_fetches(pages),
        "stored_file": parse_files(files),
    }
    result_dfs = [
        df.selectExpr(f"{literal(kind)} AS kind", "process_date", "reason")
        for kind, df in validated.items()
    ]
    return (
        reduce(DataFrame.unionByName, result_dfs)
        .groupBy("kind", "process_date", "reason")
        .agg(*columns(rejected="count(*)"))
        .selectExpr(
            "*", "sum(rejected) OVER (PARTITION BY kind, process_date) AS delivered"
        )
        .filter("reason IS NOT NULL")
    )


def find_duplicate_uploads(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Find uploads with identical content within a snapshot, with their number of ``copies`` and lowest id.

    Reports count every record, so each duplicate inflates that day's totals. Only content hashes are shuffled.
    """

    def hash_uploads(
        uploads: DataFrame, kind: str, source: Sql, upload_id: Sql
    ) -> DataFrame:
        return uploads.filter("octet_length(content) > 0").selectExpr(
            *alias_exprs(
                kind=literal(kind),
                source=source,
                process_date="process_date",
                upload_id=upload_id,
            ),
            *alias_exprs(
                sha256="sha2(content, 256)", bytes="bigint(octet_length(content))"
            ),
        )

    return (
        hash_uploads(archives, "archive", "'file'", "archive_id")
        .unionByName(hash_uploads(files, "stored_file", "source", "file_id"))
        .groupBy("kind", "source", "process_date", "sha256", "bytes")
        .agg(*columns(copies="count(*)", first_id="min(upload_id)"))
        .filter("copies > 1")
    )
