"""Parse snapshots stored as plain text at ``<source>/<date>/<name>``, with no declared schema or format.

JSON array and TSV files are not splittable, so each is read as a single row by one task.
JSON Lines files are read in splits. All parsing happens in the JVM. Each record is a map from field name
to variant, which preserves the distinction between missing fields, nulls, numbers and strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.delimited import split_fields, split_rows, unquote
from daybook.functions.json_values import parse_strict_json
from daybook.functions.numbers import full_match
from daybook.functions.sql import Sql, columns, literal, alias_exprs
from daybook.operators.layout import block_filter_pushdown
from daybook.sources.listing import (
    FILE_NAME,
    FILE_PATH,
    FILE_URI,
    FOLDER_DATE,
    file_uri_filter,
    list_files,
)

FORMATS = ("json_array", "json_lines", "tsv")

# A column whose name is all digits is the row index of an earlier export.
INDEX_COLUMN_PATTERN = "[0-9]+"

_NOT_BLANK = r"RLIKE '[^ \t\r]'"


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, which JSON allows but variants reject by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def detect_format(content: Sql) -> Sql:
    """Detect the format (one of ``FORMATS`` or 'empty') from the first non-whitespace character."""
    first_char = rf"regexp_extract(coalesce({content}, ''), '[^ \t\r\n]', 0)"
    return f"coalesce(map('', 'empty', '[', 'json_array', '{{', 'json_lines')[{first_char}], 'tsv')"


def _parse_json_lines(content: Sql) -> Sql:
    lines = rf"filter(split({content}, '\n'), line -> line {_NOT_BLANK})"
    return f"transform({lines}, line -> {parse_strict_json('line', is_list=False)})"


def _with_tsv_records(files_df: DataFrame) -> DataFrame:
    """Add a ``tsv_records`` column with each TSV file's rows, excluding the header and the index column.

    Empty or missing cells become null. For duplicate column names, the first occurrence is used.
    """
    rows = split_rows("content", "\t")
    fields = split_fields("line", "\t")
    cells = f"transform({rows}, line -> transform({fields}, cell -> {unquote('cell')}))"
    values = "transform(positions, position -> cast(nullif(get(line, position), '') AS variant))"
    records = f"transform(slice(cells, 2, size(cells)), line -> map_from_arrays(names, {values}))"
    return (
        files_df.selectExpr("*", f"if(format = 'tsv', {cells}, NULL) AS cells")
        .selectExpr(
            "*",
            "slice(cells[0], 2, array_size(cells[0])) AS header",
            "array_distinct(header) AS names",
        )
        .selectExpr(
            "*",
            "transform(names, name -> int(array_position(header, name))) AS positions",
        )
        .selectExpr(*files_df.columns, f"{records} AS tsv_records")
    )


def parse_files(files_df: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Add each file's detected ``format`` and either its parsed ``records`` or a failure ``reason``.

    Files whose format is not in ``formats`` are also treated as unreadable.
    """
    _allow_duplicate_keys(files_df.sparkSession)
    records_expr = f"""CASE format
        WHEN 'json_array' THEN {parse_strict_json("content", is_list=True)}
        WHEN 'json_lines' THEN {_parse_json_lines("content")}
        WHEN 'tsv' THEN tsv_records END"""
    reason_expr = f"""CASE
        WHEN format = 'empty' THEN 'empty_file'
        WHEN format NOT IN ({", ".join(map(literal, formats))}) THEN 'unexpected_format'
        WHEN found IS NULL OR exists(found, record -> record IS NULL) THEN 'malformed_json' END"""
    with_format_df = files_df.selectExpr("*", f"{detect_format('content')} AS format")
    parsed_df = _with_tsv_records(with_format_df).selectExpr(
        "* EXCEPT (tsv_records)", f"{records_expr} AS found"
    )
    return (
        block_filter_pushdown(parsed_df, ["format", "found"])
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr("* EXCEPT (found)", "if(reason IS NULL, found, NULL) AS records")
    )


class StoredFiles:
    """Reader for one source's files across a set of date directories."""

    def __init__(
        self, spark: SparkSession, source: str, folders: Sequence[str]
    ) -> None:
        _allow_duplicate_keys(spark)
        self._listed = list_files(spark, folders)
        self._whole = spark.read.load(list(folders), "binaryFile")
        self._lines = spark.read.text(list(folders), lineSep="\n").filter(
            f"value {_NOT_BLANK}"
        )
        self._names = alias_exprs(
            file_id=f"try_cast(regexp_extract({FILE_NAME}, '-(-?[0-9]+)') AS bigint)",
            source=literal(source),
            process_date=FOLDER_DATE,
            object_key=f"concat_ws('/', {literal(source)}, {FOLDER_DATE}, {FILE_NAME})",
        )

    def names(self) -> DataFrame:
        """Return one metadata row per file. ``file_id`` is the number in a name such as ``data-17.json``, if any."""
        return self._listed.selectExpr(*self._names)

    def records(self, formats: Sequence[str] = FORMATS) -> DataFrame:
        """Return one row per ``record`` in readable files, and one row with a ``reason`` per unreadable file.

        ``record_no`` is the 1-based position for whole-file reads, 0 for JSON Lines and null for unreadable files, which
        keep their ``content`` if read whole. Records are not shuffled; only per-file validation results are collected.
        """
        valid_uris, malformed_uris = (
            self._judge_json_lines() if "json_lines" in formats else ([], [])
        )
        json_lines_df = self._lines.filter(file_uri_filter(valid_uris)).selectExpr(
            *alias_exprs(
                path=FILE_PATH,
                record=parse_strict_json("value", is_list=False),
                record_no="0L",
            )
        )
        other_files_df = self._whole.filter(
            f"NOT {file_uri_filter(valid_uris + malformed_uris)}"
        ).selectExpr("path", "string(content) AS content")
        other_records_df = (
            parse_files(other_files_df, formats)
            .selectExpr(
                "path",
                "reason",
                "if(reason IS NULL, NULL, content) AS content",
                "records",
            )
            .selectExpr(
                "* EXCEPT (records)",
                "posexplode(coalesce(records, array(NULL))) AS (position, record)",
            )
            .selectExpr(
                "* EXCEPT (position)",
                "if(reason IS NULL, position + 1L, NULL) AS record_no",
            )
        )
        reason_expr = f"if({file_uri_filter(malformed_uris, 'uri')}, 'malformed_json', reason) AS reason"
        skipped_df = self._listed.selectExpr("path", reason_expr).filter(
            "reason IS NOT NULL"
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [json_lines_df, other_records_df, skipped_df],
        )
        return combined_df.selectExpr(*self._names, "* EXCEPT (path)")

    def _judge_json_lines(self) -> tuple[list[str], list[str]]:
        """Return the URIs of valid JSON Lines files and the URIs of those with at least one malformed line."""
        lines_df = self._lines.selectExpr(
            *alias_exprs(
                uri=FILE_URI,
                place="struct(_metadata.file_block_start, monotonically_increasing_id())",
            ),
            f"{detect_format('value')} = 'json_lines' AS opens_record",
            f"opens_record AND {parse_strict_json('value', is_list=False)} IS NOT NULL AS is_record",
        )
        files_df = lines_df.groupBy("uri").agg(
            *columns(is_lines="min_by(opens_record, place)", sound="every(is_record)")
        )
        results = files_df.filter("is_lines").collect()
        return [row.uri for row in results if row.sound], [
            row.uri for row in results if not row.sound
        ]


def field(name: str) -> Sql:
    """Return an expression for a field of a ``StoredFiles.records`` row as a variant, or null if it is missing."""
    return f"record[{literal(name)}]"


def summarize_file_formats(files_df: DataFrame) -> DataFrame:
    """Return each file's detected format, whether it is readable and, if so, its record count."""
    summary_exprs = alias_exprs(
        readable="reason IS NULL", records="bigint(array_size(records))"
    )
    return parse_files(files_df).selectExpr(
        "file_id", "source", "process_date", "format", *summary_exprs
    )


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Profile the fields observed per source and date, to detect schema drift and leftover index columns.

    ``present`` counts the records that contain a field and ``filled`` those where it is non-null.
    ``dropped`` flags the fields that cleaning removes from repository records.
    """
    group_keys = ["source", "process_date", "field"]
    return (
        parse_files(files_df)
        .selectExpr("*", "explode_outer(records) AS record")
        .selectExpr(
            "file_id",
            "source",
            "process_date",
            "record",
            "explode(array_distinct(map_keys(record))) AS field",
        )
        .selectExpr("*", "record[field] AS value")
        .groupBy(*group_keys, "file_id")
        .agg(
            *columns(
                present="count(*)",
                filled="count(value) - count_if(is_variant_null(value))",
            )
        )
        .groupBy(*group_keys)
        .agg(*columns(files="count(*)", present="sum(present)", filled="sum(filled)"))
        .selectExpr(
            "*",
            f"source = 'web' AND {full_match('field', INDEX_COLUMN_PATTERN)} AS dropped",
        )
    )
