"""Export the current snapshots and reports as plain JSON, for tools that cannot read the lake's commit metadata::

    <folder>/bronze/<source>/<date>/part-00000.json   JSON Lines, split into part files as needed
    <folder>/silver/<source>/<date>/data.json         the report

File names are deterministic, so re-exporting a date overwrites its files without deleting any. Part files are
overwritten in place and ``data.json`` is written last; consumers should wait for the job to finish before reading.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from daybook.functions.numbers import is_finite
from daybook.functions.sql import columns, literal, alias_exprs
from daybook.operators.dates import create_dates_df
from daybook.plans.daily import SOURCES
from daybook.plans.landing import name_at_source
from daybook.plans.publishing import headline_columns, find_stale_dates
from daybook.schemas import SOURCE_FIELDS
from daybook.session import run_in_parallel
from daybook.sources.filesystem import Folder
from daybook.sources.formats import JSON_WRITE_OPTIONS
from daybook.sources.lake import Lake
from daybook.sources.listing import FILE_PATH, FOLDER_DATE
from daybook.sources.stored_table import DataNotFoundError

_PART_FILE_TEMPLATE = "part-%05d.json"


def _write_lines(lines: DataFrame, target: Folder) -> None:
    """Write each ``line`` to its ``file`` under ``target`` from the executors. A null line only creates the file.

    A retried task overwrites the same files from the beginning.
    """
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri.removeprefix("file:"))
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for name, file_rows in groupby(rows, itemgetter(0)):
            filesystem.create_dir(f"{root}/{name}".rpartition("/")[0])
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                file.writelines(line for _, line in file_rows if line)
            yield pa.record_batch({"file": [name]})

    encoded_df = lines.selectExpr("file", r"binary(concat(line, '\n')) AS line")
    written_df = (
        encoded_df.repartition("file")
        .sortWithinPartitions("file")
        .mapInArrow(write_partition, "file string")
    )
    written_df.write.save(format="noop", mode="append")


def _compute_part_counts(
    records: DataFrame, target: Folder, dates: Sequence[date], records_per_file: int
) -> dict[date, int]:
    """Return the number of part files per date, never fewer than already exist so that all are overwritten."""
    record_counts = dict(records.groupBy("process_date").count().collect())
    part_counts = {}
    for day in dates:
        existing_files = {
            path.rpartition("/")[2] for path in target.glob(f"{day}/*.json")
        }
        part_counts[day] = max(
            math.ceil(record_counts.get(day, 1) / records_per_file), len(existing_files)
        )
        if unexpected_files := existing_files - {
            _PART_FILE_TEMPLATE % part_no for part_no in range(part_counts[day])
        }:
            raise FileExistsError(
                f"{target.path}/{day}/{min(unexpected_files)} is no part of an export"
            )
    return part_counts


def _export_records(
    lake: Lake,
    source: str,
    target: Folder,
    dates: Sequence[date],
    records_per_file: int,
) -> None:
    records = lake.bronze(source).read(dates)
    part_counts = _compute_part_counts(records, target, dates, records_per_file)
    when_clauses = " ".join(
        f"WHEN DATE '{day}' THEN {count}" for day, count in part_counts.items()
    )
    num_parts = f"CASE process_date {when_clauses} END"
    file_expr = (
        f"format_string('%s/{_PART_FILE_TEMPLATE}', string(process_date), part) AS file"
    )
    fields = {
        name_at_source(name): (
            f"if({is_finite(name)}, {name}, NULL)" if dtype == "double" else name
        )
        for name, dtype in SOURCE_FIELDS[source].items()
    }
    lines = records.select(
        "process_date",
        to_json(struct(*columns(**fields)), JSON_WRITE_OPTIONS).alias("line"),
    )
    bucketed_df = lines.selectExpr(
        "*", f"pmod(xxhash64(line, monotonically_increasing_id()), {num_parts}) AS part"
    )
    placeholders = create_dates_df(lake.spark, dates).selectExpr(
        "*", f"explode(sequence(0, {num_parts} - 1)) AS part"
    )
    _write_lines(
        bucketed_df.unionByName(placeholders, allowMissingColumns=True).selectExpr(
            file_expr, "line"
        ),
        target,
    )


def export_json(
    lake: Lake,
    folder: str,
    dates: Sequence[date] | None = None,
    records_per_file: int = 1_000_000,
) -> None:
    """Export ``dates`` (default: all) for every source that has them, leaving other dates and the lake unchanged.

    Customer records use the bank's original column names, and NaN or infinite values become null. Nothing is
    written if no source has a requested date, or if a snapshot's report is missing or stale.
    """
    dates_by_source = {
        source: [
            day for day in lake.bronze(source).dates() if dates is None or day in dates
        ]
        for source in SOURCES
    }
    if missing_dates := set(dates or ()).difference(*dates_by_source.values()):
        raise DataNotFoundError(
            f"{lake.root} holds no snapshot of {min(missing_dates)}"
        )
    for source, source_dates in dates_by_source.items():
        if stale_dates := find_stale_dates(lake, source, source_dates):
            raise DataNotFoundError(
                f"source {source} has no current report of {stale_dates[0]}; refresh it first"
            )

    def export_source(source: str) -> None:
        if source_dates := dates_by_source[source]:
            _export_records(
                lake,
                source,
                Folder(lake.spark, f"{folder}/bronze/{source}"),
                source_dates,
                records_per_file,
            )
            reports = lake.silver(source).read(source_dates)
            lines = reports.selectExpr(
                *alias_exprs(file="concat(process_date, '/data.json')", line="report")
            )
            _write_lines(lines, Folder(lake.spark, f"{folder}/silver/{source}"))

    run_in_parallel(lake.spark, [partial(export_source, source) for source in SOURCES])


def summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return paths, record and null counts, and report metrics per source and date, using only the exported files."""

    def read_lines(layer: str, source: str) -> DataFrame:
        raw_df = spark.read.text(
            Folder(spark, folder).glob(f"{layer}/{source}/*"), pathGlobFilter="*.json"
        )
        return raw_df.selectExpr(
            f"{FILE_PATH} AS path", f"{FOLDER_DATE} AS process_date", "value"
        )

    def summarize_source(source: str) -> DataFrame:
        null_count = "size(filter(map_values(from_json(value, 'map<string, string>')), field -> field IS NULL))"
        agg_exprs = columns(records="count(*)", nulls=f"sum({null_count})")
        counts = read_lines("bronze", source).groupBy("process_date").agg(*agg_exprs)
        select_exprs = alias_exprs(
            source=literal(source),
            process_date="process_date",
            bronze_path=f"concat('bronze/{source}/', process_date)",
            silver_path=f"concat('silver/{source}/', process_date, '/data.json')",
            bronze_records="coalesce(records, 0)",
            null_values="coalesce(nulls, 0)",
        )
        reports = read_lines("silver", source).withColumnRenamed("value", "report")
        return reports.join(counts, "process_date", "left").selectExpr(
            *select_exprs, *headline_columns(source)
        )

    return reduce(DataFrame.union, map(summarize_source, SOURCES))
