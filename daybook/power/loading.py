"""Initial load and incremental upserts for the stored readings table.

The table is partitioned by calendar month, so a batch rewrites only the affected partitions. New
ids are derived from line ids, so they need no sequence and are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.sql import alias_exprs
from daybook.functions.times import SQL_TIMESTAMP_FORMAT
from daybook.operators.ranking import first_per_key
from daybook.power.csv_lines import (
    validate_lines,
    flag_duplicate_timestamps,
    rejected_lines,
)
from daybook.power.readings import with_month_start
from daybook.schemas import MEASURES, READING
from daybook.session import cached, run_in_parallel
from daybook.sources.lake import Lake
from daybook.sources.stored_table import StoredTable

_LINEAGE_COLUMNS = ("line_id", "time_text")


def readings_table(lake: Lake) -> StoredTable:
    """Return the readings table, unique by ``datetime``, with commit numbers ``inserted_in`` and ``updated_in``.

    Rows inserted from CSV also carry the source ``line_id`` and the raw timestamp string ``time_text``.
    """
    return lake.table("readings", partition_by="month_start")


def line_quarantine_table(lake: Lake) -> StoredTable:
    """Return the quarantine table, with one row per rejected line, partitioned by month received."""
    return lake.quarantine("meter_lines", partition_by="received_month")


def quarantine_lines(lake: Lake, validated: DataFrame) -> None:
    """Add the rejected lines in ``validated`` to the quarantine table, deduplicating on ``line_id``."""
    rejected = rejected_lines(validated)
    line_quarantine_table(lake).upsert(
        rejected,
        lambda target, source: target.unionByName(source).dropDuplicates(["line_id"]),
    )


def _prepare_initial_load(readings: DataFrame) -> DataFrame:
    return with_month_start(
        readings.selectExpr(
            *READING, *_LINEAGE_COLUMNS, "1 AS inserted_in", "int(NULL) AS updated_in"
        )
    )


def store_readings(lake: Lake, readings: DataFrame) -> None:
    """Create the table from typed readings without a shuffle. Do nothing if it already exists."""
    table = readings_table(lake)
    if not table.exists():
        with_null_lineage = readings.selectExpr(
            *READING, "bigint(NULL) AS line_id", "string(NULL) AS time_text"
        )
        table.replace(_prepare_initial_load(with_null_lineage))


def _assign_ids(lines: DataFrame, above: int) -> tuple[DataFrame, dict[str, int]]:
    """Return valid lines with ids in line order, and the id and line id high-water marks for the next load."""
    min_line_id, max_line_id = lines.selectExpr(
        "coalesce(min(line_id), 1)", "coalesce(max(line_id), 0)"
    ).first()
    with_ids = lines.filter("reason IS NULL").selectExpr(
        "*", f"line_id + {above + 1 - min_line_id} AS id"
    )
    return with_ids, (
        {
            "highest_id": above + 1 + max_line_id - min_line_id,
            "highest_line_id": max_line_id,
        }
        if min_line_id <= max_line_id
        else {}
    )


def seed_readings(
    lake: Lake,
    lines: DataFrame,
    time_formats: Sequence[str] = (SQL_TIMESTAMP_FORMAT,),
    **progress: int,
) -> DataFrame:
    """Run the initial load from CSV lines and return the readings. Timestamps may use any of ``time_formats``.

    Lines are deduplicated by timestamp, keeping the first. Invalid and duplicate lines are quarantined.
    The load is skipped if the table exists. ``progress`` is committed together with the readings.
    """
    table = readings_table(lake)
    if not table.exists():
        with cached(validate_lines(lines, time_formats)) as validated:
            with_ids, high_water_marks = _assign_ids(validated, above=0)
            write_draft = partial(
                table.draft,
                table.clustered(
                    _prepare_initial_load(first_per_key(with_ids, ["datetime"], "id"))
                ),
            )
            draft, _ = run_in_parallel(
                lake.spark,
                [
                    write_draft,
                    partial(
                        quarantine_lines, lake, flag_duplicate_timestamps(validated)
                    ),
                ],
            )
            draft.commit(**high_water_marks, **progress)
    return table.read().selectExpr(*READING)


def merge_readings(
    lake: Lake,
    lines: DataFrame,
    time_formats: Sequence[str] = (SQL_TIMESTAMP_FORMAT,),
    **progress: int,
) -> DataFrame:
    """Upsert CSV lines into the table on ``datetime``, keeping the last line for each timestamp.

    A matched line overwrites all eight measures, including with nulls; an unmatched line is inserted with
    a new id. Returns the full table with each row's ``original_id`` and its ``action`` in this merge.
    """
    table = readings_table(lake)
    commit_number = table.last_commit().number + 1
    highest_id = (
        table.last_commit().progress.get("highest_id")
        or table.read().agg(F.max("id")).first()[0]
        or 0
    )
    lineage = f"struct(id, {', '.join(_LINEAGE_COLUMNS)})"
    measures = f"struct({', '.join(MEASURES)})"

    def merge(target: DataFrame, source: DataFrame) -> DataFrame:
        old = target.selectExpr(
            "datetime",
            "inserted_in",
            "updated_in",
            *alias_exprs(old_origin=lineage, old=measures),
        )
        new = source.selectExpr(
            "datetime", *alias_exprs(new_origin=lineage, new=measures)
        )
        merged = old.join(new, "datetime", "full").selectExpr(
            *[
                f"coalesce(old_origin, new_origin).{name} AS {name}"
                for name in ("id", *_LINEAGE_COLUMNS)
            ],
            "datetime",
            *[f"coalesce(new, old).{name} AS {name}" for name in MEASURES],
            f"coalesce(inserted_in, {commit_number}) AS inserted_in",
            f"if(old != new, {commit_number}, updated_in) AS updated_in",
        )
        return with_month_start(merged)

    with cached(validate_lines(lines, time_formats)) as validated:
        with_ids, high_water_marks = _assign_ids(validated, above=highest_id)
        deduplicated = first_per_key(with_ids, ["datetime"], "id DESC").selectExpr(
            *READING, *_LINEAGE_COLUMNS
        )
        quarantine_lines(lake, validated)
        table.upsert(
            with_month_start(deduplicated), merge, **high_water_marks, **progress
        )

    action = f"CASE {commit_number} WHEN inserted_in THEN 'inserted' WHEN updated_in THEN 'updated' ELSE 'unchanged' END"
    return table.read().selectExpr(
        "datetime",
        "id",
        f"if(inserted_in = {commit_number}, NULL, id) AS original_id",
        *MEASURES,
        f"{action} AS action",
    )
