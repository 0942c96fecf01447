"""Helpers for working with snapshot dates.

The date DataFrames have at most one row per calendar day, regardless of snapshot size, so they are
safe to sort in a single task, broadcast and collect.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from daybook.functions.sql import Sql, array


def explode_dates(dates: Sequence[date]) -> Sql:
    """Build a ``process_date`` expression that explodes each row into one row per distinct date."""
    date_array = array(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))
    return f"explode(cast({date_array} AS array<date>)) AS process_date"


def create_dates_df(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Create a DataFrame with one row per distinct date."""
    return spark.sql(f"SELECT {explode_dates(dates)}")


def with_date_placeholders(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add a placeholder row of nulls for each date, so dates without data still appear in aggregations."""
    return (
        df.unionByName(
            create_dates_df(df.sparkSession, dates), allowMissingColumns=True
        )
        if dates
        else df
    )


def list_dates(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct ``process_date`` values in ascending order."""
    return sorted(
        row.process_date
        for row in snapshots_df.select("process_date").distinct().collect()
    )


def split_backfill_and_latest(
    snapshots_df: DataFrame,
) -> list[tuple[DataFrame, list[date]]]:
    """Return (snapshots, dates) batches for an initial load: a backfill of all earlier dates, then the latest."""
    dates = list_dates(snapshots_df)
    return [
        (snapshots_df.filter(col("process_date").isin(batch)), batch)
        for batch in (dates[:-1], dates[-1:])
    ]


def with_calendar(df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Add ``snapshot_no``, ``previous_date`` and ``next_date`` based on the dates in ``snapshots_df``.

    Days without a snapshot are skipped, so the dates on either side of a gap count as consecutive.
    """
    calendar_df = (
        snapshots_df.select("process_date")
        .distinct()
        .selectExpr(
            "process_date",
            "row_number() OVER (ORDER BY process_date) AS snapshot_no",
            "lag(process_date) OVER (ORDER BY process_date) AS previous_date",
            "lead(process_date) OVER (ORDER BY process_date) AS next_date",
        )
    )
    return df.join(broadcast(calendar_df), "process_date")
