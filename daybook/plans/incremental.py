"""Load new readings incrementally instead of copying the full table every day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.functions.sql import columns
from daybook.power.readings import with_month_start
from daybook.schemas import READING
from daybook.sources.lake import Lake
from daybook.sources.stored_table import StoredTable


def increments_table(lake: Lake) -> StoredTable:
    """Return the incremental bronze readings table, with one partition per run that found new rows."""
    schema = {"run_no": "int", **READING}
    return StoredTable(
        lake.spark,
        lake.path("bronze/db_increments"),
        partition_by="run_no",
        schema=schema,
    )


def land_new_readings(lake: Lake, source_df: DataFrame) -> None:
    """Append the rows whose id is above the high-water mark, regardless of their timestamp.

    The high-water mark is committed together with the rows, so an interrupted or repeated run creates no
    duplicates. The upper bound is captured before the copy, so rows inserted meanwhile are picked up by the
    next run. Both bounds are pushed down to the source.
    """
    table = increments_table(lake)
    progress = table.last_commit().progress
    run_no = progress.get("run_no", 0) + 1
    new_df = (
        source_df.filter(col("id") > progress["last_id"])
        if "last_id" in progress
        else source_df
    )
    last_id = new_df.agg(F.max("id")).first()[0]
    watermark = {} if last_id is None else {"last_id": last_id}
    table.append(
        new_df.filter(col("id") <= last_id).withColumn("run_no", lit(run_no)),
        run_no=run_no,
        **watermark,
    )


def summarize_increments(lake: Lake) -> DataFrame:
    """Summarize loaded readings by run and calendar month. Old months in a recent run indicate late-arriving data."""
    agg_exprs = columns(
        readings="count(*)",
        first_id="min(id)",
        last_id="max(id)",
        zone1_kwh="sum(cast(power_consumption_zone1 AS decimal(18, 5)))",
    )
    return (
        with_month_start(increments_table(lake).read())
        .groupBy("run_no", "month_start")
        .agg(*agg_exprs)
    )
