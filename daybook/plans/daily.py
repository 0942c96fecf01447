"""The daily pipeline: ingest all three sources into bronze, then publish their reports to silver."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, from_json, lit

from daybook.plans.landing import LANDINGS
from daybook.plans.publishing import headline_columns, publish_reports, find_stale_dates
from daybook.session import run_in_parallel
from daybook.sources.filesystem import Folder
from daybook.sources.lake import Lake

SOURCES = tuple(LANDINGS)

log = logging.getLogger(__name__)


def run_source(
    lake: Lake, source: str, input_df: DataFrame, dates: Sequence[date]
) -> None:
    """Run one source through bronze and silver, overwriting only the partitions for ``dates``.

    ``input_df`` is the readings table for ``db``, the archives for ``file`` and the pages for ``web``.
    """
    LANDINGS[source](lake, input_df, dates)
    publish_reports(lake, source, dates)


@dataclass
class DailyRun:
    """The daily pipeline for all sources. ``inputs`` maps each source to a reader, called on every ingestion attempt.

    Progress is tracked only in the lake, so runs are idempotent: rerunning resumes an interrupted run
    and is a no-op for a completed one. Each step is tried up to ``attempts`` times in total, after
    which the run fails without writing a success marker.
    """

    lake: Lake
    inputs: Mapping[str, Callable[[], DataFrame]]
    attempts: int = 3
    retry_seconds: float = 10

    def run(self, dates: Sequence[date], extract_again: bool = False) -> None:
        """Run all pending steps for ``dates``. With ``extract_again``, also overwrite their existing snapshots."""
        self.lake.create_areas()
        self._stage(
            self.land,
            lambda source: (
                list(dates) if extract_again else self._unlanded(source, dates)
            ),
        )
        self._stage(
            self.publish, lambda source: find_stale_dates(self.lake, source, dates)
        )
        for day in dates:
            self._record_success(day)

    def land(self, source: str, dates: Sequence[date]) -> None:
        LANDINGS[source](self.lake, self.inputs[source](), dates)

    def publish(self, source: str, dates: Sequence[date]) -> None:
        publish_reports(self.lake, source, dates)

    def _unlanded(self, source: str, dates: Sequence[date]) -> list[date]:
        return sorted(set(dates) - set(self.lake.bronze(source).dates()))

    def _stage(
        self,
        step: Callable[[str, Sequence[date]], None],
        get_pending: Callable[[str], list[date]],
    ) -> None:
        """Run ``step`` for all sources in parallel and wait for them to finish, raising if any fails."""
        run_in_parallel(
            self.lake.spark,
            [partial(self._attempt, step, source, get_pending) for source in SOURCES],
        )

    def _attempt(
        self,
        step: Callable[[str, Sequence[date]], None],
        source: str,
        get_pending: Callable[[str], list[date]],
    ) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                if dates := get_pending(source):
                    step(source, dates)
                return
            except Exception as error:
                log.warning(
                    "attempt %d to %s source %s failed: %s",
                    attempt,
                    step.__name__,
                    source,
                    error,
                )
                if attempt == self.attempts:
                    raise
                time.sleep(self.retry_seconds)

    def _record_success(self, day: date) -> None:
        if not has_succeeded(self.lake, day):
            payload = json.dumps({"process_date": str(day), "run_id": self.lake.run_id})
            Folder(self.lake.spark, self.lake.root).publish_text(
                _success_marker_path(self.lake, day), payload
            )
            log.info("all reports of %s are published", day)


def _success_marker_path(lake: Lake, day: date) -> str:
    landings = (
        f"{source}{lake.bronze(source).landings([day]).get(str(day), 0)}"
        for source in SOURCES
    )
    return f"runs/{day}/{'-'.join(landings)}.json"


def has_succeeded(lake: Lake, day: date) -> bool:
    """Return whether the date's current snapshots have a success marker. Re-ingesting a snapshot invalidates it."""
    return Folder(lake.spark, lake.root).exists(_success_marker_path(lake, day))


def summarize_run(
    lake: Lake, dates: Sequence[date] | None = None, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return the bronze record count and the stored report's key metrics for each date and source."""
    bronze_dfs = [
        lake.bronze(name).read(dates).selectExpr("process_date", f"'{name}' AS source")
        for name in sources
    ]
    counts = (
        reduce(DataFrame.unionByName, bronze_dfs)
        .groupBy("process_date", "source")
        .count()
    )
    report_dfs = [
        lake.silver(name)
        .read(dates)
        .selectExpr("process_date", f"'{name}' AS source", *headline_columns(name))
        for name in sources
    ]
    # Safe to broadcast: both sides have one row per date and source.
    joined_df = reduce(DataFrame.unionByName, report_dfs).join(
        broadcast(counts), ["process_date", "source"], "left"
    )
    return joined_df.selectExpr(
        "process_date",
        "source",
        "coalesce(count, 0) AS bronze_records",
        "reported_records",
        "sections",
        "headline",
    )


def get_output_lineage(lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Return the record count for each stored date, source and layer, and the id of the run that wrote it."""
    run_id_by_partition = {
        f"{layer}/{source}/{day}": run_id
        for source in SOURCES
        for layer, table in (
            ("bronze", lake.bronze(source)),
            ("silver", lake.silver(source)),
        )
        for day, run_id in table.last_commit().written_by.items()
    }
    run_ids = from_json(lit(json.dumps(run_id_by_partition)), "map<string, string>")
    layer_cols = [
        col("bronze_records").alias("bronze"),
        col("reported_records").alias("silver"),
    ]
    return (
        summarize_run(lake, dates)
        .unpivot(["process_date", "source"], layer_cols, "layer", "records")
        .withColumn(
            "written_by", run_ids[concat_ws("/", "layer", "source", "process_date")]
        )
    )
