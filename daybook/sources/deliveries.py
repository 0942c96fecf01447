"""Read delivered text files as numbered lines, so rejected lines can be traced to their source file and position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.sql import alias_exprs
from daybook.functions.times import epoch_to_timestamp
from daybook.sources.listing import FILE_NAME, FILE_PATH, file_uri_filter


def read_delivered_lines(
    spark: SparkSession, folder: str, uris: Sequence[str], above: int = 0
) -> DataFrame:
    """Read all lines of the given files in ``folder`` into the ``power_csv_lines`` schema.

    ``line_id`` starts at ``above + 1``, ordered by file arrival time (reported in UTC) and then by position in the
    file. Large files are read in splits, and only the per-split line counts are sorted in a single task.
    """
    split_keys = ["arrived", "path", "split_start"]
    lines_df = (
        spark.read.text(folder, lineSep="\n")
        .filter(file_uri_filter(uris))
        .selectExpr(
            *alias_exprs(arrived="_metadata.file_modification_time", path=FILE_PATH),
            "_metadata.file_block_start AS split_start",
            r"regexp_replace(value, '\r\\z', '') AS line",
        )
    )
    offset_exprs = alias_exprs(
        in_delivery=f"sum(count) OVER (ORDER BY {', '.join(split_keys)}) - count",
        in_file="sum(count) OVER (PARTITION BY path ORDER BY split_start) - count",
    )
    return (
        lines_df.selectExpr("*", "monotonically_increasing_id() AS read_as")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(split_keys)} ORDER BY read_as) AS in_split",
        )
        .join(
            lines_df.groupBy(*split_keys)
            .count()
            .selectExpr(*split_keys, *offset_exprs),
            split_keys,
        )
        .selectExpr(
            *alias_exprs(
                line_id=f"{above:d} + in_delivery + in_split",
                file_name=FILE_NAME,
                line_no="in_file + in_split",
            ),
            *alias_exprs(
                received_at=epoch_to_timestamp("SECOND", "unix_seconds(arrived)"),
                line="line",
            ),
        )
    )
