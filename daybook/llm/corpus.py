"""Document table transformations shared by several operators. All are plain DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from daybook.functions.sql import Sql, columns
from daybook.session import checkpoint, new_workspace_path

# Broadcast threshold. With an id and one or two numeric columns per row, this is tens of megabytes.
BROADCAST_ROWS = 2_000_000

_ID_COLUMNS = ("doc_id",)


def quoted(name: str) -> Sql:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared workspace. Unlike a checkpoint, this is compressed."""
    path = new_workspace_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, then hint a broadcast join if small or a sort-merge join otherwise."""
    narrow = checkpoint(narrow)
    return narrow.hint("broadcast" if narrow.count() <= BROADCAST_ROWS else "merge")


def only(
    docs_df: DataFrame, ids: DataFrame, key: Sequence[str] = _ID_COLUMNS
) -> DataFrame:
    """Return the documents whose id is in ``ids`` (left semi join)."""
    return _filter_by_id(docs_df, ids, key, "left_semi")


def exclude_ids(
    docs_df: DataFrame, ids: DataFrame, key: Sequence[str] = _ID_COLUMNS
) -> DataFrame:
    """Return the documents whose id is not in ``ids`` (left anti join)."""
    return _filter_by_id(docs_df, ids, key, "left_anti")


def _filter_by_id(
    docs_df: DataFrame, ids: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    return docs_df.join(broadcast_if_small(ids.select(*key)), list(key), how).select(
        *map(quoted, docs_df.columns)
    )


def deduplicate_by_id(
    docs_df: DataFrame, key: Sequence[str] = _ID_COLUMNS
) -> DataFrame:
    """Return one row per id, preserving all columns. This is the first step of every operator.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the row whose text
    sorts last is kept. Finding duplicates reads only the id columns, and only duplicate rows are shuffled.
    """
    docs_df = docs_df.dropna(subset=list(key))
    duplicate_ids_df = docs_df.groupBy(*key).count().filter("count > 1")
    if duplicate_ids_df.isEmpty():
        return docs_df
    agg_exprs = columns(row="max_by(struct(*), struct(text, to_json(struct(*))))")
    return exclude_ids(docs_df, duplicate_ids_df, key).union(
        only(docs_df, duplicate_ids_df, key)
        .groupBy(*key)
        .agg(*agg_exprs)
        .select("row.*")
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id. Null text becomes empty; other columns are not read."""
    return deduplicate_by_id(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")
    )


def with_running_total(
    narrow: DataFrame, order_by: Sequence[str], weight: Sql, name: str
) -> DataFrame:
    """Add the running total of ``weight``, excluding the current row. ``order_by`` must have no ties.

    Rows are summed within range partitions; only one total per partition passes through a single task.
    """
    partitioned_df = checkpoint(
        narrow.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    offsets_df = (
        partitioned_df.groupBy("range_no")
        .agg(*columns(total=f"sum({weight})"))
        .selectExpr(
            "range_no", "sum(total) OVER (ORDER BY range_no) - total AS range_base"
        )
    )
    running_sum = f"sum({weight}) OVER (PARTITION BY range_no ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return partitioned_df.join(broadcast(offsets_df), "range_no").selectExpr(
        *narrow.columns, f"range_base + {running_sum} - ({weight}) AS {name}"
    )
