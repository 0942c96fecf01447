"""Deduplicate and upsert records by key, including records that arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from daybook.functions.sql import Sql, columns

# SQL templates for combining an existing value with an incoming one.
ADD = "{old} + {new}"
UNION = "array_union({old}, {new})"


def get_latest_per_key(
    records: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    **totals: Sql,
) -> DataFrame:
    """Return ``order_cols`` and ``value_cols`` of each key's latest record, plus ``totals`` over all its records."""
    latest_expr = f"max_by(struct({', '.join([*order_cols, *value_cols])}), struct({', '.join(order_cols)}))"
    return (
        records.groupBy(key)
        .agg(*columns(newest=latest_expr, **totals))
        .selectExpr(key, "newest.*", *totals)
    )


@dataclass(frozen=True)
class MergeRule:
    """Upsert rule for an existing row and an incoming row with the same keys.

    Columns listed in ``combine`` are computed from both rows. All other values, including nulls, come
    from the latest row according to ``newest_by``. Ties go to the incoming row.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    combine: Mapping[str, Sql] = field(default_factory=dict)

    def __call__(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Merge two DataFrames. Both must have the same columns and at most one row per key."""
        old_df = existing_df.selectExpr(*self.keys, "struct(*) AS old")
        new_df = incoming_df.selectExpr(*self.keys, "struct(*) AS new")
        old_version, new_version = (
            ", ".join(f"{side}.{name}" for name in self.newest_by)
            for side in ("old", "new")
        )
        keep_old_expr = f"new IS NULL OR old IS NOT NULL AND struct({old_version}) > struct({new_version}) AS old_wins"
        joined_df = old_df.join(new_df, list(self.keys), "full").selectExpr(
            "old", "new", keep_old_expr
        )
        return joined_df.selectExpr(
            *[f"{self._merged(name)} AS {name}" for name in incoming_df.columns]
        )

    def _merged(self, column: str) -> Sql:
        latest_expr = f"if(old_wins, old.{column}, new.{column})"
        if column not in self.combine:
            return latest_expr
        combined_expr = self.combine[column].format(
            old=f"old.{column}", new=f"new.{column}"
        )
        return f"if(old IS NULL OR new IS NULL, {latest_expr}, {combined_expr})"
