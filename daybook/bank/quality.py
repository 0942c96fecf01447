"""Data quality checks for customer snapshots: column profiling and drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from daybook.bank.figures import replace_nan_with_null
from daybook.functions.sql import Sql, array, columns, literal, struct
from daybook.operators.quantiles import quantile_position, get_values_at_positions
from daybook.schemas import CUSTOMER

DRIFT_MEASURES = ("credit_score", "age", "balance", "estimated_salary")


def profile_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of each column per day.

    For string columns, min and max refer to length. Pre-aggregating by value distributes a column's
    distinct values across the cluster and shuffles frequent values only once per task.
    """

    def build_value_struct(col_name: str) -> Sql:
        typed_fields = {
            f"as_{dtype}": f"{dtype}({col_name if dtype == CUSTOMER[col_name] else 'NULL'})"
            for dtype in CUSTOMER.values()
        }
        return struct(column_name=literal(col_name), **typed_fields)

    unpivoted = replace_nan_with_null(snapshots).selectExpr(
        "process_date", f"inline({array(map(build_value_struct, CUSTOMER))})"
    )
    agg_exprs = columns(
        records="sum(count)",
        null_count="sum(if(size IS NULL, count, 0))",
        distinct_count="count(size)",
        lowest="min(size)",
        highest="max(size)",
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .selectExpr(
            "*", "coalesce(double(as_bigint), as_double, length(as_string)) AS size"
        )
        .groupBy("process_date", "column_name")
        .agg(*agg_exprs)
    )


def _unpivot_drift_measures(snapshots: DataFrame) -> DataFrame:
    """Unpivot to one row per record and drift measure, dropping rows where ``amount`` is null or NaN."""
    measure_cols = columns(**{name: f"double({name})" for name in DRIFT_MEASURES})
    return snapshots.unpivot("process_date", measure_cols, "measure", "amount").dropna(
        subset="amount"
    )


def compute_snapshot_drift(snapshots: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the daily population stability index (PSI) of each measure against the first snapshot.

    Bin edges are the first snapshot's exact quantiles. Each bin count is smoothed by adding 0.5, so
    that an empty bin does not make the PSI infinite.
    """
    baseline_date = snapshots.agg(F.min("process_date")).first()[0]
    is_baseline = col("process_date") == lit(baseline_date)
    positions = [quantile_position(index, num_bins) for index in range(1, num_bins)]
    cut_points = get_values_at_positions(
        _unpivot_drift_measures(snapshots.filter(is_baseline)),
        ["measure"],
        "amount",
        positions,
    )
    # Safe to broadcast: one row per measure.
    bin_edges = cut_points.groupBy("measure").agg(*columns(cuts="collect_set(value)"))

    bin_expr = " + ".join(
        f"if(get(cuts, {index}) < amount, 1, 0)" for index in range(len(positions))
    )
    bin_counts = array(f"count_if(bin = {index})" for index in range(num_bins))
    psi_terms = (
        "zip_with(shares, baseline, (share, base) -> (share - base) * ln(share / base))"
    )
    return (
        _unpivot_drift_measures(snapshots)
        .join(broadcast(bin_edges), "measure")
        .selectExpr(
            "process_date", "measure", "size(cuts) + 1 AS bins", f"{bin_expr} AS bin"
        )
        .groupBy("process_date", "measure", "bins")
        .agg(*columns(value_count="count(*)", counts=bin_counts))
        .selectExpr(
            "*",
            "transform(slice(counts, 1, bins), n -> (n + 0.5D) / (value_count + 0.5D * bins)) AS shares",
        )
        .selectExpr(
            "*", "min_by(shares, process_date) OVER (PARTITION BY measure) AS baseline"
        )
        .filter(~is_baseline)
        .selectExpr(
            "process_date",
            "measure",
            "value_count",
            "bins",
            f"aggregate({psi_terms}, 0D, (a, b) -> a + b) AS psi",
        )
    )
