"""Churn prediction, churn driver analysis and segmentation models for current customers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from daybook.bank.history import get_latest_customers
from daybook.functions.numbers import is_finite
from daybook.functions.sql import array, columns, alias_exprs
from daybook.operators.clustering import cluster
from daybook.session import checkpoint
from daybook.sources.lake import Lake

SEGMENT_FEATURES = ("credit_score", "age", "tenure", "balance", "estimated_salary")
ODDS_FEATURES = (*SEGMENT_FEATURES, "num_of_products", "is_active_member")

# (min, max, default) per numeric churn feature. Null and out-of-range values are imputed with the default.
_FEATURE_BOUNDS_AND_DEFAULTS = {
    "credit_score": (300, 900, 650),
    "age": (16, 110, 40),
    "tenure": (0, 80, 5),
}
# Amounts are unbounded. The asinh transform is roughly linear below these scales and logarithmic above them.
_AMOUNT_SCALES = {"balance": 50_000, "estimated_salary": 50_000}
_CATEGORICAL_FEATURES = ("geography", "gender", "num_of_products", "is_active_member")


def _build_churn_pipeline() -> Pipeline:
    feature_exprs = {
        **{
            f"{name}_input": f"double(if({name} BETWEEN {low} AND {high}, {name}, {default}))"
            for name, (low, high, default) in _FEATURE_BOUNDS_AND_DEFAULTS.items()
        },
        **{
            f"{name}_input": f"if({is_finite(name)}, asinh({name} / {scale}), 1)"
            for name, scale in _AMOUNT_SCALES.items()
        },
        **{
            f"{name}_input": f"lower(trim(string({name})))"
            for name in _CATEGORICAL_FEATURES
        },
    }
    select_list = ", ".join(alias_exprs(**feature_exprs))
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            # Feature hashing needs no vocabulary, so unseen and null categories need no special handling.
            FeatureHasher(
                inputCols=list(feature_exprs), outputCol="features", numFeatures=2048
            ),
            LogisticRegression(family="binomial", regParam=0.02, maxIter=50, tol=1e-5),
        ]
    )


def train_churn_model(training_data: DataFrame, model_path: str) -> None:
    """Fit on customers with a 0/1 ``label`` and save the pipeline, including preprocessing, to a new path."""
    # Add one row with null features per class as a weak prior, so single-class or empty input can be fitted.
    prior_rows = training_data.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS label"
    )
    _build_churn_pipeline().fit(
        training_data.unionByName(prior_rows, allowMissingColumns=True)
    ).save(model_path)


def score_churn(customers: DataFrame, model_path: str) -> DataFrame:
    """Add ``churn_probability`` using the model saved at ``model_path``."""
    predictions = PipelineModel.load(model_path).transform(customers)
    return predictions.select(
        *customers.columns, vector_to_array("probability")[1].alias("churn_probability")
    )


def predict_churn(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Train a model using an 80/20 split by customer ID, save it, and score all customers with the saved model.

    The model path and holdout ROC AUC are appended to the ``churn_model_quality`` table.
    """
    customers = checkpoint(
        get_latest_customers(snapshots).selectExpr(
            "customer_id",
            "customer_id % 5 = 0 AS held_out",
            "int(if(exited IN (0, 1), exited, NULL)) AS label",
            *_FEATURE_BOUNDS_AND_DEFAULTS,
            *_AMOUNT_SCALES,
            *_CATEGORICAL_FEATURES,
        )
    )
    model_path = lake.new_model_path("churn")
    train_churn_model(
        customers.filter("NOT held_out AND label IS NOT NULL"), model_path
    )
    scores = score_churn(customers, model_path).select(
        "customer_id", "held_out", "label", "churn_probability"
    )

    holdout_scores = scores.filter("held_out AND label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        holdout_scores
    )
    lake.table("churn_model_quality").append(
        holdout_scores.agg(
            lit(model_path).alias("model"),
            count("*").alias("customers"),
            when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        )
    )
    return scores


def _filter_finite_features(
    customers: DataFrame, feature_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Keep rows whose features are all finite, checkpointed to avoid recomputation during iterative fitting."""
    return checkpoint(
        customers.filter(" AND ".join(map(is_finite, feature_cols))).selectExpr(
            *extra_cols, *feature_cols
        )
    )


def _with_scaled_features(
    customers: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the standardised features as array ``point`` and vector ``features``; constant features become 0."""
    # Detect constant features with min/max: merging partial aggregates can leave a tiny non-zero stddev.
    stats_exprs = [
        f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in feature_cols
    ]
    feature_stats = customers.selectExpr(*stats_exprs).first()
    z_score_exprs = [
        f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
    ]
    return customers.selectExpr("*", f"{array(z_score_exprs)} AS point").withColumn(
        "features", array_to_vector("point")
    )


def compute_churn_odds_ratios(
    snapshots: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Compute the churn odds ratio for a one standard deviation increase in each feature.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights. The result
    is empty unless both churned and retained customers are present.
    """
    customers = _filter_finite_features(
        get_latest_customers(snapshots).filter("exited IN (0, 1)"),
        ODDS_FEATURES,
        "exited",
    )
    total_count, churned_count = customers.agg(
        count("*"), count_if(col("exited") == 1)
    ).first()
    weights = {}
    if 0 < churned_count < total_count:
        regression = LogisticRegression(
            labelCol="exited", regParam=2 * l2_penalty, standardization=False, tol=1e-9
        )
        model = regression.fit(_with_scaled_features(customers, ODDS_FEATURES))
        weights = {
            "intercept": model.intercept,
            **dict(zip(ODDS_FEATURES, model.coefficients, strict=True)),
        }
    odds_ratios = map_from_arrays(
        lit(list(weights)), lit([math.exp(weight) for weight in weights.values()])
    )
    return (
        snapshots.sparkSession.range(0, 1, 1, 1)
        .select(
            explode(odds_ratios.cast("map<string, double>")).alias("term", "odds_ratio")
        )
        .select(
            "term", lit(total_count).cast("bigint").alias("customers"), "odds_ratio"
        )
    )


def segment_customers(
    lake: Lake, snapshots: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means and return each customer's segment and distance to its centroid.

    Segment sizes and feature averages are written to the ``customer_segments`` table.
    """
    customers = _filter_finite_features(
        get_latest_customers(snapshots), SEGMENT_FEATURES, "customer_id"
    )
    clustered, _ = cluster(
        _with_scaled_features(customers, SEGMENT_FEATURES),
        num_segments,
        starts=3,
        tol=0.01,
    )
    assignments = clustered.withColumnRenamed("cluster", "segment")

    dims = range(len(SEGMENT_FEATURES))
    table = lake.table("customer_segments")
    avg_exprs = {f"avg_{name}": f"avg({name})" for name in SEGMENT_FEATURES}
    centroid = array(f"avg(point[{dim}])" for dim in dims)
    table.replace(
        assignments.groupBy("segment").agg(
            *columns(customers="count(*)", **avg_exprs, centre=centroid)
        )
    )
    squared_distance = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    # Safe to broadcast: the table has one row per segment.
    return assignments.join(broadcast(table.read()), "segment").selectExpr(
        "customer_id", "segment", f"sqrt({squared_distance}) AS distance"
    )
