"""Backtest a per-zone consumption forecast based on calendar and weather features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from daybook.functions.sql import Sql, array, columns, alias_exprs
from daybook.power.readings import ZONES, unpivot_zones
from daybook.schemas import CONSUMPTION, MEASURES, WEATHER
from daybook.session import checkpoint, run_in_parallel
from daybook.sources.lake import Lake

# Fourier terms model the daily load curve. Piecewise-linear temperature terms capture heating and cooling.
_HARMONICS = range(1, 7)
_KNOTS_CELSIUS = (15, 22)
_FEATURES = [
    *WEATHER,
    *[
        f"{trig_fn}({n} * radians(15 * hour + minute / 4))"
        for n in _HARMONICS
        for trig_fn in ("sin", "cos")
    ],
    *[f"greatest(temperature - {knot}, 0)" for knot in _KNOTS_CELSIUS],
    "double(weekday(day) >= 5)",
]


def _fit_zone_model(hours: DataFrame, label_col: str) -> Sql:
    """Fit a zone's linear model and return a SQL array of coefficients, then intercept; null without training data."""
    features = array_to_vector(expr(array(_FEATURES)))
    samples = hours.filter(f"{label_col} IS NOT NULL").withColumn("features", features)
    if samples.isEmpty():
        return "cast(NULL AS array<double>)"
    model = LinearRegression(labelCol=label_col, solver="normal", regParam=0.01).fit(
        samples
    )
    return array(f"{weight}D" for weight in [*model.coefficients, model.intercept])


def backtest_load(lake: Lake, readings: DataFrame, test_days: int = 28) -> DataFrame:
    """Predict each zone's consumption for the last ``test_days`` days, training only on earlier readings.

    Training data is aggregated to hourly means in one scan, so fitting cost is independent of the sampling
    rate. Missing weather is imputed with the training mean. Overwrites ``load_forecast_errors`` with each
    zone's mean absolute error for the model and for a baseline, the zone's training mean by hour of day.
    """
    test_start = readings.selectExpr(
        f"date_sub(date(max(datetime)), {test_days - 1:d})"
    ).first()[0]
    is_test = col("datetime") >= lit(test_start).cast("timestamp_ntz")
    cast_exprs = alias_exprs(**{name: f"double({name})" for name in MEASURES})
    time_exprs = alias_exprs(
        day="date(datetime)", hour="hour(datetime)", minute="minute(datetime)"
    )
    samples = readings.selectExpr("datetime", *time_exprs, *cast_exprs)

    means = {name: f"avg({name})" for name in ["minute", *MEASURES]}
    counts = array(f"count({name})" for name in CONSUMPTION)
    train = checkpoint(
        samples.filter(~is_test)
        .groupBy("day", "hour")
        .agg(*columns(**means, counts=counts))
    )
    weather_means = (
        train.selectExpr(*[f"coalesce(avg({name}), 0) AS {name}" for name in WEATHER])
        .first()
        .asDict()
    )
    models = run_in_parallel(
        lake.spark,
        [
            partial(_fit_zone_model, train.fillna(weather_means), name)
            for name in ZONES.values()
        ],
    )

    prediction_expr = " + ".join(
        f"weights[{index}] * {feature}"
        for index, feature in enumerate([*_FEATURES, "1"])
    )
    predictions = (
        unpivot_zones(samples.filter(is_test).fillna(weather_means))
        .selectExpr("*", f"{array(models)}[zone - 1] AS weights")
        .selectExpr(
            "datetime",
            "zone",
            "hour",
            *alias_exprs(actual_kwh="kwh", predicted_kwh=prediction_expr),
        )
    )
    baseline_aggs = columns(
        usual_kwh="try_divide(sum(kwh * counts[zone - 1]), sum(counts[zone - 1]))"
    )
    # At most 3 x 24 rows, so it is safe to broadcast.
    baseline = unpivot_zones(train).groupBy("zone", "hour").agg(*baseline_aggs)
    error_aggs = columns(
        readings="count(actual_kwh)",
        model_error="avg(abs(predicted_kwh - actual_kwh))",
        baseline_error="avg(abs(usual_kwh - actual_kwh))",
    )
    with_baseline = predictions.join(broadcast(baseline), ["zone", "hour"], "left")
    lake.table("load_forecast_errors").replace(
        with_baseline.groupBy("zone").agg(*error_aggs)
    )
    return predictions.drop("hour")
