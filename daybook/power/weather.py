"""Correlation and regression of consumption against weather, using moments aggregated in a single scan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from daybook.functions.sql import Sql, array, columns, literal, alias_exprs, struct
from daybook.power.readings import unpivot_zones, with_derived
from daybook.schemas import MEASURES, WEATHER

# Weather measures are treated as collinear unless the determinant of their correlation matrix exceeds this.
_COLLINEARITY_TOLERANCE = 1e-12


def _has_variance(value: Sql) -> Sql:
    """Build an aggregate testing whether ``value`` varies. Merging moments can give a constant a nonzero stddev."""
    return f"min({value}) < max({value})"


def weather_correlation(readings: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each zone's consumption with each weather measure, over non-null pairs.

    The correlation is null if there are fewer than two pairs or either variable is constant.
    """
    # Add an all-null reading so every zone appears even for empty input. It does not count as a pair.
    padded = readings.unionByName(
        readings.sparkSession.range(0, 1, 1, 1), allowMissingColumns=True
    )
    samples = padded.selectExpr(*[f"double({name}) AS {name}" for name in MEASURES])
    measure_structs = array(
        struct(
            measure=literal(name),
            pairs=f"regr_count(kwh, {name})",
            varied=f"{_has_variance(f'nvl2(kwh, {name}, NULL)')} AND {_has_variance(f'nvl2({name}, kwh, NULL)')}",
            r=f"try_divide(regr_sxy(kwh, {name}), sqrt(regr_sxx(kwh, {name}) * regr_syy(kwh, {name})))",
        )
        for name in WEATHER
    )
    return (
        unpivot_zones(samples)
        .groupBy("zone")
        .agg(*columns(measures=measure_structs))
        .selectExpr("zone", "inline(measures)")
        .selectExpr(
            "zone",
            "measure",
            "pairs",
            "if(varied, if(abs(r) > 1, signum(r), r), NULL) AS correlation",
        )
    )


def weather_regression(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit an OLS regression of consumption on temperature, humidity and wind speed per zone and hour of day.

    Estimates are null with too few readings, constant consumption or no unique solution. The three
    normal equations are solved in closed form on the correlation matrix for numerical stability:
    ``th`` is the temperature-humidity correlation, ``wy`` the wind-consumption correlation, and so on.
    """
    weather_exprs = alias_exprs(
        t="double(temperature)", h="double(humidity)", w="double(wind_speed)"
    )
    samples = unpivot_zones(
        with_derived(readings).selectExpr("*", *weather_exprs)
    ).selectExpr("*", "double(kwh) AS y")
    correlations = {
        a + b: f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        for a, b in combinations("thwy", 2)
    }
    means = {f"mean_{name}": f"avg({name})" for name in "thwy"}
    stddevs = {f"sd_{name}": f"stddev_pop({name})" for name in "thwy"}
    all_have_variance = " AND ".join(map(_has_variance, "thwy"))
    moments = (
        samples.dropna(subset=list("thwy"))
        .groupBy("zone", "hour")
        .agg(
            *columns(
                readings="count(*)",
                varied=all_have_variance,
                **means,
                **stddevs,
                **correlations,
            )
        )
    )
    is_solvable = f"readings >= {min_readings:d} AND varied AND volume > {_COLLINEARITY_TOLERANCE}"
    return (
        moments.selectExpr(
            "*", "1 + 2 * th * tw * hw - th * th - tw * tw - hw * hw AS volume"
        )
        .selectExpr("*", f"if({is_solvable}, volume, NULL) AS determinant")
        .selectExpr(
            "*",
            "((1 - hw * hw) * ty + (tw * hw - th) * hy + (th * hw - tw) * wy) / determinant AS beta_t",
            "((tw * hw - th) * ty + (1 - tw * tw) * hy + (th * tw - hw) * wy) / determinant AS beta_h",
            "((th * hw - tw) * ty + (th * tw - hw) * hy + (1 - th * th) * wy) / determinant AS beta_w",
        )
        .selectExpr(
            "*",
            "try_divide(beta_t * sd_y, sd_t) AS per_degree",
            "try_divide(beta_h * sd_y, sd_h) AS per_humidity",
            "try_divide(beta_w * sd_y, sd_w) AS per_wind",
        )
        .selectExpr(
            "zone",
            "hour",
            "readings",
            "mean_y - per_degree * mean_t - per_humidity * mean_h - per_wind * mean_w AS intercept",
            "per_degree",
            "per_humidity",
            "per_wind",
            "beta_t * ty + beta_h * hy + beta_w * wy AS r_squared",
        )
    )
