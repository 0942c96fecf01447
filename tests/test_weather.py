"""Test that constant sensor readings give null correlation and regression results, regardless of file splits."""

from decimal import Decimal

import pytest

from daybook.power.queries import power_weather_correlation, power_weather_regression
from tests.support.frames import read_rows, collect_rows, write_tables


@pytest.mark.parametrize("stuck", ["wind_speed", "power_consumption_zone2"])
def test_constant_column_yields_null_statistics(spark, sample_dir, tmp_path, stuck):
    readings = [
        row | {stuck: Decimal("3.3")}
        for row in read_rows(f"{sample_dir}/../sf0.1", "power_consumption")
    ]
    tables_dir = write_tables(
        tmp_path, cuts=(0.2, 0.5, 0.75), power_consumption=readings
    )
    for row in collect_rows(power_weather_correlation(spark, tables_dir)):
        assert (row["correlation"] is None) == (
            stuck in (row["measure"], f"power_consumption_zone{row['zone']}")
        )
    for row in collect_rows(power_weather_regression(spark, tables_dir)):
        uses_constant_column = stuck in (
            "wind_speed",
            f"power_consumption_zone{row['zone']}",
        )
        assert {
            row[name] is None
            for name in ("intercept", "per_degree", "per_wind", "r_squared")
        } == {uses_constant_column}
