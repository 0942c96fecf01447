"""Helpers for building small test tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from daybook.schemas import to_ddl
from daybook.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def create_arrow_table(schema, rows):
    """Create an Arrow table from dict rows, filling missing columns with null."""

    def to_arrow_type(dtype):
        return _ARROW_TYPES.get(dtype) or pa.decimal128(
            *map(int, dtype.removeprefix("decimal(")[:-1].split(","))
        )

    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: to_arrow_type(dtype) for name, dtype in schema.items()}),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder, cuts=(), **rows_by_table):
    """Write all input tables to ``folder`` as Parquet and return its path.

    Omitted tables are written empty. ``cuts`` lists the fractions of the row count at which a new file starts.
    """
    for name, schema in TABLE_SCHEMAS.items():
        table, path = (
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
        if not cuts:
            pq.write_table(table, path)
            continue
        path.mkdir()
        for index, (start, end) in enumerate(
            pairwise(round(fraction * len(table)) for fraction in (0, *cuts, 1))
        ):
            pq.write_table(table[start:end], path / f"{index}.parquet")
    return str(folder)


@contextmanager
def setting(spark, key, value):
    """Set a Spark session config for the duration of the block and unset it on exit."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def without_coalescing(spark):
    """Temporarily disable AQE partition coalescing so shuffles run as multiple tasks, as they would on a cluster."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each of ``values`` and return the results."""
    input_df = create_df(
        spark, {"value": data_type}, [{"value": value} for value in values]
    )
    return [
        row["result"]
        for row in collect_rows(input_df.selectExpr(f"{function('value')} AS result"))
    ]


def run_sql(sql, data_dir=None, **rows_by_table):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` or against tables passed as rows."""
    with duckdb.connect() as connection:
        for name, schema in TABLE_SCHEMAS.items():
            if name in rows_by_table:
                connection.register(
                    name, create_arrow_table(schema, rows_by_table[name])
                )
            elif data_dir:
                path = Path(data_dir, f"{name}.parquet")
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, values, strict=True))
            for values in result.fetchall()
        ]


def _sort_key(row):
    exact = [
        repr(value)
        for _, value in sorted(row.items())
        if not isinstance(value, float | Decimal)
    ]
    return exact, [
        f"{float(value) + 0:.6e}"
        for _, value in sorted(row.items())
        if isinstance(value, float | Decimal)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(result, expected_rows, tolerance=1e-12):
    """Assert that rows match in any order, including duplicates; doubles may differ by a relative ``tolerance``."""
    actual_rows = result if isinstance(result, list) else collect_rows(result)
    for actual, expected in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=False,
    ):
        assert actual.keys() == expected.keys(), f"{list(actual)} != {list(expected)}"
        assert all(
            _values_match(actual[name], expected[name], tolerance) for name in actual
        ), f"\n   got {actual}\nwanted {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df):
    """Return the physical plan printed by ``explain``, which is the final plan once ``df`` has been executed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time, for checking that a job did not modify it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def with_failing_column(df, column):
    """Return a DataFrame that raises when ``column`` is evaluated, to simulate a mid-job failure."""
    return df.withColumn(
        column, expr(f"if(rand() < 2, raise_error('staged failure'), {column})")
    )
