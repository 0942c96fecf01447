"""Test that each query with a reference SQL file matches the result of running that SQL in DuckDB."""

import inspect
from pathlib import Path

import pytest

from daybook.registry import discover_queries
from tests.support.frames import assert_same_rows, run_sql

QUERY_PACKAGE_DIRS = {
    Path(inspect.getfile(query)).parent for query in discover_queries().values()
}
SQL_FILES = sorted(
    file for package in QUERY_PACKAGE_DIRS for file in package.glob("sql/*.sql")
)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_query_matches_reference_sql(spark, data_dir, sql_file):
    assert_same_rows(
        discover_queries()[sql_file.stem](spark, data_dir),
        run_sql(sql_file.read_text(), data_dir),
    )
