"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

Sql = str


def literal(text: str) -> Sql:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def array(items: Iterable[Sql]) -> Sql:
    return f"array({', '.join(items)})"


def struct(**fields: Sql) -> Sql:
    return f"struct({', '.join(alias_exprs(**fields))})"


def alias_exprs(**expressions: Sql) -> list[Sql]:
    """Build aliased SQL expressions for ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def columns(**expressions: Sql) -> list[Column]:
    """Build aliased Columns for ``agg`` and ``select``."""
    return [expr(expression) for expression in alias_exprs(**expressions)]
