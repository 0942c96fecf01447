"""Helpers for nested reports, which have one row per ``process_date`` and one column per section."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType

from daybook.functions.sql import Sql, array, literal, struct
from daybook.schemas import Schema, to_ddl


def value_where(condition: Sql, value: Sql) -> Sql:
    """Build an aggregate that returns ``value`` from the single row matching ``condition``."""
    return f"first({value}) FILTER (WHERE {condition})"


def collect_list_where(condition: Sql, order_by: Sql, entry: Sql) -> Sql:
    """Build an aggregate that collects ``entry`` from rows matching ``condition``, ascending by ``order_by``."""
    return f"sort_array(collect_list(struct(struct({order_by}), {entry} AS entry)) FILTER (WHERE {condition})).entry"


def to_json_documents(
    reports_df: DataFrame, optional_section: str | None = None
) -> DataFrame:
    """Serialize each report to a JSON object in the ``report`` column.

    Null fields are preserved, except for ``optional_section``, which is omitted when null.
    """

    def build_json_expr(excluded_cols: Sequence[str]) -> Sql:
        return f"to_json(struct(* EXCEPT ({', '.join(excluded_cols)})), map('ignoreNullFields', 'false'))"

    json_expr = build_json_expr(["process_date"])
    if optional_section:
        json_expr = f"if({optional_section} IS NULL, {build_json_expr(['process_date', optional_section])}, {json_expr})"
    return reports_df.selectExpr("process_date", f"{json_expr} AS report")


def from_json_documents(json_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse stored JSON reports into one typed column per section."""
    parse_expr = (
        f"from_json(report, {literal(to_ddl(schema))}, map('mode', 'FAILFAST'))"
    )
    return json_df.selectExpr("process_date", f"inline(array({parse_expr}))")


def flatten_reports(reports_df: DataFrame, with_entries: bool = False) -> DataFrame:
    """Flatten reports to one row per value, for comparing days or loading into a dashboard.

    ``item`` is the 1-based array position, or 0 outside arrays, and ``field`` is '' for scalar sections.
    Numbers go in ``num_value``; strings and booleans go in ``text_value``. ``with_entries`` adds ``entry``,
    which labels each array element with the value of its first field and is '' outside arrays.
    """
    sections = array(
        struct(
            section=literal(section.name),
            leaves=_flatten_value(section.name, section.dataType),
        )
        for section in reports_df.schema
        if section.name != "process_date"
    )
    sections_df = reports_df.selectExpr("process_date", f"inline({sections})")
    values_df = sections_df.selectExpr("process_date", "section", "inline(leaves)")
    return values_df if with_entries else values_df.drop("entry")


def _flatten_value(
    value: Sql,
    data_type: DataType,
    field: Sql = "''",
    item: Sql = "0",
    entry: Sql = "''",
) -> Sql:
    """Build an expression that recursively flattens ``value`` into an array with one struct per leaf value."""
    if isinstance(data_type, StructType):
        child_exprs = [
            _flatten_value(
                f"{value}.{child.name}",
                child.dataType,
                literal(child.name),
                item,
                entry,
            )
            for child in data_type
        ]
        return f"if({value} IS NULL, array(), concat({', '.join(child_exprs)}))"
    if isinstance(data_type, ArrayType):
        entry_label = f"string(element.{data_type.elementType.names[0]})"
        element_expr = _flatten_value(
            "element", data_type.elementType, field, "index + 1", entry_label
        )
        return f"flatten(transform({value}, (element, index) -> {element_expr}))"
    if isinstance(data_type, MapType):
        pair_expr = _flatten_value("pair.value", data_type.valueType, "pair.key", item)
        return f"flatten(transform(map_entries({value}), pair -> {pair_expr}))"
    num_expr, text_expr = (
        (value, "NULL") if isinstance(data_type, NumericType) else ("NULL", value)
    )
    value_fields = {
        "num_value": f"double({num_expr})",
        "text_value": f"string({text_expr})",
    }
    return array([struct(item=item, entry=entry, field=field, **value_fields)])
