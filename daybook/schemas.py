"""Schemas for every record type, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

WEATHER = {
    "temperature": "decimal(8,3)",
    "humidity": "decimal(6,2)",
    "wind_speed": "decimal(8,3)",
    "general_diffuse_flows": "decimal(10,3)",
    "diffuse_flows": "decimal(10,3)",
}
CONSUMPTION = {
    "power_consumption_zone1": "decimal(12,5)",
    "power_consumption_zone2": "decimal(12,5)",
    "power_consumption_zone3": "decimal(12,5)",
}
MEASURES = {**WEATHER, **CONSUMPTION}
READING = {"id": "bigint", "datetime": "timestamp_ntz", **MEASURES}

CUSTOMER = {
    "customer_id": "bigint",
    "surname": "string",
    "credit_score": "bigint",
    "geography": "string",
    "gender": "string",
    "age": "bigint",
    "tenure": "bigint",
    "balance": "double",
    "num_of_products": "bigint",
    "is_active_member": "bigint",
    "estimated_salary": "double",
    "exited": "bigint",
}

REPOSITORY = {
    "owner": "string",
    "name": "string",
    "full_name": "string",
    "url": "string",
    "description": "string",
    "language": "string",
    "topics": "array<string>",
    "stars": "bigint",
    "updated_at": "string",
    "fetched_at": "string",
}

CUSTOMER_SNAPSHOT = {"record_id": "bigint", "process_date": "date", **CUSTOMER}
REPOSITORY_SNAPSHOT = {**REPOSITORY, "process_date": "date"}

# Record schema for each source.
SOURCE_FIELDS = {"db": READING, "file": CUSTOMER, "web": REPOSITORY}

# Bronze layer schema for each source.
BRONZE = {
    "db": {"process_date": "date", **READING},
    "file": {
        "archive_id": "bigint",
        "record_no": "bigint",
        "process_date": "date",
        **CUSTOMER,
        "extra_columns": "map<string,string>",
    },
    "web": REPOSITORY_SNAPSHOT,
}

# Schemas for raw, unparsed inputs.
CSV_LINE = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "received_at": "timestamp_ntz",
    "line": "string",
}
ARCHIVE = {
    "archive_id": "bigint",
    "process_date": "date",
    "file_name": "string",
    "content": "binary",
}
PAGE = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "html": "string",
}
STORED_FILE = {
    "file_id": "bigint",
    "source": "string",
    "process_date": "date",
    "object_key": "string",
    "content": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
