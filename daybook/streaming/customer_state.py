"""State update logic for the churn stream. Runs on executors and uses only pandas."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

# Consecutive customer IDs are bucketed under one state key, so each call handles many customers, up to this limit.
IDS_PER_KEY = 512

_COLUMN_TYPES = {
    "customer_id": "bigint",
    "day": "int",
    "record_id": "bigint",
    "geography": "string",
    "churned": "boolean",
}
_COLUMNS = list(_COLUMN_TYPES)

STATE_SCHEMA = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in _COLUMN_TYPES.items()
)
CHANGE_SCHEMA = "geography string, churned boolean, sign int"


def changes(
    _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each customer's latest record and yield the changes: ``sign`` is -1 for retractions, 1 for additions."""
    previous_pdfs = (
        [pd.DataFrame(dict(zip(_COLUMNS, state.get, strict=True)))]
        if state.exists
        else []
    )
    latest_pdfs = previous_pdfs
    for pdf in pdf_iter:
        sorted_pdf = pd.concat([*latest_pdfs, pdf[_COLUMNS]]).sort_values(
            ["day", "record_id"]
        )
        latest_pdfs = [sorted_pdf.drop_duplicates("customer_id", keep="last")]
    [current_pdf] = latest_pdfs
    state.update(
        tuple(
            current_pdf[name].to_numpy(object, na_value=None).tolist()
            for name in _COLUMNS
        )
    )
    deltas = pd.concat(
        [
            current_pdf.assign(sign=1),
            *(previous_pdf.assign(sign=-1) for previous_pdf in previous_pdfs),
        ]
    )
    yield deltas.drop_duplicates(["customer_id", "geography", "churned"], keep=False)[
        ["geography", "churned", "sign"]
    ]
