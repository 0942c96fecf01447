"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from tests.support.frames import create_arrow_table, create_df, collect_rows

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count size start end kind shard slot position route old row edits range_no kept n_words representative
    contaminated replaced words""".split()


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulnrst")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_document_rows(texts):
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def documents(spark, texts, partitions=3):
    return create_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts)).repartition(
        partitions
    )


def collect_by_doc_id(df):
    rows = collect_rows(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "a document has several rows"
    return rows_by_id


# The edge-case documents that remain after dropping null IDs and deduplicating by ID.
EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 40),
    1: None,
    2: "",
    3: " \t\n\n ",
    4: generate_text(4, 60_000),
    5: generate_text(5, 30),
    6: generate_text(5, 30),
    7: "z " + generate_text(7, 30),
    8: "İstanbul 😀 naïve ΣΊΣΥΦΟΣ \x00 日本語 <|endoftext|> x" + "y" * 5000,
    2**63 - 1: "last",
}


def create_edge_case_documents(spark):
    """Create documents with nulls, empty and long texts, duplicate texts, rows and IDs, and problematic column names."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (5, EDGE_CASE_TEXTS[5]),
        (7, "a lesser text"),
        (7, None),
        (None, generate_text(9, 30)),
        (None, None),
    ]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(DOCUMENT_SCHEMA, row, strict=True)) for row in rows],
    ).repartition(3)
    extra_columns = [f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b c")]
    return docs.selectExpr(
        "*",
        "CAST(NULL AS string) AS lang",
        "bigint(length(text)) AS n_chars",
        *extra_columns,
    )


def create_empty_documents(spark):
    return create_df(spark, DOCUMENT_SCHEMA, [])


def run_corpus_sql(sql, data_dir=None, **tables):
    """Run DuckDB SQL over the corpus in ``data_dir``, or over tables passed as ``(schema, rows)`` pairs."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark") if data_dir else ():
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, (schema, rows) in tables.items():
            conn.register(name, create_arrow_table(schema, rows))
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, values, strict=True))
            for values in result.fetchall()
        ]
