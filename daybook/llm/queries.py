"""Queries that run each operator on the tables in a directory and summarize the result in scalar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.sql import alias_exprs
from daybook.llm import (
    decontamination,
    jaccard,
    licenses,
    quality,
    sharding,
    surrogates,
    tables,
    token_files,
)
from daybook.llm.tokens import get_tokenizer_path
from daybook.session import new_workspace_path


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, read them back, and return each document's offset and checksum."""
    output_dir = new_workspace_path(spark, "token-files")
    token_files.write_token_files(
        tables.documents(spark, data_dir), output_dir, get_tokenizer_path(), end_id=2
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight shuffled shards balanced by row count."""
    text_bytes_expr = "CAST(nvl(text, '') AS binary)"
    return sharding.assign_shards(
        tables.documents(spark, data_dir), shards=8
    ).selectExpr(
        *alias_exprs(
            doc_id="doc_id",
            size=f"length({text_bytes_expr}) + 1L",
            text_crc32=f"crc32({text_bytes_expr})",
            law="'rows'",
        ),
        *alias_exprs(
            shard="shard",
            slot="slot",
            grown_shard="CAST(NULL AS int)",
            position="position",
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed and learned quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = quality.classify_quality(
        tables.documents(spark, data_dir), tables.labels(spark, data_dir)
    )
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with benchmark items, and summarize the matching items."""
    contamination = decontamination.find_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    item_exprs = alias_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(concat_ws(',', item_ids), 256)",
    )
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity over five-word shingles."""
    return jaccard.find_similarity_components(tables.documents(spark, data_dir))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with personal data replaced by surrogates, plus the number and kinds of replacements."""
    docs = tables.documents(spark, data_dir)
    kinds_expr = "concat_ws(',', array_sort(array_distinct(replaced.kind)))"
    return surrogates.replace_personal_data(
        docs, surrogates.get_session_key(spark), report="replaced"
    ).selectExpr(
        "doc_id",
        "text",
        *alias_exprs(n_replaced="bigint(size(replaced))", kinds=kinds_expr),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word spans of their notices."""
    spans_expr = "transform(notices, notice -> concat_ws(':', notice.license, notice.start, notice.end))"
    return licenses.find_licenses(tables.documents(spark, data_dir)).selectExpr(
        *alias_exprs(
            doc_id="doc_id",
            n_licenses="bigint(size(licenses))",
            licenses="concat_ws(',', licenses)",
        ),
        *alias_exprs(
            spans=f"concat_ws(',', {spans_expr})",
            containment="array_max(notices.containment)",
        ),
    )
