"""Pseudonymize personal data (PII) with realistic surrogates that keep text natural and entities distinguishable."""

from __future__ import annotations

import hmac
import random
from collections import defaultdict
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, struct

from daybook.functions.sql import columns
from daybook.llm import entities
from daybook.llm.corpus import (
    deduplicate_by_id,
    only,
    quoted,
    select_texts,
    exclude_ids,
)
from daybook.llm.entities import Mention
from daybook.llm.tasks import Columns, map_texts, repair_utf8, ship_package
from daybook.operators.layout import join_skewed
from daybook.session import checkpoint

SECRET_CONF_KEY = "spark.daybook.surrogates.secret"

_ENTITY_KEY = ["kind", "identity"]
# The first attempt number of each round. Collisions are rare, so the first round makes only two proposals.
_PROPOSAL_ROUND_OFFSETS = (0, 2, *range(16, 257, 16))
_PROPOSALS_PER_RELAXATION = 4


def get_session_key(spark: SparkSession) -> bytes:
    """Return the secret set in ``SECRET_CONF_KEY``. The default is public, so it allows dictionary attacks."""
    return spark.conf.get(SECRET_CONF_KEY, "daybook").encode()


def _find_mentions_in_slice(doc_ids: np.ndarray, texts: pa.Array) -> Columns:
    mentions_by_doc = defaultdict(list)
    for prefilter_pattern, detector in (
        (entities.FORMAT_PREFILTER_PATTERN, entities.formatted_mentions),
        (entities.NAME_PREFILTER_PATTERN, entities.name_mentions),
    ):
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            mentions_by_doc[doc_ids[row_index]] += detector(texts[row_index].as_py())
    rows = []
    for doc_id, mentions in mentions_by_doc.items():
        previous_end = 0
        for mention in sorted(
            mentions, key=lambda mention: (mention.start, -mention.end)
        ):
            if mention.start >= previous_end:
                rows.append((doc_id, *mention))
                previous_end = mention.end
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate(("doc_id", *Mention._fields))
    }


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per ``Mention`` with its ``doc_id``. On overlap, keep the earliest and then the longest."""
    schema = (
        "doc_id bigint, start int, end int, kind string, identity string, gender string"
    )
    return map_texts(select_texts(docs), _find_mentions_in_slice, schema)


def _propose_surrogates(secret_key: bytes, attempts: pa.Array) -> pa.Array:
    def generate_surrogate(kind: str, identity: str, gender: str, attempt: int) -> str:
        rng = random.Random(
            hmac.digest(secret_key, f"{kind}\n{attempt}\n{identity}".encode(), "sha256")
        )
        return entities.invent(
            kind, identity, gender, rng, attempt // _PROPOSALS_PER_RELAXATION
        )

    return pa.array(
        [generate_surrogate(**row) for row in attempts.to_pylist()], pa.string()
    )


def assign_surrogates(mentions: DataFrame, secret_key: bytes) -> DataFrame:
    """Assign each (``kind``, ``identity``) a ``surrogate`` that collides with no other surrogate or real identity.

    Several proposals per entity are derived from ``secret_key``. Each unused value goes to the entity that proposed
    it in the earliest attempt, and each entity keeps its first accepted proposal. Unassigned entities retry with
    relaxed constraints. The result is independent of partitioning. Raises ``RuntimeError`` if a kind runs out of
    unused values, which can only happen for IP addresses.
    """
    ship_package(mentions.sparkSession)
    propose_udf = arrow_udf(
        lambda batch: _propose_surrogates(secret_key, batch), "string"
    )
    pending = checkpoint(
        mentions.groupBy(*_ENTITY_KEY).agg(*columns(gender="max(gender)"))
    )
    reserved = pending.selectExpr("kind", "identity AS surrogate")
    assignments = []
    for start, stop in pairwise(_PROPOSAL_ROUND_OFFSETS):
        attempts = pending.selectExpr(
            "*", f"explode(sequence({start}, {stop - 1})) AS attempt"
        )
        accepted = (
            attempts.withColumn("surrogate", propose_udf(struct(*attempts.columns)))
            .unionByName(
                reserved.selectExpr("*", "-1 AS attempt"), allowMissingColumns=True
            )
            .groupBy("kind", "surrogate")
            .agg(*columns(claim="min(struct(attempt, identity))"))
            .filter("claim.attempt >= 0")
            .groupBy("kind", "claim.identity")
            .agg(*columns(surrogate="min_by(surrogate, claim.attempt)"))
        )
        round_result = checkpoint(pending.join(accepted, _ENTITY_KEY, "left"))
        assignments.append(round_result.filter("surrogate IS NOT NULL").drop("gender"))
        reserved = reserved.union(assignments[-1].drop("identity"))
        pending = round_result.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise RuntimeError(
        f"no unused surrogates are left of the kind {pending.first().kind}"
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite_text(text: str, edits: list[dict]) -> str:
        parts, previous_end = [], 0
        for start, end, kind, surrogate in map(dict.values, edits):
            parts += [
                text[previous_end:start],
                entities.apply_original_format(text[start:end], kind, surrogate),
            ]
            previous_end = end
        return "".join([*parts, text[previous_end:]])

    return pa.array(
        map(rewrite_text, repair_utf8(texts).to_pylist(), edits.to_pylist()),
        pa.string(),
    )


def replace_personal_data(
    docs: DataFrame, secret_key: bytes, report: str | None = None
) -> DataFrame:
    """Return all documents with their personal data replaced by realistic surrogates.

    Covers names; street, email, IP and MAC addresses; phone, card, account and social security numbers; and
    hexadecimal and access keys. Each entity gets one unique surrogate across the corpus, formatted to match each
    mention. Gender and script are preserved for names, as is the validity or invalidity of check digits.
    ``n_chars``, if present, is recomputed for changed texts. If ``report`` is given, a column of that name is
    added or overwritten with each replacement's kind and span in the original text.

    Null and empty texts, and those without personal data, are returned unchanged. Long texts are searched in
    full. Missing and duplicate ids are handled by ``corpus.deduplicate_by_id``. All other columns are preserved
    regardless of their names, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.drop(report) if report else docs)
    mentions = checkpoint(find_mentions(docs))
    edits = checkpoint(
        join_skewed(mentions, assign_surrogates(mentions, secret_key), _ENTITY_KEY)
        .groupBy("doc_id")
        .agg(
            *columns(
                edits="array_sort(collect_list(struct(start, end, kind, surrogate)))"
            )
        )
    )
    rewrite_udf = arrow_udf(lambda texts, edits: _apply_edits(texts, edits), "string")
    update_exprs = {"text": "text", "n_chars": "length(text)"}
    spans = expr("transform(edits, edit -> struct(edit.kind, edit.start, edit.end))")
    changed = (
        only(docs, edits)
        .selectExpr("doc_id", "struct(*) AS old")
        .join(edits, "doc_id")
        .withColumn("text", rewrite_udf("old.text", "edits"))
        .select(
            *(
                expr(update_exprs.get(field.name, f"old.{quoted(field.name)}"))
                .cast(field.dataType)
                .alias(field.name)
                for field in docs.schema
            ),
            *([spans.alias(report)] if report else []),
        )
    )
    unchanged = exclude_ids(docs, edits)
    return changed.union(unchanged.withColumn(report, array()) if report else unchanged)
