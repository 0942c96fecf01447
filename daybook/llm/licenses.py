"""Detect license notices anywhere in a text using MinHash LSH (Broder, 1997) and exact verification.

Texts are split into 16-shingle windows with 50% overlap, and templates into same-sized windows at every
offset. A template becomes a candidate if one of its windows shares a band with a window of the text. Only SQL
functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from daybook.functions.sql import Sql, array, columns, literal, alias_exprs, struct
from daybook.llm.corpus import broadcast_if_small, select_texts
from daybook.llm.license_texts import TEMPLATES
from daybook.session import checkpoint

_WORDS_EXPR = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"
_SHINGLE_WIDTH = 3
_STRIDE = 8
_WINDOW = 2 * _STRIDE
_WINDOW_WORDS = _WINDOW + _SHINGLE_WIDTH - 1

# Minimum supported similarity between two windows, keyed by rows per band.
MIN_SIMILARITY = {1: 1 / (2 * _WINDOW - 1), 2: 0.3}

# Limits the size of the shingle broadcast. A larger catalogue requires multiple scans of the texts.
CHARACTERS_PER_SCAN = 1_000_000


def band_count(rows_per_band: int, miss_chance: float) -> int:
    """Return the number of bands needed to keep the false negative rate within ``miss_chance`` at minimum similarity."""
    return math.ceil(
        math.log(miss_chance)
        / math.log1p(-MIN_SIMILARITY[rows_per_band] ** rows_per_band)
    )


def _shingle(words: Sql, position: Sql | int) -> list[Sql]:
    return [f"get({words}, {position} + {offset})" for offset in range(_SHINGLE_WIDTH)]


def _hash_shingle(shingle: Sequence[Sql]) -> Sql:
    return f"xxhash64({', '.join(shingle)})"


def _batch_templates(
    templates: Sequence[tuple[str, str]],
) -> Iterator[Sequence[tuple[str, str]]]:
    """Yield one batch of templates per scan, each with at most ``CHARACTERS_PER_SCAN`` characters."""
    batch_start = batch_chars = 0
    for index, (_, text) in enumerate(templates):
        if batch_chars + len(text) > CHARACTERS_PER_SCAN:
            yield templates[batch_start:index]
            batch_start, batch_chars = index, 0
        batch_chars += len(text)
    yield templates[batch_start:]


def _build_template_catalogue(
    docs: DataFrame, templates: Sequence[tuple[str, str]], percent: int
) -> DataFrame:
    """Return each template with its required shingle count (``needed``), maximum match ``span`` and ``rows`` per band.

    A match is covered by a few disjoint windows, so by the pigeonhole principle one of them holds at least an
    equal share of the required shingles. This gives a lower bound on its similarity to a template window.
    """
    entries = array(
        struct(license=literal(name), text=literal(text)) for name, text in templates
    )
    shingles = f"transform(sequence(1, n_places), first -> slice(words, first, {_SHINGLE_WIDTH}))"
    min_overlap = f"ceil(needed / ceil((span + {_STRIDE - 1}) / {_WINDOW}))"
    similarity = (
        f"{min_overlap} / ({_WINDOW} + least(n_places, {_WINDOW}) - {min_overlap})"
    )
    when_clauses = " ".join(
        f"WHEN {similarity} >= {threshold} THEN {rows_per_band}"
        for rows_per_band, threshold in reversed(MIN_SIMILARITY.items())
    )
    return (
        docs.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"posexplode({entries}) AS (template, entry)")
        .select("template", "entry.*")
        .selectExpr(
            "template",
            "license",
            f"{_WORDS_EXPR} AS words",
            f"size(words) - {_SHINGLE_WIDTH - 1} AS n_places",
        )
        .filter("n_places > 0")
        .selectExpr("*", f"array_distinct({shingles}) AS shingles")
        .selectExpr("*", f"(size(shingles) * {percent} + 99) DIV 100 AS needed")
        .selectExpr("*", f"n_places * 100 DIV {percent} AS span")
        .selectExpr("*", f"CASE {when_clauses} ELSE 1 END AS rows")
    )


def _find_shingle_hits(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each text position that matches a template shingle, with the words of its two enclosing windows.

    A window with no such shingle shares no MinHash value with any template, so only these windows need signatures.
    """
    template_hashes = shingles.selectExpr(
        f"{_hash_shingle(_shingle('shingle', 0))} AS hash"
    ).distinct()
    context_start = f"int(greatest(position DIV {_STRIDE} - 1, 0) * {_STRIDE})"
    return (
        texts.selectExpr("doc_id", f"{_WORDS_EXPR} AS words")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, greatest(size(words) - {_SHINGLE_WIDTH}, 0))) AS position",
        )
        .selectExpr("*", f"{_hash_shingle(_shingle('words', 'position'))} AS hash")
        .join(broadcast(template_hashes), "hash", "left_semi")
        .selectExpr(
            *alias_exprs(
                doc_id="doc_id",
                position="position",
                shingle=f"slice(words, position + 1, {_SHINGLE_WIDTH})",
            ),
            f"slice(words, {context_start} + 1, {_WINDOW_WORDS + _STRIDE}) AS around",
        )
    )


def _bands(windows: DataFrame, owner: str, miss_chance: float) -> DataFrame:
    """Compute LSH band hashes for each ``window`` of words, taking the rows per band from the ``rows`` column."""
    hash_cols = [f"shingle_{index}" for index in range(_WINDOW)]
    # Pad short windows by repeating the last shingle, which leaves the MinHash values unchanged.
    hash_exprs = [
        _hash_shingle(
            _shingle("window", f"least({index}, size(window) - {_SHINGLE_WIDTH})")
        )
        for index in range(_WINDOW)
    ]
    hashed_windows = windows.selectExpr(
        owner,
        "rows",
        f"inline(array({struct(**dict(zip(hash_cols, hash_exprs, strict=True)))}))",
    )

    def compute_bands(rows_per_band: int) -> DataFrame:
        minhashes = [
            f"least({', '.join(f'xxhash64({name}, band_no, {row})' for name in hash_cols)})"
            for row in range(rows_per_band)
        ]
        band_no_expr = (
            f"explode(sequence(1, {band_count(rows_per_band, miss_chance)})) AS band_no"
        )
        bands = hashed_windows.filter(f"rows = {rows_per_band}").selectExpr(
            "*", band_no_expr
        )
        return bands.selectExpr(owner, f"{_hash_shingle(minhashes)} AS band")

    return reduce(DataFrame.union, map(compute_bands, MIN_SIMILARITY))


def _retrieve_candidates(
    hits: DataFrame, catalogue: DataFrame, miss_chance: float
) -> DataFrame:
    """Return the (document, template) pairs that share at least one LSH band."""
    template_windows = catalogue.selectExpr(
        "*", f"explode(sequence(1, greatest(n_places - {_WINDOW - 1}, 1))) AS first"
    ).selectExpr("template", "rows", f"slice(words, first, {_WINDOW_WORDS}) AS window")
    enclosing_windows = array(
        f"slice(around, {start}, {_WINDOW_WORDS})" for start in (1, _STRIDE + 1)
    )
    windows = (
        hits.selectExpr("doc_id", f"explode({enclosing_windows}) AS window")
        .filter(f"size(window) >= {_SHINGLE_WIDTH}")
        .distinct()
    )
    text_windows = checkpoint(windows).selectExpr(
        "*", f"explode({array(map(str, MIN_SIMILARITY))}) AS rows"
    )
    template_bands = broadcast_if_small(
        _bands(template_windows, "template", miss_chance).distinct()
    )
    return (
        _bands(text_windows, "doc_id", miss_chance)
        .join(template_bands, "band")
        .drop("band")
        .distinct()
    )


def _verify_candidates(
    hits: DataFrame, candidates: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Return each candidate pair's span with the most template shingles, if it meets the containment threshold."""
    # Normalize positions by the template's span so that a range frame of length 1 works for every template.
    window_spec = "PARTITION BY doc_id, template ORDER BY position / (span - 0.5D)"
    over_clause = f"OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND 1 FOLLOWING)"
    metric_exprs = alias_exprs(
        found=f"size(collect_set(shingle_no) {over_clause})",
        end=f"max(position) {over_clause} + {_SHINGLE_WIDTH}",
    )
    notice = "struct(license, found / n_shingles AS containment, n_shingles, position AS start, end)"
    return (
        hits.drop("around")
        .join(broadcast(shingles), "shingle")
        .join(candidates, ["doc_id", "template"], "left_semi")
        .selectExpr("*", *metric_exprs)
        .filter("found >= needed")
        .groupBy("doc_id", "template")
        .agg(*columns(notice=f"max_by({notice}, struct(found, -position))"))
    )


def _scan_for_notices(
    texts: DataFrame,
    templates: Sequence[tuple[str, str]],
    percent: int,
    miss_chance: float,
) -> DataFrame:
    """Scan the texts for one batch of templates, returning a ``notice`` per matching (document, template) pair."""
    catalogue = checkpoint(_build_template_catalogue(texts, templates, percent))
    shingles = catalogue.selectExpr(
        "* EXCEPT (words, shingles)",
        "size(shingles) AS n_shingles",
        "posexplode(shingles) AS (shingle_no, shingle)",
    )
    hits = checkpoint(_find_shingle_hits(texts, shingles))
    return _verify_candidates(
        hits, _retrieve_candidates(hits, catalogue, miss_chance), shingles
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment_percent: int = 80,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return each document's sorted ``licenses`` and the matching ``notices``, with spans as word offsets.

    ``templates`` are (license, text) pairs whose texts have at least three words. Words are lowercased runs of
    letters and digits. A template matches if at least ``containment_percent`` of its distinct three-word shingles
    fall within a span of at most ``100 / containment_percent`` times its length. For a matching copy with changed
    or inserted words, the false negative probability is below ``miss_chance``. When matches mostly overlap, such
    as two versions of one license, the one with the highest score (matched minus missing shingles) is kept. Any
    number of templates is supported; the texts are scanned once per ``CHARACTERS_PER_SCAN`` template characters.

    Null and empty texts get empty lists, and long texts are never truncated. Missing and duplicate ids are
    handled by ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    if (
        not 0
        < max((len(text) for _, text in templates), default=0)
        <= CHARACTERS_PER_SCAN
    ):
        raise ValueError(
            f"give at least one template, and none of over {CHARACTERS_PER_SCAN} characters"
        )
    if not (0 < containment_percent <= 100 and 0 < miss_chance < 1):
        raise ValueError(
            "the containment must be 1 to 100 percent, and the chance of a miss between 0 and 1"
        )
    texts = select_texts(docs)
    batch_matches = [
        _scan_for_notices(texts, batch, containment_percent, miss_chance)
        for batch in _batch_templates(templates)
    ]
    matches = reduce(DataFrame.union, batch_matches)

    def score_notice(notice: str) -> Sql:
        return f"round({notice}.n_shingles * (2 * {notice}.containment - 1))"

    overlaps = "2 * (least(one.end, other.end) - greatest(one.start, other.start)) > one.end - one.start"
    has_better_match = f"exists(notices, other -> {overlaps} AND {score_notice('other')} > {score_notice('one')})"
    best_notices = f"filter(notices, one -> NOT {has_better_match})"
    return (
        texts.select("doc_id")
        .join(
            matches.groupBy("doc_id").agg(
                *columns(notices="array_sort(collect_list(notice))")
            ),
            "doc_id",
            "left",
        )
        .selectExpr("doc_id", f"nvl({best_notices}, array()) AS notices")
        .selectExpr("doc_id", "array_distinct(notices.license) AS licenses", "notices")
    )
