"""Cluster repository descriptions into themes, which also cover projects without topics."""

from __future__ import annotations

from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame

from daybook.functions.sql import columns
from daybook.operators.clustering import cluster
from daybook.operators.ranking import top_n_per_key
from daybook.repos.cleaning import blank_if_missing, drop_empty_topics
from daybook.repos.history import latest_repositories, latest_repositories_per_day
from daybook.repos.models import words
from daybook.session import checkpoint

NO_THEME = 0

_WORDS_PER_THEME = 5
# Keep a nonzero weight for words found in every description, since cosine distance is undefined for zero vectors.
_MIN_WEIGHT = 0.01


def _top_theme_terms(assignments: DataFrame) -> DataFrame:
    """Return each theme's top terms, ranked by document frequency within the theme times IDF."""
    idf_expr = f"ln({assignments.count()} / sum(count) OVER (PARTITION BY word)) + {_MIN_WEIGHT}"
    score_expr = f"count * ({idf_expr}) AS typical"
    doc_counts = (
        assignments.selectExpr("theme", "explode(array_distinct(words)) AS word")
        .groupBy("theme", "word")
        .count()
    )
    top_terms = top_n_per_key(
        doc_counts.selectExpr("*", score_expr),
        ["theme"],
        "typical DESC, word",
        _WORDS_PER_THEME,
    )
    terms_expr = "array_join(array_sort(collect_list(struct(place, word))).word, ' ')"
    return top_terms.groupBy("theme").agg(*columns(terms=terms_expr))


def assign_themes(
    repositories: DataFrame, themes: int = 10, n_features: int = 1 << 15
) -> DataFrame:
    """Assign a 1-based ``theme`` and its top ``terms`` to each repository whose description contains a word.

    Words are hashed, weighted by TF-IDF and clustered with spherical k-means, which suits texts too
    short to mix themes. The model size is fixed at ``themes`` times ``n_features``.
    """
    tokenized = repositories.selectExpr(
        "full_name", f"{words(blank_if_missing('description'))} AS words"
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features)
    term_counts = hashing_tf.transform(checkpoint(tokenized.filter("size(words) > 0")))
    if term_counts.isEmpty():
        return term_counts.selectExpr(
            "full_name", f"{NO_THEME} AS theme", "'' AS terms"
        )

    idf_weights = IDF(inputCol="counts").fit(term_counts).idf + _MIN_WEIGHT
    tfidf = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    ).transform(term_counts)
    clustered, _ = cluster(
        tfidf, themes, distanceMeasure="cosine", maxIter=15, tol=0.001
    )
    assignments = checkpoint(
        clustered.selectExpr("full_name", "cluster + 1 AS theme", "words")
    )
    # The terms table has one row per theme, so it is small enough to broadcast.
    return assignments.join(
        _top_theme_terms(assignments).hint("broadcast"), "theme"
    ).select("full_name", "theme", "terms")


def theme_shares(snapshots: DataFrame, themes: int = 10) -> DataFrame:
    """Return each theme's daily project count, count of projects without topics, and share of all projects.

    Each repository is counted once per day, under the theme of its latest description or ``NO_THEME`` if it has none.
    """
    no_topics = f"size({drop_empty_topics('topics')}) = 0 AS no_topics"
    return (
        latest_repositories_per_day(
            snapshots.selectExpr("full_name", "process_date", "fetched_at", no_topics)
        )
        .join(
            assign_themes(latest_repositories(snapshots), themes), "full_name", "left"
        )
        .fillna({"theme": NO_THEME, "terms": ""})
        .groupBy("process_date", "theme", "terms")
        .agg(
            *columns(projects="count(*)", projects_without_topics="count_if(no_topics)")
        )
        .selectExpr(
            "*",
            "100 * projects / sum(projects) OVER (PARTITION BY process_date) AS share_percent",
        )
    )
