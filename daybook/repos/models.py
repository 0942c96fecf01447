"""Repository language classification and week-ahead star forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_sub, datediff, desc, lit

from daybook.functions.sql import Sql, columns, literal, alias_exprs, struct
from daybook.operators.layout import join_skewed
from daybook.operators.ranking import first_per_key
from daybook.repos.cleaning import blank_if_missing, is_known, drop_empty_topics
from daybook.repos.history import latest_repositories, latest_repositories_per_day
from daybook.session import checkpoint
from daybook.sources.lake import Lake

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of model rows to broadcast, and approximate maximum number of scores aggregated per task.
_BROADCAST_VOTES = 250_000
_SCORES_PER_TASK = 400_000


def words(text: Sql) -> Sql:
    """Tokenize the text into lowercase alphanumeric words."""
    return f"regexp_extract_all(lower({text}), {literal(_WORD_PATTERN)}, 0)"


def _compute_term_weights(
    train_df: DataFrame, languages: DataFrame, smoothing: float
) -> DataFrame:
    """Compute a ``vote`` struct with the log prior and log-likelihood ratio for each observed term-language pair.

    Jelinek-Mercer smoothing (1980) interpolates per-language and corpus term frequencies, so an unseen pair
    contributes exactly 0 and needs no row. Weights are scaled by 1e6 and stored as integers to keep sums exact.
    """
    total_terms = languages.selectExpr("coalesce(sum(n_terms), 0)").first()[0]
    term_counts = (
        train_df.selectExpr("known_language", "explode(terms) AS term")
        .groupBy("term", "known_language")
        .count()
    )
    term_shares = term_counts.selectExpr(
        "*", "count / sum(count) OVER (PARTITION BY term) AS share"
    )
    log_ratio = f"bigint(1e6 * log1p({(1 - smoothing) / smoothing}D * share * {total_terms} / n_terms))"
    weight = struct(
        language="known_language",
        prior="bigint(1e6 * ln(repositories))",
        evidence=log_ratio,
    )
    return join_skewed(term_shares, languages, ["known_language"]).selectExpr(
        *alias_exprs(term="term", vote=weight)
    )


def _score_languages(
    repositories: DataFrame, model: DataFrame, n_languages: int
) -> DataFrame:
    """Compute each repository's ``score`` for every language that shares a term with it.

    Common terms occur in many repositories and match nearly every language, causing a large join fan-out.
    Rows are therefore repartitioned by repository, based on the expected number of scores, before a broadcast
    join with the weights of those terms. All other terms use a shuffle join.
    """
    terms = repositories.selectExpr("full_name", "explode(terms) AS term")
    repos_per_term, languages_per_term = (
        df.groupBy("term").count() for df in (terms, model)
    )
    fanout = checkpoint(
        repos_per_term.toDF("term", "uses")
        .join(languages_per_term, "term")
        .selectExpr("term", "uses * count AS votes")
    )
    n_scores = min(
        fanout.selectExpr("nvl(sum(votes), 0)").first()[0],
        repositories.count() * n_languages,
    )
    n_partitions = max(
        n_scores // _SCORES_PER_TASK + 1,
        repositories.sparkSession.sparkContext.defaultParallelism,
    )
    top_fanout = fanout.orderBy(desc("votes"), "term").limit(
        _BROADCAST_VOTES // max(n_languages, 1)
    )
    common_terms = broadcast(checkpoint(top_fanout.select("term")))

    common_weights = broadcast(
        model.join(common_terms, "term", "left_semi").toDF("term", "common_vote")
    )
    rare_term_matches = join_skewed(
        terms.join(common_terms, "term", "left_anti"), model, ["term"]
    ).drop("term")
    return (
        terms.join(common_terms, "term", "left_semi")
        .unionByName(rare_term_matches, allowMissingColumns=True)
        .repartition(n_partitions, "full_name")
        .join(common_weights, "term", "left")
        .selectExpr("full_name", "coalesce(vote, common_vote) AS vote")
        .select("full_name", "vote.*")
        .groupBy("full_name", "language")
        .agg(*columns(score="max(prior) + sum(evidence)"))
    )


def predict_languages(
    lake: Lake, snapshots: DataFrame, smoothing: float = 0.7
) -> DataFrame:
    """Predict each repository's language from its topics and description using naive Bayes.

    About 20% of repositories are held out. Holdout accuracy and a majority-class baseline are written to
    ``language_model_quality``. The model is a table of term-language weights joined to the repositories,
    so neither the vocabulary size nor the number of languages is capped.
    """
    topics = drop_empty_topics("topics")
    text = f"concat_ws(' ', {topics}, {blank_if_missing('description')})"
    dataset_exprs = alias_exprs(
        held_out="length(full_name) % 5 = 0",
        known_language=f"if({is_known('language')}, language, NULL)",
        terms=f"array_union(transform({topics}, topic -> concat('#', lower(topic))), {words(text)})",
    )
    repositories = checkpoint(
        latest_repositories(snapshots).selectExpr("full_name", *dataset_exprs)
    )
    train_df = repositories.filter("NOT held_out AND known_language IS NOT NULL")
    language_aggs = columns(repositories="count(*)", n_terms="sum(size(terms))")
    languages = checkpoint(train_df.groupBy("known_language").agg(*language_aggs))
    top_row = languages.orderBy(desc("repositories"), "known_language").first()
    majority_language, majority_count = (
        (literal(top_row.known_language), top_row.repositories)
        if top_row
        else ("string(NULL)", 1)
    )

    model = checkpoint(_compute_term_weights(train_df, languages, smoothing))
    scores = _score_languages(repositories, model, languages.count())
    # Languages with no matching terms score only their prior, so a candidate must beat the majority-class prior.
    best_scores = first_per_key(
        scores.filter(f"score > 1e6 * ln({majority_count})"),
        ["full_name"],
        "score DESC, language",
    )
    predictions = checkpoint(
        repositories.join(best_scores, "full_name", "left").selectExpr(
            "full_name",
            "held_out",
            "known_language",
            f"coalesce(language, {majority_language}) AS predicted_language",
        )
    )

    metrics = alias_exprs(
        repositories="count(*)",
        accuracy="avg(int(known_language = predicted_language))",
        baseline_accuracy=f"avg(int(known_language = {majority_language}))",
    )
    test_predictions = predictions.filter("held_out AND known_language IS NOT NULL")
    lake.table("language_model_quality").replace(test_predictions.selectExpr(*metrics))
    return predictions


def backtest_stars(lake: Lake, snapshots: DataFrame, test_days: int = 7) -> DataFrame:
    """Backtest star forecasts on the last ``test_days`` days for repositories with at least two earlier counts.

    Forecasts extrapolate from the last known count using the least-squares slope of the earlier counts.
    The mean absolute errors of the model and a no-change baseline are written to ``star_forecast_errors``.
    """
    test_start = snapshots.agg(date_sub(F.max("process_date"), test_days - 1)).first()[
        0
    ]
    repository_window = "OVER (PARTITION BY full_name)"
    forecasts = checkpoint(
        latest_repositories_per_day(snapshots.filter("stars > 0"))
        .withColumn("day", datediff("process_date", lit(test_start)))
        .selectExpr("*", "if(day < 0, day, NULL) AS past_day")
        .selectExpr(
            "*",
            f"regr_slope(stars, past_day) {repository_window} AS slope",
            f"max(past_day) {repository_window} AS last_day",
            f"max_by(stars, past_day) {repository_window} AS last_known_stars",
        )
        .filter("day >= 0 AND slope IS NOT NULL")
        .selectExpr(
            "full_name",
            "process_date",
            "stars AS actual_stars",
            "last_known_stars",
            "greatest(last_known_stars + slope * (day - last_day), 0) AS predicted_stars",
        )
    )
    lake.table("star_forecast_errors").replace(
        forecasts.selectExpr(
            "count(*) AS forecasts",
            "avg(abs(predicted_stars - actual_stars)) AS model_error",
            "avg(abs(last_known_stars - actual_stars)) AS baseline_error",
        )
    )
    return forecasts
