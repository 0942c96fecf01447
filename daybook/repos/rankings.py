"""Each day's rankings and counts over repository records, cleaned or not.

Every record counts, so a repository that was fetched twice can take two places. Ties are broken by
the other output columns, which makes each list the same on every run. Records are filtered
before they are cleaned, so that the filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from daybook.functions.numbers import rounded_percent, rounded_ratio
from daybook.functions.sql import Sql, columns, alias_exprs
from daybook.operators.ranking import top_n_per_key
from daybook.repos.cleaning import clean_repositories, is_known

DAY_KEYS = ["process_date"]

# Text is compared with the snapshot's own date, never with the clock, so a past day can be rebuilt.
_IS_RECENT = "updated_at >= string(process_date)"

_TRENDING_COLUMNS = ("full_name", "stars", "language", "updated_at")

# A day's figures, as aggregates over its ``language_counts``.
PROJECT_TOTALS = {
    "total_projects": "coalesce(sum(projects), 0)",
    "projects_with_stars": "coalesce(sum(starred), 0)",
    "projects_with_description": "coalesce(sum(described), 0)",
    "projects_by_language_count": f"count_if({is_known('language')})",
}


@dataclass(frozen=True)
class TrendingScore:
    """Up to ``star_points`` in proportion to the day's highest star count, plus points for recency."""

    star_points: int = 60
    recent_points: int = 40
    stale_points: int = 20

    def __post_init__(self) -> None:
        if self.star_points <= 0:
            raise ValueError("the score must rise with the stars")

    @property
    def points(self) -> Sql:
        """The score times column ``max_stars``: a whole number, so that ties are exact."""
        recency = f"if({_IS_RECENT}, {self.recent_points:d}BD, {self.stale_points:d}BD)"
        return f"stars * {self.star_points:d}BD + max_stars * {recency}"


DEFAULT_TRENDING_SCORE = TrendingScore()


def _row_number_by(order: Sql, within: Sql = "process_date") -> Sql:
    return f"row_number() OVER (PARTITION BY {within} ORDER BY {order}) AS place"


def _filter_starred(repositories: DataFrame) -> DataFrame:
    return clean_repositories(repositories.filter("stars > 0"))


def most_starred(repositories: DataFrame, limit: int = 10) -> DataFrame:
    """The repositories with the most stars."""
    starred = _filter_starred(repositories).selectExpr(
        *DAY_KEYS, "full_name", "stars", "language", "url"
    )
    return top_n_per_key(
        starred, DAY_KEYS, "stars DESC, full_name, language, url", limit
    )


def most_recent(repositories: DataFrame, limit: int = 10) -> DataFrame:
    """The most recently updated repositories. Times compare as text, so 'yesterday' beats any ISO time."""
    dated = clean_repositories(repositories.filter(is_known("updated_at")))
    shown = dated.selectExpr(
        *DAY_KEYS, "full_name", "updated_at", "stars", "language", "url"
    )
    return top_n_per_key(
        shown, DAY_KEYS, "updated_at DESC, full_name, stars, language, url", limit
    )


def star_rankings(
    repositories: DataFrame,
    limit: int = 10,
    score: TrendingScore = DEFAULT_TRENDING_SCORE,
) -> DataFrame:
    """The lists of ``trending`` and ``most_starred`` from one scan, told apart by ``is_trending``.

    Among equally recent repositories the score rises with the stars. So the leaders by stars of the recent and
    of the stale hold the winners, and the leaders of all repositories hold the maximum that the score needs.
    """
    contests = f"if(updated_at = '', array('all'), array('all', if({_IS_RECENT}, 'recent', 'stale')))"
    ties = "full_name, stars, language, if(is_trending, updated_at, ''), url"
    entrants = _filter_starred(repositories).selectExpr(
        *DAY_KEYS, *_TRENDING_COLUMNS, "url", f"explode({contests}) AS contest"
    )
    entrants = entrants.selectExpr("*", "contest != 'all' AS is_trending")
    return (
        top_n_per_key(entrants, [*DAY_KEYS, "contest"], f"stars DESC, {ties}", limit)
        .selectExpr(
            "* EXCEPT (place)",
            "max(stars) OVER (PARTITION BY process_date) AS max_stars",
        )
        .selectExpr("*", f"if(is_trending, {score.points}, stars) AS points")
        .selectExpr(
            "*",
            _row_number_by(f"points DESC, {ties}", within="process_date, is_trending"),
        )
        .filter(f"place <= {limit:d}")
        .selectExpr("*", f"{rounded_ratio('points', 'max_stars', 2)} AS trending_score")
    )


def trending(
    repositories: DataFrame,
    limit: int = 10,
    score: TrendingScore = DEFAULT_TRENDING_SCORE,
) -> DataFrame:
    """The starred, dated repositories with the highest score. Undated ones still set the maximum."""
    leaders = star_rankings(repositories, limit, score).filter("is_trending")
    return leaders.selectExpr(
        *DAY_KEYS, "place", *_TRENDING_COLUMNS, "trending_score", "url"
    )


def topic_counts(repositories: DataFrame) -> DataFrame:
    """How often each topic occurs; a topic repeated in one list counts each time."""
    mentions = repositories.selectExpr(
        *DAY_KEYS, "explode_outer(topics) AS topic"
    ).filter("topic != ''")
    return mentions.groupBy(*DAY_KEYS, "topic").count()


def top_topics(repositories: DataFrame, limit: int = 10) -> DataFrame:
    """The most frequent topics."""
    return top_n_per_key(
        topic_counts(repositories), DAY_KEYS, "count DESC, topic", limit
    )


def owner_counts(repositories: DataFrame) -> DataFrame:
    """The number of records of each known owner."""
    return (
        repositories.filter(is_known("owner"))
        .groupBy(*DAY_KEYS, "owner")
        .agg(*columns(project_count="count(*)"))
    )


def prolific_owners(repositories: DataFrame, limit: int = 10) -> DataFrame:
    """The known owners with the most records."""
    return top_n_per_key(
        owner_counts(repositories), DAY_KEYS, "project_count DESC, owner", limit
    )


def unique_owners(repositories: DataFrame) -> DataFrame:
    """The number of known owners. As it reads their counts, one plan shares its shuffle with ``prolific_owners``."""
    return (
        owner_counts(repositories)
        .groupBy(*DAY_KEYS)
        .agg(*columns(unique_owners="count_if(project_count > 0)"))
    )


def with_description_flag(repositories: DataFrame) -> DataFrame:
    """Replace the description, which no figure shows, by whether there is one."""
    if "described" in repositories.columns:
        return repositories
    return repositories.selectExpr(
        "* EXCEPT (description)", f"{is_known('description')} AS described"
    )


def language_counts(repositories: DataFrame) -> DataFrame:
    """One row per day and language, known or not. Languages are few, so a day's rows can be ordered in one task."""
    counts = columns(
        projects="count(*)",
        starred="count_if(stars > 0)",
        described="count_if(described)",
        stars="sum(greatest(stars, 0BD))",
    )
    languages = (
        with_description_flag(repositories).groupBy(*DAY_KEYS, "language").agg(*counts)
    )
    return languages.selectExpr(
        "*", f"{rounded_ratio('stars', 'starred', 2)} AS avg_stars"
    )


def _known_language_counts(repositories: DataFrame) -> DataFrame:
    return language_counts(repositories.filter(is_known("language")))


def language_distribution(repositories: DataFrame) -> DataFrame:
    """The number of records in each language, largest first."""
    shown = alias_exprs(language="language", count="projects")
    return _known_language_counts(repositories).selectExpr(
        *DAY_KEYS, _row_number_by("projects DESC, language"), *shown
    )


def stars_by_language(repositories: DataFrame) -> DataFrame:
    """The mean stars of each language's starred repositories, highest first by the unrounded mean."""
    shown = alias_exprs(
        language="language", avg_stars="avg_stars", project_count="starred"
    )
    starred = _known_language_counts(repositories.filter("stars > 0"))
    return starred.selectExpr(
        *DAY_KEYS, _row_number_by("stars / starred DESC, language"), *shown
    )


def language_profile(repositories: DataFrame) -> DataFrame:
    """Each language's records, their share of those with a language, and their mean stars."""
    share = rounded_percent(
        "projects", "sum(projects) OVER (PARTITION BY process_date)"
    )
    return _known_language_counts(repositories).selectExpr(
        *DAY_KEYS,
        "language",
        "projects",
        f"{share} AS share_percent",
        "starred AS starred_projects",
        "avg_stars",
    )


def summary_stats(repositories: DataFrame, listed_topics: int = 10) -> DataFrame:
    """The report's summary, and all ``distinct_topics``. Its ``unique_topics`` counts only those that it lists."""
    topics = columns(
        unique_topics=f"least(count(*), {listed_topics:d})", distinct_topics="count(*)"
    )
    summary = (
        language_counts(repositories).groupBy(*DAY_KEYS).agg(*columns(**PROJECT_TOTALS))
    )
    for one_row_per_day in (
        unique_owners(repositories),
        topic_counts(repositories).groupBy(*DAY_KEYS).agg(*topics),
    ):
        summary = summary.join(broadcast(one_row_per_day), DAY_KEYS, "left")
    return summary.fillna(0)
