"""The daily repository report: seven rankings and a summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.functions.sql import Sql, columns, alias_exprs, struct
from daybook.operators.dates import with_date_placeholders
from daybook.operators.reports import collect_list_where
from daybook.repos import rankings
from daybook.repos.cleaning import is_known

# Schema of the stored report, in section order. Downstream consumers depend on these field names.
LAYOUT = {
    "top_10_most_starred": "array<struct<full_name string, stars bigint, language string, url string>>",
    "top_10_most_recent": (
        "array<struct<full_name string, updated_at string, stars bigint, language string, url string>>"
    ),
    "distribution_by_language": "array<struct<language string, count bigint>>",
    "top_10_topics": "array<struct<topic string, count bigint>>",
    "avg_stars_by_language": "array<struct<language string, avg_stars double, project_count bigint>>",
    "top_10_trending": (
        "array<struct<full_name string, stars bigint, language string, updated_at string, trending_score double,"
        " url string>>"
    ),
    "top_10_prolific_owners": "array<struct<owner string, project_count bigint>>",
    "summary_stats": (
        "struct<total_projects bigint, projects_with_stars bigint, projects_with_description bigint,"
        " projects_by_language_count bigint, unique_owners bigint, unique_topics bigint>"
    ),
}


def _collect_by_rank(section: str) -> Sql:
    return collect_list_where(f"{section} IS NOT NULL", "place", section)


def _collect_by_language(sort_key: Sql, **fields: Sql) -> Sql:
    entry = struct(language="language", **fields)
    return collect_list_where(
        f"{is_known('language')} AND {sort_key} IS NOT NULL",
        f"-{sort_key}, language",
        entry,
    )


_SECTIONS = {section: _collect_by_rank(section) for section in LAYOUT} | {
    "distribution_by_language": _collect_by_language("projects", count="projects"),
    "avg_stars_by_language": _collect_by_language(
        "try_divide(stars, starred)", avg_stars="avg_stars", project_count="starred"
    ),
    "summary_stats": struct(
        **rankings.PROJECT_TOTALS,
        unique_owners="coalesce(max(unique_owners), 0)",
        unique_topics="count(top_10_topics)",
    ),
}


def report_columns(snapshots: DataFrame) -> DataFrame:
    """Select only the columns the report needs."""
    required_columns = [
        "owner",
        "full_name",
        "url",
        "language",
        "topics",
        "stars",
        "updated_at",
    ]
    return rankings.with_description_flag(snapshots).selectExpr(
        "process_date", "described", *required_columns
    )


def repository_report(snapshots: DataFrame, dates: Sequence[date] = ()) -> DataFrame:
    """Build one report row per ``process_date``, including any ``dates`` that have no records.

    Five column-pruned scans are each reduced to a few rows per day, then combined in a single shuffle.
    ``unique_topics`` is the length of the top topics list, so it is capped at ten.
    """
    star_ranking_exprs = alias_exprs(
        top_10_most_starred="if(is_trending, NULL, struct(full_name, stars, language, url))",
        top_10_trending="if(is_trending, struct(full_name, stars, language, updated_at, trending_score, url), NULL)",
    )
    ranked_sections = {
        "top_10_most_recent": rankings.most_recent(snapshots),
        "top_10_topics": rankings.top_topics(snapshots),
        "top_10_prolific_owners": rankings.prolific_owners(snapshots),
    }
    entry = "struct(* EXCEPT (process_date, place))"
    combined_df = with_date_placeholders(rankings.language_counts(snapshots), dates)
    for section_df in (
        rankings.unique_owners(snapshots),
        rankings.star_rankings(snapshots).selectExpr(
            "process_date", "place", *star_ranking_exprs
        ),
        *(
            df.selectExpr("process_date", "place", f"{entry} AS {name}")
            for name, df in ranked_sections.items()
        ),
    ):
        combined_df = combined_df.unionByName(section_df, allowMissingColumns=True)
    return combined_df.groupBy("process_date").agg(*columns(**_SECTIONS))
