"""Repository history across daily snapshots.

Fetches are ordered lexicographically by ``fetched_at``, and rows with the same name and fetch time are duplicates.
After deduplicating to one row per day, the size of any per-repository window is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from daybook.functions.sql import columns, alias_exprs
from daybook.functions.times import (
    ISO_UTC_TIME_PATTERN,
    parse_time,
    epoch_second,
    epoch_to_timestamp,
)
from daybook.operators.dates import with_calendar
from daybook.operators.layout import join_skewed
from daybook.operators.merging import MergeRule
from daybook.operators.ranking import first_per_key, top_n_per_key
from daybook.repos.cleaning import is_known
from daybook.repos.rankings import DEFAULT_TRENDING_SCORE, TrendingScore
from daybook.schemas import REPOSITORY
from daybook.session import checkpoint
from daybook.sources.lake import Lake

_REPOSITORY_WINDOW = "OVER (PARTITION BY full_name ORDER BY process_date)"
_SECONDS_PER_WEEK = 7 * 24 * 3600
_CATALOG_MERGE_RULE = MergeRule(
    ["full_name"],
    ["fetched_at"],
    {"fetches_on": "map_zip_with({old}, {new}, (day, a, b) -> greatest(a, b))"},
)


def latest_repositories(snapshots: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each repository."""
    return first_per_key(snapshots, ["full_name"], "fetched_at DESC")


def latest_repositories_per_day(snapshots: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each repository and snapshot date."""
    return first_per_key(snapshots, ["full_name", "process_date"], "fetched_at DESC")


def merge_catalog(lake: Lake, snapshots: DataFrame) -> None:
    """Upsert complete snapshots into the catalog. A late-arriving older fetch never overwrites a newer one.

    The merge is idempotent because fetch counts are stored per date.
    """
    fetch_counts = (
        snapshots.groupBy("full_name", "process_date")
        .agg(*columns(fetches="count(DISTINCT fetched_at)"))
        .groupBy("full_name")
        .agg(
            *columns(
                fetches_on="map_from_entries(collect_list(struct(process_date, fetches)))"
            )
        )
    )
    incoming = (
        latest_repositories(snapshots)
        .selectExpr(*REPOSITORY)
        .join(fetch_counts, "full_name")
    )
    lake.table("catalog").upsert(incoming, _CATALOG_MERGE_RULE)


def catalog(lake: Lake) -> DataFrame:
    """Read the latest state of every merged repository, with its first and last seen dates and fetch count."""
    fetch_stats = alias_exprs(
        first_seen="array_min(map_keys(fetches_on))",
        last_seen="array_max(map_keys(fetches_on))",
        fetches="aggregate(map_values(fetches_on), 0L, (a, b) -> a + b)",
    )
    return lake.table("catalog").read().selectExpr(*REPOSITORY, *fetch_stats)


def owner_ranking(snapshots: DataFrame) -> DataFrame:
    """Rank owners by distinct repository count across all snapshots. Ties share a rank."""
    # ~stars sorts like -stars but cannot overflow.
    language_aggs = columns(
        projects="count(*)", stars="sum(stars)", top="min(struct(~stars, full_name))"
    )
    owner_aggs = columns(
        project_count="sum(projects)",
        total_stars="sum(stars)",
        languages=f"count_if({is_known('language')})",
        top_repository="min(top).full_name",
    )
    owners = checkpoint(
        latest_repositories(snapshots)
        .filter(is_known("owner"))
        .fillna({"stars": 0})
        .groupBy("owner", "language")
        .agg(*language_aggs)
        .groupBy("owner")
        .agg(*owner_aggs)
    )
    # Rank the distinct counts (fewer than sqrt(2n) for n repositories) to avoid a global sort of the owners.
    rank_expr = "sum(count) OVER (ORDER BY project_count DESC) - count + 1 AS place"
    ranks = (
        owners.groupBy("project_count").count().selectExpr("project_count", rank_expr)
    )
    return owners.join(broadcast(ranks), "project_count").selectExpr(
        *owners.columns, "place"
    )


def star_growth(snapshots: DataFrame) -> DataFrame:
    """Compute each repository's star growth since its previous snapshot with a positive star count."""
    return (
        latest_repositories_per_day(snapshots.filter("stars > 0"))
        .selectExpr(
            "*",
            f"lag(process_date) {_REPOSITORY_WINDOW} AS previous_date",
            f"lag(stars) {_REPOSITORY_WINDOW} AS before",
        )
        .filter("previous_date IS NOT NULL")
        .selectExpr(
            "full_name",
            "process_date",
            "previous_date",
            "stars",
            "stars - before AS gained",
            "(stars - before) / datediff(process_date, previous_date) AS gained_per_day",
            "100D * (stars - before) / before AS growth_percent",
        )
    )


def listing_streaks(snapshots: DataFrame) -> DataFrame:
    """Summarize each repository's streaks of consecutive snapshots (gaps and islands)."""
    streak_aggs = columns(
        length="count(*)",
        first_date="min(process_date)",
        ongoing="bool_or(next_date IS NULL)",
    )
    repository_aggs = columns(
        days_listed="sum(length)",
        streaks="count(*)",
        longest_streak="max(length)",
        longest_from="min(struct(-length, first_date)).first_date",
        current_streak="max(if(ongoing, length, 0))",
    )
    return (
        with_calendar(
            snapshots.select("full_name", "process_date").distinct(), snapshots
        )
        .selectExpr(
            "*", f"snapshot_no - row_number() {_REPOSITORY_WINDOW} AS days_missed"
        )
        .groupBy("full_name", "days_missed")
        .agg(*streak_aggs)
        .groupBy("full_name")
        .agg(*repository_aggs)
    )


def update_frequency(snapshots: DataFrame) -> DataFrame:
    """Compute each repository's update frequency from its distinct ISO update timestamps.

    Timestamps are bucketed by week, which caps each array at the number of seconds in a week. Gaps within
    a week come from the sorted array, and gaps between weeks from a window. The median keeps one counter
    per distinct gap, and gaps totaling s seconds have fewer than sqrt(2s) distinct values.
    """
    weekly_updates = (
        snapshots.selectExpr(
            "full_name",
            f"{epoch_second(parse_time('updated_at', ISO_UTC_TIME_PATTERN))} AS moment",
        )
        .groupBy("full_name", expr(f"moment div {_SECONDS_PER_WEEK} AS week"))
        .agg(*columns(moments="sort_array(collect_set(moment))"))
    )
    gaps_expr = (
        "transform(moments, (moment, index) -> moment - get(moments, index - 1))"
    )
    intra_week_gaps = weekly_updates.selectExpr(
        "full_name", f"explode({gaps_expr}) AS gap"
    ).filter("gap IS NOT NULL")
    inter_week_gaps = weekly_updates.selectExpr(
        "full_name",
        "week",
        *alias_exprs(
            updates="size(moments)",
            earliest="array_min(moments)",
            latest="array_max(moments)",
        ),
    ).selectExpr(
        "*", "earliest - lag(latest) OVER (PARTITION BY full_name ORDER BY week) AS gap"
    )
    frequency_aggs = columns(
        updates="sum(updates)",
        first_update=epoch_to_timestamp("SECOND", "min(earliest)"),
        last_update=epoch_to_timestamp("SECOND", "max(latest)"),
        median_gap_hours="median(gap) / 3600",
    )
    return (
        inter_week_gaps.unionByName(intra_week_gaps, allowMissingColumns=True)
        .groupBy("full_name")
        .agg(*frequency_aggs)
    )


def trending_by_language(
    snapshots: DataFrame, limit: int = 10, score: TrendingScore = DEFAULT_TRENDING_SCORE
) -> DataFrame:
    """Return the top trending repositories per day and language, with their rank in the previous snapshot.

    The previous rank may be far outside the top ``limit``. It is computed with a distributed count of
    higher-ranked rows, which avoids sorting a popular language in a single task.
    """
    group_keys = ["process_date", "language"]
    daily_records = checkpoint(
        latest_repositories_per_day(snapshots).selectExpr(
            *group_keys, "full_name", "stars", "updated_at"
        )
    )
    # One row per day, so this is small enough to broadcast.
    daily_max_stars = checkpoint(
        daily_records.groupBy("process_date").agg(*columns(max_stars="max(stars)"))
    )
    scored = (
        daily_records.filter(
            f"stars > 0 AND {is_known('language')} AND {is_known('updated_at')}"
        )
        .join(
            broadcast(with_calendar(daily_max_stars, daily_max_stars)), "process_date"
        )
        .selectExpr(
            *group_keys,
            "next_date",
            "full_name",
            "stars",
            "max_stars",
            f"{score.points} AS points",
        )
    )
    top_repos = checkpoint(
        top_n_per_key(scored, group_keys, "points DESC, full_name", limit)
    )

    previous_scores = scored.selectExpr(
        "next_date AS process_date", "language", "full_name", "points"
    )
    returning_top_repos = (
        previous_scores.join(top_repos, [*group_keys, "full_name"], "semi")
        .groupBy(*group_keys)
        .agg(
            *columns(
                leaders="collect_list(struct(full_name AS leader, points AS leader_points))"
            )
        )
    )
    previous_ranks = (
        join_skewed(previous_scores, returning_top_repos, group_keys)
        .selectExpr("*", "inline_outer(leaders)")
        .filter(
            "points > leader_points OR points = leader_points AND full_name <= leader"
        )
        .groupBy(*group_keys, expr("leader AS full_name"))
        .agg(*columns(previous_place="int(count(*))"))
    )
    return top_repos.join(
        previous_ranks, [*group_keys, "full_name"], "left"
    ).selectExpr(
        *group_keys,
        "place",
        "full_name",
        "stars",
        "double(points) / max_stars AS trending_score",
        "previous_place",
    )
