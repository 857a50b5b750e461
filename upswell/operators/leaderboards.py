"""Rankings of scored repo-days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import or_unknown
from upswell.functions.scores import round_score
from upswell.operators.activity import REPO_DAY_KEY, last_day
from upswell.operators.dimension import deduplicate_languages
from upswell.operators.ranking import order_by_score_desc, first_by, top_n_per_group
from upswell.operators.skew import with_row_number
from upswell.operators.trends import (
    TODAY_COLUMNS,
    select_daily_measures,
    score_series,
    series_window,
    trending_repos,
)
from upswell.settings import DEFAULTS, TrendSettings


def build_weekly_leaderboard(
    trends: DataFrame, languages: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top repos by total score per language and week (Monday to Sunday)."""
    weekly = trends.groupBy(
        F.trunc("event_date", "week").alias("week_start"), "repo_name"
    ).agg(
        F.count("*").alias("days"),
        F.sum("events_today").alias("events"),
        F.sum("trend_score").alias("total_score"),
        first_by("event_date", -round_score("trend_score"), "event_date").alias(
            "best_day"
        ),
    )
    enriched = weekly.join(deduplicate_languages(languages), "repo_name", "left")
    enriched = enriched.withColumn("primary_language", or_unknown("primary_language"))
    group_cols = ["week_start", "primary_language"]
    top_repos = top_n_per_group(
        enriched, group_cols, order_by_score_desc("total_score", "repo_name"), size
    )
    return top_repos.select(
        *group_cols, "place", "repo_name", "days", "events", "total_score", "best_day"
    )


def compute_rank_changes(
    activity: DataFrame, settings: TrendSettings = DEFAULTS, size: int = 50
) -> DataFrame:
    """Compute day-over-day rank changes for the top ``size`` repos, reporting exact ranks even beyond the cutoff."""
    scores = trending_repos(activity, settings).select(*REPO_DAY_KEY, "trend_score")
    ranked = with_row_number(
        scores, ["event_date"], [-round_score("trend_score"), "repo_name"]
    )
    stacked_ranks = ranked.selectExpr(
        "repo_name",
        "stack(2, event_date, place, NULL, event_date + 1, NULL, place) AS (event_date, place, previous_place)",
    )
    ranks = stacked_ranks.groupBy(*REPO_DAY_KEY).agg(
        *[F.max(name).cast("int").alias(name) for name in ("place", "previous_place")]
    )
    rank = F.col("place")
    previous_rank = F.col("previous_place")
    movement = (
        F.when(previous_rank.isNull() | (previous_rank > size), "entered")
        .when(rank.isNull() | (rank > size), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    top_repos = ranks.filter(
        (F.least(rank, previous_rank) <= size)
        & (F.col("event_date") <= last_day(activity))
    )
    return top_repos.withColumn("movement", movement)


def find_cold_start_repos(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Return high-activity repo-days that lack a usable baseline for alerts, with the reason, ranked by actor count."""
    series = select_daily_measures(activity).withColumn(
        "last_active", F.lag("event_date").over(series_window())
    )
    reason = (
        F.when(F.isnull("last_active"), "new")
        .when(F.col("prior_days") == 0, "revived")
        .when(F.col("prior_days") == 1, "one_day")
        .otherwise("flat")
    )
    unscored = score_series(series, settings).filter("z_events IS NULL")
    with_reason = unscored.select(
        *REPO_DAY_KEY, *TODAY_COLUMNS, reason.alias("reason"), "last_active"
    )
    ranked = with_row_number(
        with_reason,
        ["event_date"],
        [-F.col("actors_today"), -F.col("events_today"), "repo_name"],
    )
    return ranked.withColumn("place", F.col("place").cast("int"))
