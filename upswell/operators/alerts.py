"""Alerts and the daily summary. All functions accept multiple days and process each day independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.scores import meets_any_threshold, severity
from upswell.operators.ranking import (
    order_by_score_desc,
    collect_by_rank,
    top_n_per_group,
)
from upswell.operators.skew import SkewAwareLookup
from upswell.operators.trends import TODAY_COLUMNS, enrich_from_snapshots
from upswell.settings import (
    DEFAULTS,
    LANGUAGE_SEVERITY_THRESHOLDS,
    REPO_SEVERITY_THRESHOLDS,
    TrendSettings,
)

# Summary template. Arguments: date, distinct trending repo count, repo alert count, language alert count.
SUMMARY_FORMAT = "Daily trend summary for %s: Trending repos analyzed: %d. Repo alerts: %d. Language alerts: %d."


def is_alerting(settings: TrendSettings = DEFAULTS) -> Column:
    """Return whether a scored repo-day meets an alert threshold, before the daily cap is applied."""
    return meets_any_threshold(
        {"z_events": settings.z_low, "growth_events_ratio": settings.growth_low}
    )


def build_repo_alerts(
    enriched: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Return each day's top alerting repos by trend score, with severity based on z-score or growth ratio."""
    order = order_by_score_desc("trend_score", "repo_name", "primary_language")
    top_repos = top_n_per_group(
        enriched.filter(is_alerting(settings)),
        ["event_date"],
        order,
        settings.max_repo_alerts,
    )
    return top_repos.select(
        "event_date",
        F.lit("repo").alias("alert_type"),
        F.col("repo_name").alias("entity"),
        severity(REPO_SEVERITY_THRESHOLDS).alias("severity"),
        "trend_score",
        "z_events",
        "growth_events_ratio",
        *TODAY_COLUMNS,
        "primary_language",
    )


def build_repo_alerts_from_snapshots(
    trends: DataFrame,
    languages: DataFrame,
    licenses: DataFrame,
    settings: TrendSettings = DEFAULTS,
) -> DataFrame:
    """Build the same alerts as ``build_repo_alerts`` from scores not yet enriched with metadata.

    Enrichment can duplicate rows but never drops them, so only each day's top rows need it. The snapshots are
    filtered to those few repos to avoid shuffling them.
    """
    order = order_by_score_desc("trend_score", "repo_name")
    top_repos = top_n_per_group(
        trends.filter(is_alerting(settings)),
        ["event_date"],
        order,
        settings.max_repo_alerts,
    )
    candidates = SkewAwareLookup(top_repos, "repo_name")
    snapshots = [
        candidates.join(snapshot, "left_semi") for snapshot in (languages, licenses)
    ]
    return build_repo_alerts(
        enrich_from_snapshots(candidates.rows, *snapshots), settings
    )


def build_language_alerts(
    languages: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Return each day's top languages by total score, with severity based on average score. No threshold applies."""
    order = order_by_score_desc("total_trend_score", "primary_language")
    top_languages = top_n_per_group(
        languages, ["event_date"], order, settings.max_language_alerts
    )
    not_applicable = F.lit(None).cast("double")
    return top_languages.select(
        "event_date",
        F.lit("language").alias("alert_type"),
        F.col("primary_language").alias("entity"),
        severity(LANGUAGE_SEVERITY_THRESHOLDS).alias("severity"),
        F.col("avg_trend_score").alias("trend_score"),
        not_applicable.alias("z_events"),
        not_applicable.alias("growth_events_ratio"),
        *[F.col(f"{measure}_total").alias(measure) for measure in TODAY_COLUMNS],
        "primary_language",
    )


def build_all_alerts(
    enriched: DataFrame, languages: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Return the union of repo and language alerts."""
    return build_repo_alerts(enriched, settings).unionByName(
        build_language_alerts(languages, settings)
    )


def build_daily_summaries(
    days: DataFrame,
    enriched: DataFrame,
    languages: DataFrame,
    alerts: DataFrame,
    settings: TrendSettings = DEFAULTS,
) -> DataFrame:
    """Build the summary text, top repos and top languages for every ``event_date`` in ``days``, even without data."""

    def collect_top_names(
        df: DataFrame, score_col: str, name_col: str, alias: str
    ) -> DataFrame:
        top_rows = top_n_per_group(
            df,
            ["event_date"],
            order_by_score_desc(score_col, name_col),
            settings.top_count,
        )
        return top_rows.groupBy("event_date").agg(
            collect_by_rank(F.col(name_col)).alias(alias)
        )

    alert_counts = [
        F.count_if(F.col("alert_type") == kind).alias(f"{kind}_alerts")
        for kind in ("repo", "language")
    ]
    for daily_agg in (
        enriched.groupBy("event_date").agg(
            F.count_distinct("repo_name").alias("repos")
        ),
        alerts.groupBy("event_date").agg(*alert_counts),
        collect_top_names(enriched, "trend_score", "repo_name", "top_repos"),
        collect_top_names(
            languages, "total_trend_score", "primary_language", "top_languages"
        ),
    ):
        days = days.join(daily_agg, "event_date", "left")
    counts = [
        F.zeroifnull(column) for column in ("repos", "repo_alerts", "language_alerts")
    ]
    return days.select(
        "event_date",
        F.format_string(
            SUMMARY_FORMAT, F.col("event_date").cast("string"), *counts
        ).alias("summary_text"),
        *[
            F.coalesce(column, F.array()).alias(column)
            for column in ("top_repos", "top_languages")
        ],
    )
