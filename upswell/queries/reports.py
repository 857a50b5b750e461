"""Analyst reports: rankings, alert analysis, audience metrics and payload metrics."""

from pyspark.sql import DataFrame, SparkSession

from upswell.operators import (
    alert_analysis,
    audiences,
    breakdowns,
    leaderboards,
    payloads,
)
from upswell.queries.context import DerivedTables


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending repos per week and language."""
    data = DerivedTables(spark, data_dir)
    return leaderboards.build_weekly_leaderboard(data.trends, data.languages)


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day rank changes for the top 50 repos."""
    return leaderboards.compute_rank_changes(
        DerivedTables(spark, data_dir).stored_activity()
    )


def cold_start_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-activity repos that cannot trigger alerts because they have no usable baseline."""
    return leaderboards.find_cold_start_repos(DerivedTables(spark, data_dir).activity)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerting days into episodes, with one row per episode."""
    return alert_analysis.build_alert_episodes(
        DerivedTables(spark, data_dir).stored_activity()
    )


def post_alert_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much activity is sustained over the three days after an alert, by severity."""
    return alert_analysis.backtest_alerts(
        DerivedTables(spark, data_dir).stored_activity()
    )


def alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top account, top event type, peak hour and newcomers for each alerting repo-day."""
    data = DerivedTables(spark, data_dir)
    return alert_analysis.explain_alerts(data.trends, data.staged)


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily repo alerts under each settings profile."""
    data = DerivedTables(spark, data_dir)
    return alert_analysis.sweep_settings(
        data.stored_activity(), data.table("settings_profiles")
    )


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, stars, repos and accounts for every combination of day, language and license."""
    data = DerivedTables(spark, data_dir)
    return breakdowns.build_activity_cube(data.staged, data.languages, data.licenses)


def language_byte_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each repo's daily activity across its languages in proportion to bytes of code."""
    data = DerivedTables(spark, data_dir)
    return breakdowns.allocate_activity_by_language(data.activity, data.languages)


def rolling_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling, new and cumulative distinct account counts per repo."""
    return audiences.count_rolling_actors(DerivedTables(spark, data_dir).staged)


def payload_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, plus pull request and issue actions (opened, merged, closed), per day and repo."""
    return payloads.aggregate_payload_activity(DerivedTables(spark, data_dir).staged)


def pull_request_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closed and merged pull request counts and cycle times per repo."""
    return payloads.compute_pull_request_cycle_times(
        DerivedTables(spark, data_dir).staged
    )


def newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day retention for repo-days with large newcomer cohorts."""
    return audiences.compute_newcomer_retention(DerivedTables(spark, data_dir).staged)
