"""Alternatives to the standard trend score."""

from pyspark.sql import DataFrame, SparkSession

from upswell.operators import baselines, regrouped
from upswell.queries.context import DerivedTables


def zero_filled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repos against a baseline that counts inactive days as zero."""
    return baselines.zero_filled_scores(
        DerivedTables(spark, data_dir).stored_activity()
    )


def robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repos against the baseline median, so that one spike doesn't mask the next."""
    return baselines.robust_scores(DerivedTables(spark, data_dir).activity)


def traffic_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each repo's share of total daily events."""
    return baselines.traffic_adjusted_scores(
        DerivedTables(spark, data_dir).stored_activity(["events_total"])
    )


def decayed_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repos against an exponentially weighted baseline over their full history."""
    return baselines.decayed_baseline_scores(DerivedTables(spark, data_dir).activity)


def event_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pushes, pull requests, issues, stars and forks separately."""
    return baselines.event_type_scores(DerivedTables(spark, data_dir).activity)


def hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each repo's high-activity hours against the preceding week."""
    return regrouped.detect_hourly_spikes(DerivedTables(spark, data_dir).staged)


def scores_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend scores computed with and without bot events."""
    tables = DerivedTables(spark, data_dir)
    return regrouped.score_without_bots(tables.staged, tables.table("actor_labels"))


def scores_by_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score activity by repo ID, so that baselines carry over when a repo is renamed."""
    return regrouped.score_by_repo_id(DerivedTables(spark, data_dir).staged_with_ids)


def owner_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score activity by repo owner (user or organisation)."""
    return regrouped.score_owner_trends(DerivedTables(spark, data_dir).staged)
