"""Staging tables and marts over the full history, computed directly from the inputs."""

from pyspark.sql import DataFrame, SparkSession

from upswell.days import Day, parse_day
from upswell.operators import alerts, dimension, events, trends
from upswell.queries.context import EXAMPLE_DAY, DerivedTables
from upswell.scratch import materialize


def event_type_histogram(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Return the 50 most frequent event types in a day's shard."""
    return events.event_type_histogram(
        DerivedTables(spark, data_dir).source, parse_day(day)
    )


def sample_rows(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Return 50 arbitrary flattened rows from a day's shard."""
    return events.sample_rows(DerivedTables(spark, data_dir).source, parse_day(day))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose date matches their shard and whose repo and account are non-null."""
    return DerivedTables(spark, data_dir).staged


def daily_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total events, distinct accounts and five event types per day and repo."""
    return DerivedTables(spark, data_dir).activity


def repo_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary language, language list and license of every active repo."""
    data = DerivedTables(spark, data_dir)
    return dimension.repo_dim(data.staged, data.languages, data.licenses)


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active repo-day's mean and stddev of events, accounts and stars over the preceding 14 days."""
    return trends.compute_trailing_baseline(DerivedTables(spark, data_dir).activity)


def trending_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth ratios, z-scores and trend scores for repo-days that meet the minimum event count."""
    return DerivedTables(spark, data_dir).trends


def trending_repos_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored repo-days enriched with language and license."""
    return DerivedTables(spark, data_dir).enriched


def trending_languages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend totals and the top five repos per day and language."""
    return trends.aggregate_trending_languages(
        materialize(DerivedTables(spark, data_dir).enriched)
    )


def repo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build repo alerts for all days."""
    return alerts.build_repo_alerts(DerivedTables(spark, data_dir).enriched)


def language_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build language alerts for all days."""
    return alerts.build_language_alerts(trending_languages_daily(spark, data_dir))


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary per day, from the first event date through the day after the last."""
    return DerivedTables(spark, data_dir).served().summaries.drop("created_at")
