"""Model training and prediction queries. Models and holdout metrics are saved to the scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from upswell.days import Day, parse_day
from upswell.learning import bots, forecast, languages, moments, profiles
from upswell.queries.context import DerivedTables
from upswell.scratch import scratch_path


def forecast_repo_events(
    spark: SparkSession, data_dir: str, cutoff: Day = date(2025, 9, 28)
) -> DataFrame:
    """Forecast next-day event counts for trending repos from ``cutoff`` onward, training on earlier days."""
    activity = DerivedTables(spark, data_dir).stored_activity(forecast.COUNT_COLUMNS)
    return forecast.forecast_next_day(
        activity, parse_day(cutoff), scratch_path(spark, "forecast")
    ).predictions


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend score weights on historical data and return them alongside the current weights."""
    return moments.fit_score_weights(DerivedTables(spark, data_dir).stored_activity())


def classify_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each active account is a bot or a star seller."""
    data = DerivedTables(spark, data_dir)
    return bots.classify_accounts(
        data.staged, data.table("actor_labels"), scratch_path(spark, "bots")
    ).predictions


def infer_repo_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of repos without metadata, and of holdout repos used for evaluation."""
    data = DerivedTables(spark, data_dir)
    return languages.infer_languages(
        data.staged, data.languages, scratch_path(spark, "languages")
    ).predictions


def cluster_repo_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-activity repos into five clusters by event type distribution."""
    return profiles.cluster_repos(
        DerivedTables(spark, data_dir).activity, scratch_path(spark, "profiles")
    )


def activity_mix_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each high-activity repo-day by its distance from the typical activity mix."""
    return moments.unusual_activity_mixes(DerivedTables(spark, data_dir).activity)
