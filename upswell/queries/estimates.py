"""Approximate counts and quantiles with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from upswell.operators import sketches
from upswell.plans import reach
from upswell.queries.context import DerivedTables, create_temp_warehouse


def approx_daily_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily repo activity with approximate distinct account counts."""
    return sketches.estimate_daily_actors(DerivedTables(spark, data_dir).staged)


def approx_language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and language, then estimate daily and 14-day distinct accounts from the sketches alone."""
    data = DerivedTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    reach.store_sketches(warehouse, data.staged, data.languages)
    return reach.read_language_reach(warehouse)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of events per repo, to help tune the minimum event count for scoring."""
    return sketches.estimate_activity_quantiles(DerivedTables(spark, data_dir).activity)


def approx_heavy_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that produce at least 1% of a day's events."""
    return sketches.find_heavy_hitters(DerivedTables(spark, data_dir).staged)
