"""The daily job and its steps, each run in a temporary warehouse. Results are read back from the stored tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from upswell.days import Day, collect_distinct_dates, parse_day
from upswell.operators.activity import build_date_spine
from upswell.operators.events import list_archive_days
from upswell.plans import corrections, daily, extract, inventory, marts
from upswell.queries.context import (
    EXAMPLE_DAY,
    EXAMPLE_RUN_TIME,
    DerivedTables,
    create_temp_warehouse,
    create_warehouse_with_marts,
)
from upswell.settings import TrendSettings
from upswell.sources.inputs import Inputs
from upswell.sources.tables import (
    ALERTS_DAILY,
    DAILY_REPO_ACTIVITY,
    DAILY_SUMMARY,
    RAW_EVENTS,
    TRENDING_REPOS_ENRICHED,
)
from upswell.sources.warehouse import Warehouse


def create_warehouse_with_raw_days(
    inputs: Inputs, before: date = date.max
) -> Warehouse:
    """Create a temporary warehouse with raw events for archive days earlier than ``before`` (all days by default)."""
    warehouse = create_temp_warehouse(inputs.spark)
    extract.extract_days(
        warehouse,
        inputs.source,
        [day for day in list_archive_days(inputs.source) if day < before],
    )
    return warehouse


def create_populated_warehouse(inputs: Inputs) -> Warehouse:
    """Create a temporary warehouse with raw events, marts, alerts and summaries for all days."""
    warehouse = create_warehouse_with_raw_days(inputs)
    marts.rebuild_marts(warehouse, inputs)
    days = collect_distinct_dates(
        build_date_spine(warehouse.read(DAILY_REPO_ACTIVITY), days_after=1)
    )
    daily.compute_days(warehouse, days, run_time=EXAMPLE_RUN_TIME)
    return warehouse


def setup_tables(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Set up a warehouse, load one day and rerun setup. Return each table's columns and row count."""
    warehouse = create_temp_warehouse(spark)
    warehouse.setup()
    extract.extract_day(warehouse, Inputs(spark, data_dir).source, day)
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.namespaces)
    reopened_warehouse.setup()
    return inventory.list_catalog_columns(reopened_warehouse)


def extract_day(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Load one day into the raw table and return the stored rows."""
    warehouse = create_temp_warehouse(spark)
    extract.extract_day(warehouse, Inputs(spark, data_dir).source, day)
    return warehouse.read(RAW_EVENTS, [parse_day(day)])


def extract_backfill(
    spark: SparkSession, data_dir: str, pause_before: Day = date(2025, 9, 22)
) -> DataFrame:
    """Backfill the raw table up to ``pause_before``, then resume to completion. Return daily coverage statistics."""
    warehouse = create_temp_warehouse(spark)
    source = Inputs(spark, data_dir).source
    extract.backfill_raw(warehouse, source, before=pause_before)
    extract.backfill_raw(warehouse, source)
    return inventory.compute_raw_coverage(warehouse)


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six derived tables from all raw partitions and return control totals per table and day."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse_with_raw_days(inputs)
    marts.rebuild_marts(warehouse, inputs)
    return inventory.compute_control_totals(warehouse)


def compute_day(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Compute a day's alerts and summary twice to simulate a retry, and return the stored alerts."""
    warehouse = create_warehouse_with_marts(DerivedTables(spark, data_dir))
    daily.compute_day(warehouse, day, run_time=EXAMPLE_RUN_TIME)
    daily.compute_day(warehouse, day, run_time=EXAMPLE_RUN_TIME)
    return warehouse.read(ALERTS_DAILY, [parse_day(day)])


def daily_run(spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY) -> DataFrame:
    """Run the scheduled job for one day with earlier raw partitions preloaded, and return the stored summary."""
    inputs = Inputs(spark, data_dir)
    day = parse_day(day)
    warehouse = create_warehouse_with_raw_days(inputs, before=day)
    daily.run_day(warehouse, inputs, day, run_time=EXAMPLE_RUN_TIME)
    return warehouse.read(DAILY_SUMMARY, [day])


def incremental_day(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Incrementally load one day into marts built from earlier days, and return its stored enriched scores."""
    inputs = Inputs(spark, data_dir)
    day = parse_day(day)
    warehouse = create_warehouse_with_raw_days(inputs, before=day)
    marts.rebuild_marts(warehouse, inputs)
    extract.extract_day(warehouse, inputs.source, day)
    marts.refresh_day(warehouse, inputs, day)
    return warehouse.read(TRENDING_REPOS_ENRICHED, [day])


def recompute_day_alerts(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Store all alerts, recompute one day with lower alert limits and clear the previous day. Return the full table."""
    warehouse = create_warehouse_with_marts(DerivedTables(spark, data_dir))
    day = parse_day(day)
    daily.replace_alerts(warehouse, warehouse.days(TRENDING_REPOS_ENRICHED))
    daily.replace_alerts(
        warehouse, [day], TrendSettings(max_repo_alerts=2, max_language_alerts=1)
    )
    daily.replace_alerts(
        warehouse,
        [day - timedelta(days=1)],
        TrendSettings(max_repo_alerts=0, max_language_alerts=0),
    )
    return warehouse.read(ALERTS_DAILY).select(
        "event_date", "alert_type", "entity", "severity", "trend_score"
    )


def erase_accounts(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Erase accounts labelled as bots, then re-extract one day. Return erased and remaining row counts per day."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_populated_warehouse(inputs)
    days = warehouse.days(RAW_EVENTS)
    erased_counts = corrections.erase_accounts(
        warehouse, inputs, inputs.table("actor_labels").filter("is_bot")
    )
    extract.extract_day(warehouse, inputs.source, day)
    return erased_counts.join(
        inventory.compute_daily_funnel(warehouse, days), "event_date", "right"
    ).fillna(0, "erased_rows")
