"""Drill-down from a repo's trend to its underlying events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.days import Day, parse_day
from upswell.plans.raw_tier import list_raw_days, raw_events
from upswell.sources.tables import STAGE_EVENTS
from upswell.sources.warehouse import Warehouse

TIERS = ("raw", "staging")


def read_repo_events(
    warehouse: Warehouse, tier: str, repo_name: str, start_day: Day, end_day: Day
) -> DataFrame:
    """Return the events that exactly match ``repo_name``, from ``start_day`` to ``end_day`` inclusive.

    Only partitions in the date range are listed. Files are clustered by repo name, so Parquet footer statistics allow
    non-matching files to be skipped.
    """
    start = parse_day(start_day)
    end = parse_day(end_day)
    if tier not in TIERS:
        raise ValueError(f"tier must be one of {TIERS}, got {tier!r}")
    if end < start:
        raise ValueError(f"the last day, {end}, lies before the first, {start}")
    if tier == "raw":
        days = [day for day in list_raw_days(warehouse) if start <= day <= end]
        events = raw_events(warehouse, days).withColumnRenamed("type", "event_type")
    else:
        events = warehouse.read(STAGE_EVENTS).filter(
            F.col("event_date").between(start, end)
        )
    return events.filter(F.col("repo_name") == F.lit(repo_name))
