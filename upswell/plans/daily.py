"""The scheduled daily pipeline, from archive extraction to alerts and summaries."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.days import (
    Day,
    create_dates_df,
    collect_distinct_dates,
    parse_day,
    yesterday,
)
from upswell.operators.alerts import build_all_alerts, build_daily_summaries
from upswell.operators.events import filter_shards
from upswell.plans.extract import extract_day
from upswell.plans.ledger import RunLedger
from upswell.plans.maintenance import merge_late_events
from upswell.plans.marts import rebuild_marts, refresh_day, rescore_after
from upswell.settings import DEFAULTS, TrendSettings
from upswell.sources.inputs import Inputs
from upswell.sources.tables import (
    ALERTS_DAILY,
    DAILY_REPO_ACTIVITY,
    DAILY_SUMMARY,
    TRENDING_LANGUAGES_DAILY,
    TRENDING_REPOS_ENRICHED,
)
from upswell.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A fixed timestamp, a per-day expression over ``event_date``, or None for the current time.
RunTimestamp = datetime | Column | None


def run_day(
    warehouse: Warehouse,
    inputs: Inputs,
    day: Day | None = None,
    settings: TrendSettings = DEFAULTS,
    run_time: datetime | None = None,
) -> date:
    """Extract a day (yesterday by default), rebuild all marts, and write the day's alerts and summary.

    Each step overwrites its own output, so the job is safe to rerun after a failure at any point. Every write is
    recorded in the run ledger.
    """
    day = yesterday() if day is None else parse_day(day)
    run_time = _as_utc(run_time)
    warehouse.setup()
    ledger = RunLedger(warehouse)
    with ledger.step("extract", filter_shards(inputs.source, [day])):
        extract_day(warehouse, inputs.source, day)
    with ledger.step("transform"):
        rebuild_marts(warehouse, inputs, settings)
    with ledger.step("compute"):
        compute_day(warehouse, day, settings, run_time)
    return day


def add_day(
    warehouse: Warehouse,
    inputs: Inputs,
    day: Day | None = None,
    settings: TrendSettings = DEFAULTS,
    run_time: datetime | None = None,
) -> list[date]:
    """Incrementally process the latest day or backfill a missed one, and return the recomputed days.

    Unlike ``run_day``, cost scales with one day's volume rather than the full history. Other days keep the labels and
    settings they were computed with.
    """
    day = yesterday() if day is None else parse_day(day)
    warehouse.setup()
    ledger = RunLedger(warehouse, count_tables=False)
    with ledger.step("extract", filter_shards(inputs.source, [day])):
        extract_day(warehouse, inputs.source, day)
    with ledger.step("transform"):
        rescored_days = refresh_day(warehouse, inputs, day, settings)
    with ledger.step("compute"):
        compute_days(warehouse, rescored_days, settings, run_time)
    return rescored_days


def reprocess_late_events(
    warehouse: Warehouse,
    inputs: Inputs,
    since: Day | None = None,
    settings: TrendSettings = DEFAULTS,
    run_time: datetime | None = None,
) -> list[date]:
    """Merge late events into the stored days (from ``since`` onward, if given) and recompute downstream tables.

    Returns the recomputed days.
    """
    start_day = date.min if since is None else parse_day(since)
    stored_days = [
        day for day in warehouse.days(DAILY_REPO_ACTIVITY) if day >= start_day
    ]
    merged = merge_late_events(warehouse, inputs.source, stored_days)
    rescored_days = rescore_after(
        warehouse, inputs, collect_distinct_dates(merged), settings
    )
    compute_days(warehouse, rescored_days, settings, run_time)
    return rescored_days


def compute_day(
    warehouse: Warehouse,
    day: Day,
    settings: TrendSettings = DEFAULTS,
    run_time: datetime | None = None,
) -> None:
    """Compute one day's alerts and summary from the stored marts, overwriting existing results."""
    compute_days(warehouse, [parse_day(day)], settings, run_time)


def compute_days(
    warehouse: Warehouse,
    days: Sequence[date],
    settings: TrendSettings = DEFAULTS,
    run_time: RunTimestamp = None,
) -> None:
    """Overwrite the alerts, then the summaries, for the given days. Summaries count the persisted alerts."""
    run_time = _to_timestamp_column(run_time)
    replace_alerts(warehouse, days, settings, run_time)
    alerts = warehouse.read(ALERTS_DAILY, days)
    summaries = build_daily_summaries(
        create_dates_df(warehouse.spark, days),
        *_read_marts(warehouse, days),
        alerts,
        settings
    )
    warehouse.replace_days(DAILY_SUMMARY, with_created_at(summaries, run_time), days)


def replace_alerts(
    warehouse: Warehouse,
    days: Sequence[date],
    settings: TrendSettings = DEFAULTS,
    run_time: RunTimestamp = None,
) -> None:
    """Overwrite the alerts for the given days, clearing days that no longer have any."""
    logger.info("Computing alerts for %s", ", ".join(map(str, days)))
    warehouse.replace_days(
        ALERTS_DAILY,
        with_created_at(
            build_all_alerts(*_read_marts(warehouse, days), settings), run_time
        ),
        days,
    )


def with_created_at(df: DataFrame, run_time: RunTimestamp) -> DataFrame:
    """Add a ``created_at`` column set to ``run_time``, or to the current time if it is None."""
    return df.withColumn("created_at", _to_timestamp_column(run_time))


def _read_marts(
    warehouse: Warehouse, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(TRENDING_REPOS_ENRICHED, days), warehouse.read(
        TRENDING_LANGUAGES_DAILY, days
    )


def _to_timestamp_column(run_time: RunTimestamp) -> Column:
    return run_time if isinstance(run_time, Column) else F.lit(_as_utc(run_time))


def _as_utc(run_time: datetime | None) -> datetime:
    """Convert ``run_time`` to UTC, defaulting to now. Naive datetimes are treated as UTC, not local time."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)
