"""Daily extraction and backfill from the event archive into the raw table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from upswell.days import Day, parse_day
from upswell.operators.events import list_archive_days, extract_events, filter_shards
from upswell.plans.progress import get_completed_days, record_progress
from upswell.plans.raw_tier import write_extracted_events
from upswell.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BACKFILLED = "backfilled"


def extract_days(warehouse: Warehouse, source: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the raw partitions for the given days with the events from their shards, in one Spark job.

    Days with no events in the archive keep their existing rows, which may be the only remaining copy.
    """
    logger.info("Extracting %s", ", ".join(map(str, days)))
    written_days = write_extracted_events(
        warehouse,
        extract_events(filter_shards(source, days), "event_id", usual_days=days),
    )
    for day in sorted(set(days) - set(written_days)):
        logger.warning("The archive has no events of %s", day)


def extract_day(
    warehouse: Warehouse, source: DataFrame, day: Day, append: bool = False
) -> None:
    """Load one day, overwriting its partition. With ``append``, existing rows are kept, so reruns create duplicates."""
    days = [parse_day(day)]
    if append:
        write_extracted_events(
            warehouse,
            extract_events(filter_shards(source, days), "event_id", usual_days=days),
            append=True,
        )
    else:
        extract_days(warehouse, source, days)


def backfill_raw(
    warehouse: Warehouse,
    source: DataFrame,
    before: Day | None = None,
    days_per_batch: int = 31,
) -> list[date]:
    """Load the archive days not yet backfilled, optionally only those earlier than ``before``, and return them.

    Days are written in batches, and progress is checkpointed after each. An interruption loses at most one batch of
    work, and retries are idempotent because each batch overwrites its partitions.
    """
    if days_per_batch < 1:
        raise ValueError("days_per_step must be at least 1")
    cutoff_day = date.max if before is None else parse_day(before)
    completed_days = get_completed_days(warehouse, BACKFILLED)
    pending_days = [
        day
        for day in list_archive_days(source)
        if day < cutoff_day and day not in completed_days
    ]
    for start in range(0, len(pending_days), days_per_batch):
        batch = pending_days[start : start + days_per_batch]
        extract_days(warehouse, source, batch)
        record_progress(warehouse, BACKFILLED, batch)
    return pending_days
