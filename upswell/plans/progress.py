"""Progress checkpoints that let a restarted job skip expensive steps it has already completed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import functions as F

from upswell.days import create_dates_df
from upswell.sources.tables import JOB_PROGRESS
from upswell.sources.warehouse import Warehouse


def record_progress(warehouse: Warehouse, milestone: str, days: Iterable[date]) -> None:
    """Record that ``days`` have reached ``milestone``. Call this only after their data is committed."""
    warehouse.append(
        JOB_PROGRESS,
        create_dates_df(warehouse.spark, days).withColumn(
            "milestone", F.lit(milestone)
        ),
    )


def get_completed_days(warehouse: Warehouse, milestone: str) -> set[date]:
    """Return the days that have reached ``milestone``."""
    if not warehouse.was_written(JOB_PROGRESS):
        return set()
    return {
        row.event_date
        for row in warehouse.read(JOB_PROGRESS)
        .filter(F.col("milestone") == milestone)
        .collect()
    }
