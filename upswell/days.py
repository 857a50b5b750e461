"""Date helpers for job parameters. All dates are in UTC."""

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Day = date | str


def parse_day(day: Day) -> date:
    """Return ``day`` as a date. Raise ValueError unless it is a date or a valid ``YYYY-MM-DD`` string."""
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    if isinstance(day, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        return date.fromisoformat(day)
    raise ValueError(f"expected a date written YYYY-MM-DD, got {day!r}")


def yesterday() -> date:
    """Return the last complete UTC day."""
    return datetime.now(UTC).date() - timedelta(days=1)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def create_dates_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with one ``event_date`` row per distinct date."""
    date_array = F.lit(sorted(set(days))).cast("array<date>")
    return spark.range(1, numPartitions=1).select(
        F.explode(date_array).alias("event_date")
    )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``event_date`` values. Dates are low-cardinality, so they are safe to collect."""
    return sorted(df.agg(F.collect_set("event_date")).first()[0])
