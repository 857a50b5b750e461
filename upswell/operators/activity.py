"""Daily activity aggregations that reduce events to at most one row per repo and day."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import matches_measure
from upswell.settings import COUNTED_EVENT_TYPES

REPO_DAY_KEY = ["event_date", "repo_name"]


def count_by_event_type(measures: Iterable[str] = COUNTED_EVENT_TYPES) -> list[Column]:
    """Return aggregate expressions that count staged events by type."""
    return [F.count_if(matches_measure(measure)).alias(measure) for measure in measures]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def aggregate_actor_activity(staged_events: DataFrame) -> DataFrame:
    """Count events per day, repo and actor."""
    return staged_events.groupBy(*REPO_DAY_KEY, "actor_login").agg(
        F.count("*").alias("events_total"), *count_by_event_type()
    )


def aggregate_daily_repo_activity(staged_events: DataFrame) -> DataFrame:
    """Count total events, exact distinct actors and five event types per day and repo. Inactive days have no row.

    For the distinct count, Spark first groups by actor as well, which spreads a hot repo across all tasks. That
    shuffle is optimized away when ``actors_unique`` is unused.
    """
    return staged_events.groupBy(*REPO_DAY_KEY).agg(
        F.count("*").alias("events_total"),
        F.count_distinct("actor_login").alias("actors_unique"),
        *count_by_event_type()
    )


def first_day(df: DataFrame) -> Column:
    """Return the earliest ``event_date`` as a scalar subquery."""
    return df.agg(F.min("event_date")).scalar()


def last_day(df: DataFrame) -> Column:
    """Return the latest ``event_date`` as a scalar subquery."""
    return df.agg(F.max("event_date")).scalar()


def build_date_spine(df: DataFrame, days_after: int = 0) -> DataFrame:
    """Return every date from the earliest ``event_date`` to ``days_after`` days past the latest, with no gaps."""
    date_range = df.agg(
        F.sequence(
            F.min("event_date"), F.date_add(F.max("event_date"), days_after)
        ).alias("days")
    )
    return date_range.select(F.explode("days").alias("event_date"))
