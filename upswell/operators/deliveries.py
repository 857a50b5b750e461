"""Duplicate and late-arriving events in the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.times import HOUR_SECONDS, period_start, shard_date
from upswell.operators.events import (
    flatten,
    has_repo_and_actor,
    is_in_event_date_shard,
    extract_and_stage,
)
from upswell.operators.skew import SkewAwareLookup, aggregate_high_cardinality

MAX_DAYS_LATE = 14

# Inclusive upper bound of each delay bucket, in hours from the event hour to the arrival hour.
DELAY_BUCKETS = {
    "early": -1,
    "same_hour": 0,
    "6_hours": 6,
    "1_day": 24,
    "3_days": 72,
    "14_days": 336,
}


def deduplicate_deliveries(source: DataFrame) -> DataFrame:
    """Keep each event's earliest delivery, adding the delivery count and last archive hour.

    Uses an aggregation rather than a window, so a heavily duplicated event does not skew a single task.
    """
    value_cols = [
        "shard",
        "archive_hour",
        "created_at",
        "type",
        "repo_name",
        "actor_login",
        "payload",
    ]
    per_event = aggregate_high_cardinality(
        flatten(source).select("event_id", *value_cols),
        "event_id",
        F.min_by(F.struct(*value_cols), "archive_hour").alias("first"),
        F.count("*").alias("deliveries"),
        F.max("archive_hour").alias("last_archive_hour"),
    )
    return per_event.select("event_id", "first.*", "deliveries", "last_archive_hour")


def late_events(source: DataFrame, max_days_late: int = MAX_DAYS_LATE) -> DataFrame:
    """Return late-arriving events missed by the daily extract, deduplicated and with their original event date."""
    days_late = F.datediff(shard_date(F.col("shard")), "event_date")
    late = flatten(source).filter(
        has_repo_and_actor()
        & ~is_in_event_date_shard()
        & days_late.between(1, max_days_late)
    )
    event = F.struct(
        "event_date", F.col("type").alias("event_type"), "repo_name", "actor_login"
    )
    late_lookup = SkewAwareLookup(
        late.groupBy("event_id").agg(F.min_by(event, "archive_hour").alias("event")),
        "event_id",
    )
    on_time_ids = extract_and_stage(source, "event_id").select("event_id")
    if late_lookup.is_small:
        on_time_ids = late_lookup.join(on_time_ids, "left_semi")
    return late_lookup.rows.join(
        on_time_ids.distinct(), "event_id", "left_anti"
    ).select("event_id", "event.*")


def compute_delivery_delays(source: DataFrame) -> DataFrame:
    """Compute each shard's delivery delay distribution and the number of rows missed by the daily extract.

    Use this to choose the lookback for merging late events or the retention period for streaming state.
    """
    seconds_late = F.unix_seconds("archive_hour") - F.unix_seconds(
        period_start("created_at", HOUR_SECONDS)
    )
    buckets = [
        F.when(seconds_late <= hours * HOUR_SECONDS, bucket)
        for bucket, hours in DELAY_BUCKETS.items()
    ]
    delay = F.when(seconds_late.isNull(), "unknown").otherwise(
        F.coalesce(*buckets, F.lit("longer"))
    )
    per_bucket = flatten(source).groupBy("shard", delay.alias("delay"))
    row_count = F.count("*")
    counts = per_bucket.agg(
        row_count.alias("deliveries"),
        (row_count - F.count_if(is_in_event_date_shard())).alias("not_extracted"),
    )
    return counts.withColumn(
        "share",
        F.col("deliveries") / F.sum("deliveries").over(Window.partitionBy("shard")),
    )
