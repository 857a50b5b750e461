"""Streaming ingestion of events into the raw tier."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from upswell.functions.times import utc_date, format_utc_timestamp
from upswell.operators.events import flatten
from upswell.operators.skew import SkewAwareLookup
from upswell.scratch import materialize
from upswell.sources.batches import read_batches
from upswell.sources.feeds import ACCEPTED, line_feed, parse_lines
from upswell.sources.tables import (
    RAW_FILE_EVENTS,
    REJECTED_EVENTS,
    REJECTED_LINES,
    UNIQUE_EVENTS,
)
from upswell.sources.warehouse import Warehouse
from upswell.streaming.sinks import batch_writer, write_batch
from upswell.tasks import small_tasks

EVENT_DEDUP_KEYS = ["event_id", "created_at", "type", "repo_name", "actor_login"]

_ARRIVAL_WINDOW = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)


def archive_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest a stream of archive lines into the raw tier by day, quarantining malformed lines with a reason."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            batch_df.withColumn(
                "line", F.when(F.col("status") != ACCEPTED, F.col("line"))
            )
        )
        write_batch(
            warehouse,
            RAW_FILE_EVENTS,
            parsed_df.filter(F.col("status") == ACCEPTED),
            batch_id,
        )
        write_batch(
            warehouse,
            REJECTED_LINES,
            parsed_df.filter(F.col("status") != ACCEPTED),
            batch_id,
        )

    return batch_writer(
        parse_lines(lines_df), warehouse, "archive_lines", process_batch
    )


def ingest_archive_files(warehouse: Warehouse, landing_dir: str) -> None:
    """Ingest unprocessed files from the landing directory, blocking until complete.

    Runs the stream with an ``availableNow`` trigger, so scheduled and continuous ingestion share one checkpoint.
    """
    archive_lines(line_feed(warehouse.spark, landing_dir), warehouse).trigger(
        availableNow=True
    ).start().awaitTermination()


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return every ingested line with its status and either the parsed event or the rejected raw text."""
    accepted_df = read_batches(warehouse, RAW_FILE_EVENTS).select(
        F.lit(ACCEPTED).alias("status"),
        "event_id",
        "event_date",
        "created_at",
        "type",
        "repo_name",
        "actor_login",
    )
    rejected_df = warehouse.read(REJECTED_LINES).selectExpr(
        "status", "line AS bad_line"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def count_ingested_lines_per_hour(warehouse: Warehouse) -> DataFrame:
    """Count ingested lines and distinct repos by status and UTC event hour (``none`` for rejected lines)."""
    event_hour = F.coalesce(
        F.substring_index(format_utc_timestamp("created_at"), ":", 1), F.lit("none")
    )
    by_hour = read_ingested_lines(warehouse).groupBy(
        "status", event_hour.alias("event_hour")
    )
    return by_hour.agg(
        F.count("*").alias("lines"), F.count_distinct("repo_name").alias("repos")
    )


def deduplicate_event_stream(
    stream_df: DataFrame, warehouse: Warehouse, max_age: timedelta = timedelta(hours=72)
) -> DataStreamWriter:
    """Deduplicate the event stream and quarantine rows with missing or out-of-range timestamps.

    A timestamp is valid if it is before the end of the arrival hour and at most ``max_age`` before its start. An event
    is new unless an earlier batch wrote it to its date partition. No watermark is used, so files may arrive in any order.
    """
    age_micros = F.unix_micros("archive_hour") - F.unix_micros("created_at")
    rejection_reason = (
        F.when(age_micros.isNull(), "no_time")
        .when(age_micros <= -_ARRIVAL_WINDOW // _MICROSECOND, "in_the_future")
        .when(age_micros > max_age // _MICROSECOND, "too_old")
    )
    classified_df = flatten(stream_df).select(
        *EVENT_DEDUP_KEYS, "archive_hour", rejection_reason.alias("reason")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = batch_df.filter("reason IS NULL").select(
            utc_date("created_at").alias("event_date"), *EVENT_DEDUP_KEYS
        )
        days, row_count = accepted_df.agg(
            F.collect_set("event_date"), F.count("*")
        ).first()
        existing_df = (
            warehouse.read(UNIQUE_EVENTS, days)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        with small_tasks(batch_df.sparkSession, row_count):
            write_batch(
                warehouse,
                UNIQUE_EVENTS,
                _filter_new_events(accepted_df, existing_df),
                batch_id,
            )
        write_batch(
            warehouse, REJECTED_EVENTS, batch_df.filter("reason IS NOT NULL"), batch_id
        )

    return batch_writer(classified_df, warehouse, "unique_events", process_batch)


def _filter_new_events(events_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct events in ``events_df`` that are not in ``existing_df``.

    An event must be new if its hash is unique in the batch and it is later than every existing event. Only the other
    events are shuffled and compared on all keys, unless there are too many to broadcast their hashes.
    """
    max_existing_micros = F.lit(
        existing_df.agg(F.unix_micros(F.max("created_at"))).first()[0]
    )
    events_df, existing_df = (
        df.withColumn("digest", F.xxhash64(*EVENT_DEDUP_KEYS))
        for df in (events_df, existing_df)
    )
    is_possible_duplicate = (F.count("*") > 1) | F.bool_or(
        F.unix_micros("created_at") <= max_existing_micros
    )
    digests_df = events_df.groupBy("digest").agg(
        is_possible_duplicate.alias("in_doubt")
    )
    duplicate_candidates = SkewAwareLookup(
        digests_df.filter("in_doubt").select("digest"), "digest"
    )
    if not duplicate_candidates.is_small:
        return _filter_new_events_by_grouping(events_df, existing_df)
    deduplicated_df = _filter_new_events_by_grouping(
        duplicate_candidates.join(events_df, "left_semi"),
        duplicate_candidates.join(existing_df, "left_semi"),
    )
    return (
        duplicate_candidates.join(events_df, "left_anti")
        .drop("digest")
        .unionByName(deduplicated_df)
    )


def _filter_new_events_by_grouping(
    events_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the same rows as ``_filter_new_events`` by shuffling both inputs once. Grouping treats nulls as equal."""
    combined_df = events_df.withColumn("seen", F.lit(False)).unionByName(
        existing_df.withColumn("seen", F.lit(True))
    )
    distinct_df = combined_df.groupBy("event_date", *EVENT_DEDUP_KEYS).agg(
        F.bool_or("seen").alias("seen")
    )
    return distinct_df.filter("NOT seen").drop("seen")
