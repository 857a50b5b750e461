"""Intraday trend signals computed from the live event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from upswell.functions.labels import matches_measure, or_unknown
from upswell.functions.times import HOUR_SECONDS, period_start, utc_date
from upswell.operators.activity import REPO_DAY_KEY, sum_columns, count_by_event_type
from upswell.operators.dimension import deduplicate_languages
from upswell.operators.events import extract_and_stage
from upswell.operators.ranking import top_n_per_group
from upswell.scratch import materialize
from upswell.settings import DEFAULTS, TrendSettings
from upswell.sources import tables
from upswell.sources.warehouse import Warehouse
from upswell.streaming.sinks import RunningAggregate, batch_writer
from upswell.tasks import small_tasks

MIN_BURST_STARS = 10

_BURST_WINDOW_SECONDS = HOUR_SECONDS
_BURST_SLIDE_SECONDS = HOUR_SECONDS // 4


def threshold_crossings(
    stream_df: DataFrame, warehouse: Warehouse, settings: TrendSettings = DEFAULTS
) -> DataStreamWriter:
    """Record when each repo's daily event count reaches the scoring threshold.

    A repo-day is emitted in the batch where it reaches the threshold. A late event can move the crossing time earlier,
    so each batch stores the repo-day's event count and up to ``threshold`` of its earliest timestamps.
    """
    threshold = max(settings.min_events, 1)

    def build_partials(events_df: DataFrame) -> DataFrame:
        counts_df = events_df.groupBy(*REPO_DAY_KEY).agg(
            F.count("*").alias("events_today")
        )
        earliest_by_repo_day = top_n_per_group(
            events_df, REPO_DAY_KEY, ["created_at"], threshold
        ).groupBy(*REPO_DAY_KEY)
        return counts_df.join(
            earliest_by_repo_day.agg(F.collect_list("created_at").alias("earliest")),
            REPO_DAY_KEY,
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        # Each repo-day has only a few partial aggregates, so shuffle whole arrays instead of exploding them.
        earliest_timestamps = F.slice(
            F.sort_array(F.flatten(F.collect_list("earliest"))), 1, threshold
        )
        return partials_df.groupBy(*REPO_DAY_KEY).agg(
            *sum_columns("events_today"), earliest_timestamps.alias("earliest")
        )

    def compute_crossings(partials_df: DataFrame) -> DataFrame:
        timestamp_columns = {
            "first_at": F.array_min("earliest"),
            "crossed_at": F.array_max("earliest"),
        }
        return (
            merge_partials(partials_df)
            .filter(F.col("events_today") >= threshold)
            .withColumns(timestamp_columns)
        )

    aggregate = RunningAggregate(
        tables.CROSSING_PARTIALS,
        tables.THRESHOLD_CROSSINGS,
        REPO_DAY_KEY,
        merge_partials,
        compute_crossings,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregate.add(warehouse, build_partials(batch_df), batch_id)

    staged_df = extract_and_stage(stream_df).select(
        *REPO_DAY_KEY, "created_at", "actor_login"
    )
    return batch_writer(staged_df, warehouse, "threshold_crossings", process_batch)


def detect_star_bursts(
    stream_df: DataFrame, warehouse: Warehouse, min_stars: int = MIN_BURST_STARS
) -> DataStreamWriter:
    """Detect one-hour windows, sliding every 15 minutes, in which a repo gains at least ``min_stars`` stars.

    Stars are pre-aggregated by 15-minute slot and account. Windows are partitioned by start date, so stars from just
    after midnight are also written to the previous day's partition.
    """
    aggregate = build_star_burst_aggregate(min_stars)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot_start = period_start("created_at", _BURST_SLIDE_SECONDS)
        first_window_start = F.timestamp_seconds(
            F.unix_seconds(slot_start) - _BURST_WINDOW_SECONDS + _BURST_SLIDE_SECONDS
        )
        partition_dates = F.explode(
            F.array_distinct(F.array(utc_date(first_window_start), "event_date"))
        )
        by_slot = batch_df.withColumn("event_date", partition_dates).groupBy(
            *REPO_DAY_KEY, slot_start.alias("slot_start"), "actor_login"
        )
        aggregate.add(warehouse, by_slot.agg(F.count("*").alias("stars")), batch_id)

    staged_df = (
        extract_and_stage(stream_df)
        .filter(matches_measure("stars"))
        .select(*REPO_DAY_KEY, "created_at", "actor_login")
    )
    return batch_writer(staged_df, warehouse, "star_bursts", process_batch)


def build_star_burst_aggregate(min_stars: int) -> RunningAggregate:
    """Build the aggregate that rolls up star counts per 15-minute slot and account into star burst windows."""

    def compute_bursts(partials_df: DataFrame) -> DataFrame:
        window = F.window(
            "slot_start",
            f"{_BURST_WINDOW_SECONDS} seconds",
            f"{_BURST_SLIDE_SECONDS} seconds",
        )
        windowed_df = partials_df.withColumn("window", window).withColumn(
            "window_start", F.col("window.start")
        )
        by_window = windowed_df.filter(
            utc_date("window_start") == F.col("event_date")
        ).groupBy(*REPO_DAY_KEY, "window_start")
        counts_df = by_window.agg(
            *sum_columns("stars"), F.count_distinct("actor_login").alias("stargazers")
        )
        return counts_df.filter(F.col("stars") >= min_stars)

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*REPO_DAY_KEY, "slot_start", "actor_login").agg(
            *sum_columns("stars")
        )

    windows_per_slot = _BURST_WINDOW_SECONDS // _BURST_SLIDE_SECONDS
    return RunningAggregate(
        tables.STAR_PARTIALS,
        tables.STAR_BURSTS,
        REPO_DAY_KEY,
        merge_partials,
        compute_bursts,
        windows_per_slot,
    )


def language_hours(
    stream_df: DataFrame, warehouse: Warehouse, languages_df: DataFrame
) -> DataStreamWriter:
    """Maintain hourly event, push, star and fork counts per language, using the language snapshot taken at startup.

    Each batch is pre-aggregated by hour and repo, so a hot repo contributes one row per hour to the language join.
    """
    snapshot_row_count = languages_df.count()
    with small_tasks(languages_df.sparkSession, snapshot_row_count):
        language_lookup_df = materialize(deduplicate_languages(languages_df))
    hour_key = ["event_date", "hour_start"]
    measures = ["pushes", "stars", "forks"]

    def sum_by_language_hour(partials_df: DataFrame) -> DataFrame:
        language = or_unknown("primary_language").alias("primary_language")
        return partials_df.groupBy(*hour_key, language).agg(
            *sum_columns("events", *measures)
        )

    aggregate = RunningAggregate(
        tables.LANGUAGE_HOUR_PARTIALS,
        tables.LANGUAGE_HOURS,
        hour_key,
        sum_by_language_hour,
        sum_by_language_hour,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_repo_hour = batch_df.groupBy(
            *REPO_DAY_KEY, period_start("created_at", HOUR_SECONDS).alias("hour_start")
        )
        counts_df = by_repo_hour.agg(
            F.count("*").alias("events"), *count_by_event_type(measures)
        )
        # The join may sort the entire lookup table, regardless of batch size.
        with small_tasks(batch_df.sparkSession, snapshot_row_count):
            aggregate.add(
                warehouse,
                sum_by_language_hour(
                    counts_df.join(language_lookup_df, "repo_name", "left")
                ),
                batch_id,
            )

    staged_df = extract_and_stage(stream_df).select(
        *REPO_DAY_KEY, "created_at", "event_type", "actor_login"
    )
    return batch_writer(staged_df, warehouse, "language_hours", process_batch)
