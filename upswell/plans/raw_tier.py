"""Shared access to the raw tier: a unified view of its events and a single write path for the raw table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell import files
from upswell.days import create_dates_df, collect_distinct_dates
from upswell.operators.skew import SkewAwareLookup
from upswell.sources.batches import read_batches
from upswell.sources.ranges import repartition_by_range
from upswell.sources.tables import (
    ERASED_ACCOUNTS,
    RAW_EVENTS_SWAP_BUFFER,
    RAW_EVENTS,
    RAW_FILE_EVENTS,
    PENDING_SWAP_DAYS,
    WriteDistribution,
    Table,
)
from upswell.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The key omits event IDs, which the raw table lacks, and payloads, whose text differs between archive tables and files.
_EVENT_DEDUP_KEY = ["created_at", "type", "repo_name", "actor_login"]


def raw_events(warehouse: Warehouse, days: Sequence[date] | None = None) -> DataFrame:
    """Return the union of extracted events and events loaded from hourly files.

    Deduplication is one-to-one: each extracted row suppresses at most one file row with the same key.
    """
    events = warehouse.read(RAW_EVENTS, days)
    if not warehouse.was_written(RAW_FILE_EVENTS):
        return events
    file_events = read_batches(warehouse, RAW_FILE_EVENTS, days)
    dedup_key = F.struct(*_EVENT_DEDUP_KEY).alias("event")
    is_overlap_day = F.col("event_date").isin(
        [*{*warehouse.days(RAW_EVENTS)} & {*warehouse.days(RAW_FILE_EVENTS)}]
    )
    extracted_counts = SkewAwareLookup(
        events.filter(is_overlap_day)
        .groupBy(dedup_key)
        .agg(F.count("*").alias("twins")),
        "event",
    )
    joined = extracted_counts.join(
        file_events.filter(is_overlap_day).select("*", dedup_key), "left"
    )
    row_number = F.row_number().over(
        Window.partitionBy("event").orderBy("event_id", "payload")
    )
    extra_events = (
        joined.filter("twins IS NOT NULL")
        .withColumn("number", row_number)
        .filter("number > twins")
    )
    for file_only_events in (
        file_events.filter(~is_overlap_day),
        joined.filter("twins IS NULL"),
        extra_events,
    ):
        events = events.unionByName(file_only_events.select(*RAW_EVENTS.columns))
    return events


def list_raw_days(warehouse: Warehouse) -> list[date]:
    """Return the sorted days available through ``raw_events``."""
    written_tables = filter(warehouse.was_written, (RAW_EVENTS, RAW_FILE_EVENTS))
    return sorted({day for table in written_tables for day in warehouse.days(table)})


def exclude_erased_accounts(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Filter out events from accounts that were erased from the warehouse."""
    if not warehouse.was_written(ERASED_ACCOUNTS):
        return events
    return SkewAwareLookup(warehouse.read(ERASED_ACCOUNTS), "actor_login").join(
        events, "left_anti"
    )


def delete_erased_rows(
    warehouse: Warehouse, table: Table, erased_accounts: SkewAwareLookup
) -> None:
    """Delete the rows of erased accounts from a table. If it is partitioned, only affected partitions are rewritten."""
    if not warehouse.was_written(table):
        return
    existing = warehouse.read(table)
    if not table.partition_by:
        warehouse.replace_all(table, erased_accounts.join(existing, "left_anti"))
        return
    partition_column = F.col(table.partition_by[0])
    if (
        affected_partitions := erased_accounts.join(existing, "left_semi")
        .agg(F.collect_set(partition_column))
        .first()[0]
    ):
        existing = existing.filter(partition_column.isin(affected_partitions))
        remaining = erased_accounts.join(existing, "left_anti")
        empty_partitions = (
            existing.select(*table.partition_by)
            .subtract(remaining.select(*table.partition_by))
            .collect()
        )
        warehouse.overwrite_partitions(table, remaining)
        warehouse.drop_partitions(
            table, [partition.asDict() for partition in empty_partitions]
        )


def write_extracted_events(
    warehouse: Warehouse, events: DataFrame, append: bool = False
) -> list[date]:
    """Overwrite or append to the raw partitions, store each ``event_id`` separately, and return the days written."""
    recover_pending_swap(warehouse)
    events = exclude_erased_accounts(warehouse, events)
    if append:
        days = warehouse.append(RAW_EVENTS, repartition_by_range(events, "repo_name"))
    else:
        days = warehouse.overwrite_partitions(RAW_EVENTS, events)
    id_writer = events.select("event_id", "event_date").write.partitionBy("event_date")
    id_writer.option("partitionOverwriteMode", "dynamic").parquet(
        _get_ids_path(warehouse), "append" if append else "overwrite"
    )
    return days


def read_extracted_ids(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Read the event IDs extracted for the given days, used to detect redeliveries even after a shard is deleted."""
    spark = warehouse.spark
    paths = [f"{_get_ids_path(warehouse)}/event_date={day}" for day in days]
    return spark.read.schema("event_id bigint").parquet(
        *[path for path in paths if files.is_nonempty_folder(spark, path)]
    )


def rewrite_days(
    warehouse: Warehouse,
    days: Sequence[date],
    file_count: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    file_by_file: bool = False,
) -> None:
    """Rewrite the raw partitions for ``days``, filtered by ``keep``, into about ``file_count`` files clustered by repo.

    If ``keep`` needs no shuffle, set ``file_by_file`` to skip repartitioning and preserve each file's repo range.

    The raw table may be the only copy, so the output is written to a swap buffer, validated by row count, and retained
    until the swap succeeds.
    """
    events = keep(warehouse.read(RAW_EVENTS, days))
    distribution = (
        WriteDistribution.AS_READ if file_by_file else WriteDistribution.AS_GIVEN
    )
    warehouse.replace_all(replace(RAW_EVENTS_SWAP_BUFFER, layout=distribution), events)
    if _count_rows_per_day(
        warehouse.read(RAW_EVENTS_SWAP_BUFFER)
    ) != _count_rows_per_day(events):
        warehouse.clear(RAW_EVENTS_SWAP_BUFFER)
        raise RuntimeError(
            "the held copy does not have the raw table's row counts; nothing was replaced"
        )
    warehouse.replace_all(PENDING_SWAP_DAYS, create_dates_df(warehouse.spark, days))
    buffered = warehouse.read(RAW_EVENTS_SWAP_BUFFER)
    clustered = (
        buffered
        if file_by_file
        else repartition_by_range(buffered, "repo_name", file_count)
    )
    warehouse.replace_days(replace(RAW_EVENTS, layout=distribution), clustered, days)
    recover_pending_swap(warehouse)


def recover_pending_swap(warehouse: Warehouse) -> None:
    """Restore any partitions left incomplete by a pending swap, then clear the swap buffer.

    Every job calls this before writing to the raw table, so the buffer is never older than the partitions it restores.
    """
    if warehouse.was_written(PENDING_SWAP_DAYS) and (
        days := collect_distinct_dates(warehouse.read(PENDING_SWAP_DAYS))
    ):
        buffer_counts, raw_counts = (
            _count_rows_per_day(warehouse.read(table, days))
            for table in (RAW_EVENTS_SWAP_BUFFER, RAW_EVENTS)
        )
        if mismatched_days := [
            day for day in days if raw_counts.get(day) != buffer_counts.get(day)
        ]:
            logger.warning(
                "Restoring %s from an interrupted rewrite",
                ", ".join(map(str, mismatched_days)),
            )
            warehouse.replace_days(
                RAW_EVENTS, warehouse.read(RAW_EVENTS_SWAP_BUFFER), mismatched_days
            )
        warehouse.clear(PENDING_SWAP_DAYS)
        warehouse.clear(RAW_EVENTS_SWAP_BUFFER)


def _get_ids_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location(RAW_EVENTS)}_ids"


def _count_rows_per_day(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("event_date").count().collect())
