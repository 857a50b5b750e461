"""Read and compact date-partitioned tables that streaming jobs write in micro-batches.

A compacted partition has the negative ``batch_id`` ``~n`` and supersedes the day's batches up to ``n``. It is written
before they are dropped, and readers skip superseded batches, so an interruption never loses or duplicates rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.sources.tables import Table
from upswell.sources.warehouse import Warehouse


def list_batch_ids(
    warehouse: Warehouse, table: Table, days: Sequence[date] | None = None
) -> dict[date, list[int]]:
    """Return the stored batch IDs for each day, including those of compacted partitions."""
    ids_by_day = defaultdict(list)
    for partition in warehouse.partitions(table):
        ids_by_day[date.fromisoformat(partition["event_date"])].append(
            int(partition["batch_id"])
        )
    return {day: ids_by_day[day] for day in ids_by_day if days is None or day in days}


def read_batches(
    warehouse: Warehouse, table: Table, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the table, excluding batches superseded by compaction."""
    df = warehouse.read(table, days)
    for day, batch_ids in list_batch_ids(warehouse, table, days).items():
        if superseded_ids := _get_superseded_batch_ids(batch_ids):
            df = df.filter(
                (F.col("event_date") != day) | ~F.col("batch_id").isin(superseded_ids)
            )
    return df


def compact_batches(
    warehouse: Warehouse,
    table: Table,
    days: Sequence[date] | None,
    merge_fn: Callable[[DataFrame], DataFrame],
    max_partitions: int = 1,
    before_batch_id: float = math.inf,
) -> None:
    """Compact each day's batches below ``before_batch_id`` into one partition using ``merge_fn``.

    Only days with more than ``max_partitions`` such partitions are compacted.
    """
    for day, batch_ids in list_batch_ids(warehouse, table, days).items():
        eligible_ids = [
            id_
            for id_ in batch_ids
            if id_ < before_batch_id and id_ not in _get_superseded_batch_ids(batch_ids)
        ]
        if len(eligible_ids) > max_partitions:
            compacted_df = merge_fn(
                warehouse.read(table, [day]).filter(
                    F.col("batch_id").isin(eligible_ids)
                )
            )
            warehouse.overwrite_partitions(
                table, compacted_df.withColumn("batch_id", F.lit(~max(eligible_ids)))
            )
            batch_ids.append(~max(eligible_ids))
        warehouse.drop_partitions(
            table,
            [
                {"event_date": day, "batch_id": id_}
                for id_ in _get_superseded_batch_ids(batch_ids)
            ],
        )


def _get_superseded_batch_ids(batch_ids: Sequence[int]) -> list[int]:
    """Return the IDs of batches and earlier compactions superseded by the latest compaction."""
    latest_compaction_id = min(batch_ids)
    return [
        id_ for id_ in batch_ids if latest_compaction_id < id_ <= ~latest_compaction_id
    ]
