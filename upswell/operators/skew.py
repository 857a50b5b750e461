"""Joins, windows and medians that stay exact and parallel under heavy key skew."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upswell.functions.names import quoted_column, temp_column_name
from upswell.scratch import materialize, materialize_with_metrics
from upswell.tasks import get_task_count

BROADCAST_BYTES_SETTING = "spark.upswell.maxBroadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.upswell.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_HOT_KEY_ROWS = 200_000
_FIELD_OVERHEAD_BYTES = 16
_MOST_SALTED_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or semi join, salting the hot and null keys of ``rows`` to spread them across tasks.

    Only lookup rows with hot keys are replicated. The hot key list is broadcast, so it is capped at the largest keys;
    any key beyond the cap has at most 1/10,000 of the rows and is joined unsalted.
    """
    salt_col = temp_column_name()
    hot_keys = _find_hot_keys(
        rows, on, get_hot_key_threshold(rows.sparkSession), salt_col
    )
    top_hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc(salt_col), *on).limit(_MOST_SALTED_KEYS)
    )
    return _salted_join(
        *[side.join(top_hot_keys, list(on), "left") for side in (rows, lookup)],
        on,
        how,
        salt_col,
    )


def choose_join_strategy(
    spark: SparkSession, row_count: int
) -> Callable[..., DataFrame]:
    """Return the plain join if the left side has too few rows to contain a hot key, otherwise the salted join."""
    return DataFrame.join if row_count <= get_hot_key_threshold(spark) else salted_join


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting keys at a much lower threshold to allow for fan-out.

    Spark's built-in skew handling uses task input size, so it misses keys with a small input and a large output. This
    join salts all such keys, with no cap on their number.
    """
    salt_col = temp_column_name()
    hot_keys = SkewAwareLookup(
        _find_hot_keys(
            left, on, math.isqrt(get_hot_key_threshold(left.sparkSession)), salt_col
        ),
        *on,
    )
    if hot_keys.is_empty:
        return left.join(right, list(on))
    return _salted_join(
        hot_keys.join(left, "left"), hot_keys.join(right, "left"), on, "inner", salt_col
    )


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], rows_per_task: int, salt_col: str
) -> DataFrame:
    return (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_task).alias(salt_col))
        .filter(F.col(salt_col) > 1)
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, salt_col: str
) -> DataFrame:
    """Salt and join two inputs whose ``salt_col`` holds each key's number of salt buckets; null means one."""
    num_salts = F.coalesce(salt_col, F.lit(1))
    hash_cols = [
        quoted_column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Salts must be deterministic across task retries, so derive them from the row and its partition ID.
    row_hash = F.xxhash64(F.spark_partition_id(), *hash_cols)
    has_null_key = reduce(operator.or_, map(F.isnull, on))
    salted = rows.withColumn(
        salt_col, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


class SkewAwareLookup:
    """A materialized lookup table with few rows per key, for joining to data that may have hot keys.

    If its estimated size is within the broadcast limit, it is broadcast to avoid shuffling the large side. Otherwise
    the join is salted.
    """

    def __init__(self, rows: DataFrame, *on: str) -> None:
        field_bytes = [
            F.zeroifnull(F.octet_length(F.col(name).cast("string")))
            for name in rows.columns
        ]
        row_bytes = sum(field_bytes, F.lit(_FIELD_OVERHEAD_BYTES * len(field_bytes)))
        self.rows, metrics = materialize_with_metrics(
            rows, bytes=F.zeroifnull(F.sum(row_bytes))
        )
        self.on = list(on)
        broadcast_limit = int(
            rows.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self.is_small = metrics["bytes"] <= broadcast_limit
        self.is_empty = not metrics["bytes"]

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows``, as the left side, to this table."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.on, how)
        return salted_join(rows, self.rows, self.on, how)


def aggregate_high_cardinality(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate wide rows by a high-cardinality key, keeping task size bounded as the input grows.

    Map-side aggregation would sort whole input splits for almost no reduction, so it is used only for hot keys. These
    are detected by sampling; the result is the same whether or not a key is classified as hot.
    """
    spark = rows.sparkSession
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, get_hot_key_threshold(spark))
    sample = rows.select(key).sample(
        sample_threshold / get_hot_key_threshold(spark), seed=0
    )
    hot_keys = SkewAwareLookup(
        _find_hot_keys(sample, [key], sample_threshold, temp_column_name()).select(key),
        key,
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_task_count(spark, rows.count())
    )
    non_hot_rows = rows if hot_keys.is_empty else hot_keys.join(rows, "left_anti")
    aggregated = (
        non_hot_rows.repartition(num_partitions, key).groupBy(key).agg(*aggregates)
    )
    return (
        aggregated
        if hot_keys.is_empty
        else aggregated.unionByName(
            hot_keys.join(rows, "left_semi").groupBy(key).agg(*aggregates)
        )
    )


class SkewAwareWindow:
    """An ordered window over groups that may be too large for one task.

    ``split`` range-partitions the rows into evenly sized slices. The other methods take its output, evaluate the window
    within each slice, and correct groups that span several slices using one summary row per slice. There are fewer
    boundaries than slices, so these corrections are always small enough to broadcast. ``order`` must be unique within a
    group, and group keys must not be null.
    """

    def __init__(self, group_cols: Sequence[str], order: Sequence[str]) -> None:
        self._group = list(group_cols)
        self._order = list(order)
        self._slice = [*group_cols, "_slice"]
        self._within = Window.partitionBy(*self._slice).orderBy(*order)
        self._across = Window.partitionBy(*group_cols).orderBy("_slice")

    def split(self, rows: DataFrame) -> DataFrame:
        """Add the range partition ID as ``_slice``. Materialize the result so the sampled boundaries stay fixed."""
        partitioned = rows.repartitionByRange(*self._group, *self._order)
        return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    def with_totals(self, rows: DataFrame, weight: Column) -> DataFrame:
        """Add ``running_total``, the cumulative sum of ``weight`` including the current row, and ``group_total``."""
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        with_corrections = self._with_carry(
            rows,
            F.sum(weight),
            _earlier=F.sum("_summary").over(self._across.rowsBetween(start, -1)),
            _all=F.sum("_summary").over(self._across.rowsBetween(start, end)),
        )
        return with_corrections.select(
            *rows.columns,
            (
                F.sum(weight).over(self._within.rowsBetween(start, 0))
                + F.zeroifnull("_earlier")
            ).alias("running_total"),
            F.coalesce(
                "_all", F.sum(weight).over(self._within.rowsBetween(start, end))
            ).alias("group_total"),
        )

    def with_lag(
        self, rows: DataFrame, value_col: str, offset: int, output_col: str
    ) -> DataFrame:
        """Add the previous (``offset`` 1) or next (``offset`` -1) row's ``value_col``, which must never be null."""
        boundary_value = (F.max_by if offset > 0 else F.min_by)(
            value_col, F.struct(*self._order)
        )
        with_corrections = self._with_carry(
            rows, boundary_value, _edge=F.lag("_summary", offset).over(self._across)
        )
        return with_corrections.select(
            *rows.columns,
            F.coalesce(F.lag(value_col, offset).over(self._within), "_edge").alias(
                output_col
            ),
        )

    def _with_carry(
        self, rows: DataFrame, summary: Column, **carry_cols: Column
    ) -> DataFrame:
        slices = rows.groupBy(*self._slice).agg(summary.alias("_summary"))
        is_split = F.count("*").over(Window.partitionBy(*self._group)) > 1
        corrections = (
            slices.withColumns({**carry_cols, "_was_cut": is_split})
            .filter("_was_cut")
            .select(*self._slice, *carry_cols)
        )
        return rows.join(F.broadcast(corrections), self._slice, "left")


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``place``, by ascending ``sort_keys``, which must be unique per group."""
    sort_cols = {
        f"_key{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(sort_keys)
    }
    window = SkewAwareWindow(group_cols, list(sort_cols))
    numbered = window.with_totals(window.split(rows.withColumns(sort_cols)), F.lit(1))
    return numbered.select(*rows.columns, F.col("running_total").alias("place"))


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, ignoring nulls. Spark's built-in holds all of a group's values in memory."""
    window = SkewAwareWindow(group_cols, [value_col])
    value_counts = (
        rows.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = window.with_totals(window.split(value_counts), F.col("copies"))
    middle_values = cumulative_counts.filter(
        "group_total BETWEEN 2 * (running_total - copies) AND 2 * running_total"
    )
    return middle_values.groupBy(*group_cols).agg(F.avg(value_col).alias(output_col))
