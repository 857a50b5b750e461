"""Range partitioning by date and a clustering column, without reading the other columns twice.

``repartitionByRange`` recomputes every full row to find its boundaries. This module samples only the keys.
"""

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE_SETTING = "spark.upswell.rowsPerFile"

_DEFAULT_ROWS_PER_FILE = 500_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000


def get_rows_per_file(spark: SparkSession) -> int:
    """Return the target number of rows per output file."""
    return int(spark.conf.get(ROWS_PER_FILE_SETTING, str(_DEFAULT_ROWS_PER_FILE)))


def repartition_by_range(
    df: DataFrame, column_name: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition into evenly sized ranges of ``event_date`` and ``column_name`` with a single shuffle.

    ``num_partitions`` defaults to one per output file. Adjacent ranges overlap only at their boundary key, and a hot
    key is spread across several ranges.
    """
    spark, row_count = df.sparkSession, df.count()
    num_partitions = num_partitions or math.ceil(row_count / get_rows_per_file(spark))
    if min(num_partitions, row_count) <= 1:
        return df.repartition(spark.sparkContext.defaultParallelism, "event_date")
    range_key = F.concat_ws(" ", F.unix_date("event_date"), column_name)
    fraction = min(
        1.0, min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLES) / row_count
    )
    sample_df = df.select("event_date", column_name).sample(fraction, seed=0)
    sampled_keys = sorted(value for (value,) in sample_df.select(range_key).collect())
    boundaries = [
        sampled_keys[len(sampled_keys) * i // num_partitions]
        for i in range(1, num_partitions)
    ]
    boundary_array = _array_literal(boundaries, "string")
    boundary_counts = Counter(boundaries)
    first_range_id = F.col("_range")
    # A key equal to n boundaries can be assigned to any of n + 1 ranges.
    candidate_count = F.get(
        _array_literal(
            [boundary_counts[boundary] + 1 for boundary in boundaries], "int"
        ),
        first_range_id,
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salt = F.when(
        F.get(boundary_array, first_range_id) == F.col("_key"),
        F.pmod(row_hash, candidate_count),
    ).otherwise(0)
    assigned_df = _assign_range_ids(
        df.withColumn("_key", range_key), boundary_array, len(boundaries)
    )
    salted_df = assigned_df.select(
        *df.columns, (first_range_id + salt).cast("int").alias("_range")
    )
    return salted_df.repartitionById(num_partitions, "_range").drop("_range")


def _assign_range_ids(
    df: DataFrame, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add ``_range``, the number of sorted boundaries less than ``_key``, using binary search.

    Each step is a projection, which supports codegen. A lambda would be interpreted and recompute the key at each step.
    """
    df = df.withColumn("_range", F.lit(0))
    range_id = F.col("_range")
    for step in (1 << power for power in reversed(range(boundary_count.bit_length()))):
        df = df.withColumn(
            "_range",
            F.when(
                F.get(boundaries, range_id + (step - 1)) < F.col("_key"),
                range_id + step,
            ).otherwise(range_id),
        )
    return df


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, passing all values to Spark in one call instead of one call per value."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
