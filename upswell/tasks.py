"""Limit how much data each task sorts or aggregates, regardless of input size.

Spark sizes tasks by compressed bytes. Events compress so well that the 128 MB default holds millions of rows.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from upswell.session import with_setting

ROWS_PER_TASK_SETTING = "spark.upswell.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
_MAX_TASK_BYTES = 16 << 20
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )


@contextmanager
def small_tasks(
    spark: SparkSession, row_count: int = 0, splits: int = 0
) -> Iterator[None]:
    """Cap partition sizes for jobs run within the context, preserving any stricter existing settings.

    Shuffles use enough partitions for ``row_count`` rows, and at least one for each of the input's ``splits``.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(parse_bytes(spark.conf.get(key)), _MAX_TASK_BYTES)
        for key in _TASK_BYTES_SETTINGS
    }
    overrides[_SHUFFLE_PARTITIONS_SETTING] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        get_task_count(spark, row_count),
        splits,
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(with_setting(spark, key, str(value)))
        yield
