"""Fault injection helpers that simulate job crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from upswell import Warehouse
from upswell.sources.tables import Table


@contextmanager
def crash_before_writing(doomed: Table) -> Iterator[None]:
    """Inject an error just before the given table's partitions are overwritten, and assert that the block raises it."""
    original_overwrite = Warehouse.overwrite_partitions

    def overwrite_or_crash(warehouse: Warehouse, table: Table, df: DataFrame) -> list:
        if table.name == doomed.name:
            raise RuntimeError("planned crash")
        return original_overwrite(warehouse, table, df)

    with patch.object(Warehouse, "overwrite_partitions", overwrite_or_crash):
        with pytest.raises(Exception, match="planned crash"):
            yield


@contextmanager
def losing_the_executor(
    spark: SparkSession, every_seconds: float, times: int
) -> Iterator[None]:
    """Simulate executor loss by periodically removing all shuffle output and cached blocks while the context is active."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def inject_faults() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_thread = Thread(target=inject_faults)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
