"""Audit log of input and output metrics for each write of the daily job, used to track cost and detect data loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.sources.tables import RUN_LEDGER
from upswell.sources.warehouse import Warehouse, WriteMetrics


class RunLedger:
    """Records the write metrics of one run under the next available run number.

    A full table count opens every file, so set ``count_tables=False`` for runs whose cost must not grow with history.
    """

    def __init__(self, warehouse: Warehouse, count_tables: bool = True) -> None:
        self._warehouse = warehouse
        self._count_tables = count_tables
        self._places = count(1)
        self._run_number = 1
        if warehouse.was_written(RUN_LEDGER):
            self._run_number += (
                warehouse.read(RUN_LEDGER)
                .agg(F.zeroifnull(F.max("run_number")))
                .first()[0]
            )

    @contextmanager
    def step(self, name: str, source: DataFrame | None = None) -> Iterator[None]:
        """Record the block's writes on exit, even if one of them failed."""
        writes: list[WriteMetrics] = []
        source_row_count = None if source is None else source.count()
        try:
            with self._warehouse.reporting_to(writes.append):
                yield
        finally:
            if writes:
                entries = reduce(
                    DataFrame.union,
                    [self._entry(name, source_row_count, write) for write in writes],
                )
                self._warehouse.append(RUN_LEDGER, entries.coalesce(1))

    def _entry(
        self, step: str, source_row_count: int | None, write: WriteMetrics
    ) -> DataFrame:
        column_values = {
            "run_number": self._run_number,
            "place": next(self._places),
            "step": step,
            "table_name": write.table.name,
            "status": "ok" if write.succeeded else "failed",
            "source_rows": source_row_count,
            "rows_written": write.rows,
            "bytes_processed": write.size,
        }
        if self._count_tables:
            row_count_df = self._warehouse.read(write.table).agg(
                F.count("*").alias("rows_after")
            )
        else:
            row_count_df = self._warehouse.spark.sql("SELECT NULL AS rows_after")
        return row_count_df.withColumns(
            {name: F.lit(value) for name, value in column_values.items()}
        )
