"""Helpers for capturing Spark physical plans in tests."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, including shuffles and sorts."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes() -> Iterator[dict[str, list[str]]]:
    """Capture the physical plan of each `insertInto` call in the context, keyed by table name."""
    plans = defaultdict(list)
    original_insert = DataFrameWriter.insertInto

    def record_and_insert(
        writer: DataFrameWriter, table_name: str, overwrite: bool
    ) -> None:
        plans[table_name.split(".")[-1]].append(physical_plan(writer._df))
        original_insert(writer, table_name, overwrite)

    with patch.object(DataFrameWriter, "insertInto", record_and_insert):
        yield plans


@contextmanager
def plans_of_collects() -> Iterator[list[str]]:
    """Capture the physical plan of each `collect` call in the context."""
    plans = []
    original_collect = ClassicDataFrame.collect

    def record_and_collect(df: DataFrame) -> list:
        plans.append(physical_plan(df))
        return original_collect(df)

    with patch.object(ClassicDataFrame, "collect", record_and_collect):
        yield plans
