"""Builders for small test inputs."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from upswell.operators.events import extract_and_stage
from upswell.sources.inputs import SCHEMAS

Rows = Iterable[tuple | dict]

_event_ids = count(1)


def day(day_of_month: int) -> date:
    """Return a date in January 2025."""
    return date(2025, 1, day_of_month)


def at(day_of_month: int, hour: int = 12, minute: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day_of_month, hour, minute, second, tzinfo=UTC)


def make_event(
    created_at: datetime | None,
    repo: str | None = "ada/engine",
    actor: str | None = "ada",
    event_type: str | None = "PushEvent",
    arrived: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a source event row with a unique id. The arrival time defaults to ``created_at``."""
    archive_hour = (arrived or created_at).replace(minute=0, second=0)
    return {
        "event_id": next(_event_ids),
        "shard": f"{archive_hour:%Y%m%d}",
        "archive_hour": archive_hour,
        "created_at": created_at,
        "type": event_type,
        "repo": {"name": repo},
        "actor": {"login": actor},
        "payload": "{}",
        **overrides,
    }


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a small DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_source_df(spark: SparkSession, events: Rows) -> DataFrame:
    """Build a DataFrame with the ``source_events`` schema."""
    return make_df(spark, SCHEMAS["source_events"], events)


def make_staged_df(spark: SparkSession, events: Rows) -> DataFrame:
    """Build a DataFrame of staged events from source event rows."""
    return extract_and_stage(make_source_df(spark, events))


def write_inputs(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet and return their directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
