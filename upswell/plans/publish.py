"""Export of daily results as JSON documents for static file hosting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upswell.operators.bulk_reads import build_daily_documents
from upswell.sources.tables import (
    ALERTS_DAILY,
    DAILY_SUMMARY,
    SERVED_TABLES,
    TRENDING_LANGUAGES_DAILY,
    TRENDING_REPOS_ENRICHED,
    Table,
)
from upswell.sources.warehouse import Warehouse


def _build_item_schema(table: Table) -> str:
    columns = {
        name: "string" if dtype in ("date", "timestamp") else dtype
        for name, dtype in table.columns.items()
    }
    return (
        "struct<" + ",".join(f"{name}:{dtype}" for name, dtype in columns.items()) + ">"
    )


DOCUMENT_SCHEMA = (
    f"date string, summary {_build_item_schema(DAILY_SUMMARY)}, repos array<{_build_item_schema(TRENDING_REPOS_ENRICHED)}>,"
    f" languages array<{_build_item_schema(TRENDING_LANGUAGES_DAILY)}>, alerts array<{_build_item_schema(ALERTS_DAILY)}>,"
    " event_date date"
)


def export_days(
    warehouse: Warehouse, path: str, days: Sequence[date] | None = None
) -> None:
    """Export the results for the given days (all computed days by default) as JSON documents."""
    write_documents(
        build_daily_documents(
            *[warehouse.read(table, days) for table in SERVED_TABLES]
        ),
        path,
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each day's document to ``event_date=<day>`` under ``path``, overwriting only those partitions."""
    (
        documents.select(F.col("event_date").alias("date"), "*")
        .write.partitionBy("event_date")
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
        .json(path, mode="overwrite")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the published documents, failing on any that do not match the schema."""
    return spark.read.json(path, schema=DOCUMENT_SCHEMA, mode="FAILFAST")
