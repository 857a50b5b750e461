"""Parquet tables in Spark's catalog, with idempotent writes that make jobs safe to rerun."""

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import astuple, dataclass, fields
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from upswell import files
from upswell.scratch import materialize_with_metrics
from upswell.session import SESSION_DEFAULTS, with_setting
from upswell.sources.ranges import repartition_by_range
from upswell.sources.tables import DECLARED_TABLES, WHOLE, WriteDistribution, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Namespaces:
    """Catalog namespaces for the three tiers."""

    raw: str = "raw"
    staging: str = "staging"
    mart: str = "mart"

    def __post_init__(self) -> None:
        for name in astuple(self):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(
                    f"a namespace may hold only letters, digits and underscores, got {name!r}"
                )

    @classmethod
    def prefixed(cls, prefix: str) -> "Namespaces":
        """Return prefixed namespaces so that multiple warehouses can share one catalog."""
        return cls(*(f"{prefix}_{tier.name}" for tier in fields(cls)))


class WriteMetrics(NamedTuple):
    """Metrics for one table write: the row count and the estimated uncompressed ``size`` in bytes."""

    table: Table
    succeeded: bool = False
    rows: int = 0
    size: int = 0


class Warehouse:
    """Read and write access to the tables under one root directory.

    Tables are external, so a session without a persistent metastore can recover them from their directories. They use
    dynamic partition overwrite: Spark stages new files and replaces a partition only after the whole job succeeds, so
    a failed task or a lost executor leaves existing data intact. Concurrent writes to a table are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespaces: Namespaces | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root).rstrip("/")
        self.namespaces = namespaces or Namespaces()
        self._registered: set[Table] = set()
        self._listeners: list[Callable[[WriteMetrics], object]] = []

    def setup(self) -> None:
        """Create the three namespaces and the declared tables if they don't exist."""
        for tier in fields(self.namespaces):
            self._create_namespace(getattr(self.namespaces, tier.name))
        for table in DECLARED_TABLES:
            self._register(table)

    def name(self, table: Table) -> str:
        """Return the qualified table name for use in SQL."""
        return f"`{getattr(self.namespaces, table.tier)}`.{table.name}"

    def location(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{getattr(self.namespaces, table.tier)}/{table.name}"

    def was_created(self, table: Table) -> bool:
        """Return whether any session has created the table, even if no rows were written."""
        file_system, path = files.resolve_hadoop_path(self.spark, self.location(table))
        return file_system.exists(path)

    def was_written(self, table: Table) -> bool:
        """Return whether any session has written to the table."""
        return files.is_nonempty_folder(self.spark, self.location(table))

    def partitions(self, table: Table) -> list[dict[str, str]]:
        """Return each partition in the catalog as a mapping of column names to string values."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._register(table)}"
        ).collect()
        return [
            dict(segment.split("=") for segment in row[0].split("/"))
            for row in partition_rows
        ]

    def days(self, table: Table) -> list[date]:
        """Return the table's partition dates from the catalog in ascending order."""
        return sorted(
            {
                date.fromisoformat(partition["event_date"])
                for partition in self.partitions(table)
            }
        )

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to ``days``. A table that was never written is empty."""
        table_name = self._register(table)
        self.spark.catalog.refreshTable(table_name)
        df = self.spark.table(table_name).selectExpr(*table.columns)
        return df if days is None else df.filter(F.col("event_date").isin(list(days)))

    def append(self, table: Table, df: DataFrame) -> list:
        """Append rows without repartitioning. Unlike the other writes, this is not idempotent."""
        return self._insert(table, df, WriteDistribution.AS_GIVEN, overwrite=False)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> list:
        """Overwrite the partitions present in ``df`` and return the first partition column's written values."""
        return self._insert(table, df, table.layout, overwrite=True)

    def replace_days(self, table: Table, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite ``days`` with their rows from ``df``, clearing any that have none. Other days are unchanged."""
        written_days = self.overwrite_partitions(
            table, df.filter(F.col("event_date").isin(list(days)))
        )
        self._empty_days(table, set(days) - set(written_days))

    def replace_all(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        written_partitions = self.overwrite_partitions(table, df)
        if not written_partitions:
            self.clear(table)
        elif table.partition_by:
            self._empty_days(table, set(self.days(table)) - set(written_partitions))

    def upsert(self, table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` by ``keys``, rewriting only the partitions present in it."""
        partition_col = F.col(table.partition_by[0])
        updates_df, metrics = materialize_with_metrics(
            updates_df.select(*table.columns), partitions=F.collect_set(partition_col)
        )
        unchanged_df = (
            self.read(table)
            .filter(partition_col.isin(metrics["partitions"]))
            .join(updates_df, list(keys), "left_anti")
        )
        self.overwrite_partitions(table, unchanged_df.unionByName(updates_df))

    def drop_partitions(
        self, table: Table, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        """Truncate partitions, which a dynamic overwrite cannot do, and drop them from the catalog."""
        empty_query = (
            f"SELECT {', '.join(['NULL'] * len(table.data_columns))} WHERE false"
        )
        for partition in partitions:
            spec = ", ".join(
                f"{name} = {_quote_sql_string(str(value))}"
                for name, value in partition.items()
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self._register(table)} PARTITION ({spec}) {empty_query}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})"
            )

    def clear(self, table: Table) -> None:
        """Delete all rows from the table."""
        self.drop_partitions(table, self.partitions(table))

    @contextmanager
    def reporting_to(
        self, listener: Callable[[WriteMetrics], object]
    ) -> Iterator[None]:
        """Call ``listener`` with the metrics of every write made within the context."""
        self._listeners.append(listener)
        try:
            yield
        finally:
            self._listeners.remove(listener)

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        distribution: WriteDistribution,
        overwrite: bool,
    ) -> list:
        observation = Observation()
        sort_columns = [*table.partition_columns, *table.cluster_by]
        metrics = WriteMetrics(table)
        metric_exprs = [
            F.collect_set(sort_columns[0]).alias("values"),
            F.count("*").alias("rows"),
            _estimate_size_bytes(table).alias("size"),
        ]
        try:
            sorted_df = (
                _distribute_for_write(table, df, distribution)
                .observe(observation, *metric_exprs)
                .sortWithinPartitions(*sort_columns)
            )
            split_context = (
                _one_file_per_task(df.sparkSession)
                if distribution is WriteDistribution.AS_READ
                else nullcontext()
            )
            with split_context, _use_int64_timestamps(df.sparkSession):
                sorted_df.write.insertInto(self._register(table), overwrite)
            observed = observation.get
            metrics = WriteMetrics(table, True, observed["rows"], observed["size"])
        finally:
            for listener in self._listeners:
                listener(metrics)
        logger.info(
            "Wrote %d rows to %s, %d bytes", metrics.rows, table.name, metrics.size
        )
        return sorted(observed["values"])

    def _empty_days(self, table: Table, days: set[date]) -> None:
        if days:
            partitions = self.partitions(table)
            self.drop_partitions(
                table,
                [
                    partition
                    for partition in partitions
                    if date.fromisoformat(partition["event_date"]) in days
                ],
            )

    def _create_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(f'{self.root}/{namespace}')}"
        )

    def _register(self, table: Table) -> str:
        """Register the table in the catalog if needed and return its qualified name."""
        table_name = self.name(table)
        if table not in self._registered:
            if self.spark.catalog.tableExists(table_name):
                self._require_own(table)
            else:
                self._create(table)
            self._registered.add(table)
        return table_name

    def _create(self, table: Table) -> None:
        self._create_namespace(getattr(self.namespaces, table.tier))
        columns_ddl = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {**table.columns, **table.partition_columns}.items()
        )
        partition_clause = f"PARTITIONED BY ({', '.join(table.partition_columns)})"
        has_files = self.was_written(table)
        if not has_files:
            files.make_folder(self.spark, self.location(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet {partition_clause}"
            f" OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {_quote_sql_string(self.location(table))}"
        )
        if has_files:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _require_own(self, table: Table) -> None:
        """Raise ``ValueError`` if the catalog table with this name belongs to another warehouse."""
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(table)} AS JSON"
        ).first()[0]
        location = json.loads(description).get("location")
        if location != self.location(table):
            raise ValueError(
                f"{self.name(table)} already lies at {location}; choose other namespaces"
            )


def _distribute_for_write(
    table: Table, df: DataFrame, distribution: WriteDistribution
) -> DataFrame:
    """Select columns in storage order and distribute rows across writer tasks according to ``distribution``."""
    if not table.partition_by:
        df = df.withColumn(WHOLE, F.lit(0))
    # If the insert had to cast a partition column, Spark would sort by the result and lose the clustering.
    df = df.select(
        *table.data_columns,
        *[
            F.col(name).cast(data_type)
            for name, data_type in table.partition_columns.items()
        ],
    )
    if distribution is WriteDistribution.BALANCED:
        return df.hint("rebalance", *table.partition_by)
    if distribution is WriteDistribution.ONE_FILE:
        # An explicit partition count stops AQE from coalescing into one task that writes all files sequentially.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *table.partition_by
        )
    return (
        repartition_by_range(df, table.cluster_by[0])
        if distribution is WriteDistribution.RANGES
        else df
    )


def _estimate_size_bytes(table: Table) -> Column:
    """Return an aggregate that estimates total bytes: text length for strings and arrays, eight for other values."""
    variable_width_columns = [
        name
        for name, data_type in table.columns.items()
        if data_type.startswith(("string", "array"))
    ]
    size_exprs = [
        (
            f"zeroifnull(octet_length(string({name})))"
            if name in variable_width_columns
            else "8"
        )
        for name in table.columns
    ]
    return F.expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")


def _one_file_per_task(spark: SparkSession) -> AbstractContextManager:
    """Limit each task to one input file by setting the file open cost to the maximum partition size."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return with_setting(spark, "spark.sql.files.openCostInBytes", str(split_bytes))


def _use_int64_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Write timestamps as INT64 unless the session sets an encoding. Spark's default, INT96, is much slower."""
    key = "spark.sql.parquet.outputTimestampType"
    return with_setting(spark, key, spark.conf.get(key, SESSION_DEFAULTS[key]))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
