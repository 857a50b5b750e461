"""Tests for warehouse tables and scratch storage."""

from contextvars import Context
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import day, make_df
from tests.compare import assert_rows, collect_values
from upswell import Namespaces, Warehouse, files, scratch_scope
from upswell.queries.context import create_temp_warehouse
from upswell.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from upswell.sources.tables import DECLARED_TABLES, WriteDistribution, Table

COLUMNS = {"event_date": "date", "name": "string", "size": "bigint"}
TABLE = Table("mart", "things", COLUMNS, cluster_by=("name",))
STORED_ROWS = [(day(1), "b", 1), (day(1), "a", 2), (day(2), "a", 3), (day(3), None, 4)]


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, TABLE.schema, rows)


@pytest.fixture
def filled(warehouse, things):
    warehouse.replace_all(TABLE, things(*STORED_ROWS))
    return warehouse


@pytest.mark.parametrize("layout", WriteDistribution)
def test_every_layout_partitions_by_date_and_sorts_within_files(
    spark, tmp_path, things, layout
):
    table = Table(
        "mart", layout.name.lower(), COLUMNS, cluster_by=("name",), layout=layout
    )
    warehouse = Warehouse(spark, str(tmp_path), Namespaces.prefixed(table.name))
    rows = [(day(1 + i % 2), f"name{i * 7 % 50:02}", i) for i in range(100)]
    warehouse.replace_all(table, things(*rows))
    assert_rows(warehouse.read(table), rows)
    paths = list(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in paths} == {
        "event_date=2025-01-01",
        "event_date=2025-01-02",
    }
    for path in paths:
        names = pq.ParquetFile(path).read()["name"].to_pylist()
        assert names == sorted(names)


def test_replace_days_overwrites_or_clears_only_requested_partitions(filled, things):
    original_files = set(filled.read(TABLE).inputFiles())
    filled.replace_days(
        TABLE,
        things((day(1), "new", 5), (day(3), "stray", 6)),
        [day(1), day(2), day(9)],
    )
    assert_rows(filled.read(TABLE), [(day(1), "new", 5), STORED_ROWS[3]])
    assert len(original_files.intersection(filled.read(TABLE).inputFiles())) == 1


def test_replace_all_overwrites_entire_table(filled, things):
    filled.replace_all(TABLE, things((day(2), "new", 5)))
    assert_rows(filled.read(TABLE), [(day(2), "new", 5)])
    filled.replace_all(TABLE, things())
    assert filled.read(TABLE).isEmpty()


def test_upsert_replaces_only_rows_with_matching_keys(filled, things):
    filled.upsert(
        TABLE, things((day(1), "a", 7), (day(1), "c", 8)), ["event_date", "name"]
    )
    assert_rows(
        filled.read(TABLE),
        [STORED_ROWS[0], (day(1), "a", 7), (day(1), "c", 8), *STORED_ROWS[2:]],
    )


def test_failed_write_preserves_existing_rows(spark, filled):
    size = F.when(F.col("id") == 99, F.raise_error("planned failure")).otherwise(
        F.col("id")
    )
    failing_df = spark.range(100).withColumns(
        {"event_date": F.lit(day(1)), "name": F.lit("new"), "size": size}
    )
    with pytest.raises(Exception, match="planned failure"):
        filled.replace_days(
            Table("mart", "things", COLUMNS, layout=WriteDistribution.AS_GIVEN),
            failing_df,
            [day(1)],
        )
    assert_rows(filled.read(TABLE), STORED_ROWS)


def test_unpartitioned_table_overwrite_is_atomic(spark, warehouse, things, caplog):
    table = Table(
        "mart",
        "undated",
        COLUMNS,
        cluster_by=("name",),
        partition_by=(),
        layout=WriteDistribution.AS_GIVEN,
    )
    with caplog.at_level("INFO", "upswell"):
        warehouse.replace_all(table, things(*STORED_ROWS[:3]).coalesce(1))
    assert "Wrote 3 rows to undated" in caplog.text
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace_all(
            table,
            materialize(things(*STORED_ROWS)).withColumn(
                "size", F.raise_error("planned failure")
            ),
        )
    assert collect_values(warehouse.read(table), "name") == ["a", "a", "b"]
    warehouse.replace_all(table, things())
    assert warehouse.read(table).isEmpty()


def test_table_missing_from_catalog_is_recovered_from_storage(spark, filled):
    spark.sql(f"DROP TABLE {filled.name(TABLE)}")
    reopened = Warehouse(spark, filled.root, filled.namespaces)
    assert reopened.days(TABLE) == [day(1), day(2), day(3)]
    assert_rows(reopened.read(TABLE), STORED_ROWS)


def test_setup_is_idempotent_with_special_characters_in_path(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    for _ in range(2):
        warehouse = Warehouse(spark, root, Namespaces.prefixed("awkward"))
        warehouse.setup()
    for table in DECLARED_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())


def test_rejects_table_registered_to_another_warehouse(spark, filled, tmp_path):
    with pytest.raises(ValueError, match="other namespaces"):
        Warehouse(spark, str(tmp_path), filled.namespaces).read(TABLE)


def test_namespaces_reject_sql_injection():
    with pytest.raises(ValueError):
        Namespaces(raw="raw`; DROP DATABASE mart")


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [inner_file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        temp_warehouse = create_temp_warehouse(spark)
        temp_warehouse.setup()
    assert not files.is_nonempty_folder(spark, str(Path(inner_file).parent))
    assert not files.is_nonempty_folder(spark, temp_warehouse.root)
    assert not spark.catalog.databaseExists(temp_warehouse.namespaces.raw)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(conf={CHECKPOINT_SETTING: "hdfs:///shared/"})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    assert (
        Context()
        .run(scratch_path, mock_spark, "step")
        .startswith("hdfs:///shared/upswell-step-")
    )
    mock_spark.conf.clear()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(mock_spark, "step")


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")

    flaky_df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    materialized_df, metrics = materialize_with_metrics(flaky_df, rows=F.count("*"))
    assert materialized_df.count() == metrics["rows"] == 50_000
