"""Daily job tests: reruns, incremental loads and backfills must match a single clean run."""

import re
from itertools import pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import at, day, make_event, make_df, write_inputs
from tests.compare import assert_rows, collect_rows, collect_values
from tests.plans import plans_of_writes
from upswell import Inputs, TrendSettings
from upswell.plans import corrections, daily, drilldown, extract, inventory
from upswell.queries.context import create_temp_warehouse
from upswell.session import with_setting
from upswell.sources import tables
from upswell.sources.ranges import ROWS_PER_FILE_SETTING

SETTINGS = TrendSettings(lookback_days=3, min_events=2)
RUN_TIME = at(7, 2)
DAYS = [day(day_num) for day_num in range(1, 7)]
ALL_TABLES = (*tables.DECLARED_TABLES, *tables.DERIVED_TABLES)

COUNTS = {
    "steady": [3, 4, 3, 5, 4, 20],
    "second/only": [0, 2, 0, 0, 0, 0],
    "last/only": [0, 0, 0, 0, 0, 9],
}
EVENTS = [
    make_event(at(day_num), repo, f"user{index % 4}")
    for repo, counts in COUNTS.items()
    for day_num, count in enumerate(counts, start=1)
    for index in range(count)
]
METADATA = {
    "repo_languages": [(repo, [("Go", 1)]) for repo in COUNTS],
    "repo_licenses": [("last/only", "mit"), ("last/only", "gpl")],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_inputs(
            tmp_path_factory.mktemp("inputs"), source_events=EVENTS, **METADATA
        ),
    )


def list_partition_files(warehouse, event_date):
    paths = [
        path for table in ALL_TABLES for path in warehouse.read(table).inputFiles()
    ]
    return {path for path in paths if f"event_date={event_date}" in path}


def test_extract_overwrites_partition_unless_appending(warehouse, inputs):
    for _ in range(2):
        extract.extract_day(warehouse, inputs.source, day(1))
    assert warehouse.read(tables.RAW_EVENTS).count() == 3
    extract.extract_day(warehouse, inputs.source, day(1), append=True)
    assert warehouse.read(tables.RAW_EVENTS).count() == 6


def test_extract_preserves_partition_when_source_shard_is_missing(
    warehouse, inputs, caplog
):
    extract.extract_day(warehouse, inputs.source, day(1))
    extract.extract_day(warehouse, inputs.source.filter("shard != '20250101'"), day(1))
    assert warehouse.read(tables.RAW_EVENTS).count() == 3
    assert "no events of 2025-01-01" in caplog.text


def test_rerun_with_same_run_time_loads_corrected_shard(spark, warehouse, tmp_path):
    for count in (60, 90):
        input_dir = write_inputs(
            tmp_path / str(count),
            source_events=[make_event(at(1)) for _ in range(count)],
        )
        daily.run_day(warehouse, Inputs(spark, input_dir), day(1), SETTINGS, RUN_TIME)
        assert collect_rows(
            inventory.get_run_status(warehouse, [day(1)]), "raw_rows", "staged_rows"
        ) == [(count, count)]
    extracts_df = (
        warehouse.read(tables.RUN_LEDGER)
        .filter("place = 1 AND bytes_processed > 0")
        .drop("bytes_processed")
    )
    assert_rows(
        extracts_df,
        [
            (run, 1, "extract", "raw_events", "ok", n, n, n)
            for run, n in [(1, 60), (2, 90)]
        ],
    )


def test_failed_write_is_recorded_and_preserves_existing_rows(warehouse, inputs):
    extract.extract_day(warehouse, inputs.source, day(1))
    failing_df = inputs.source.withColumn(
        "payload", F.raise_error("planned failure").cast("string")
    )
    with pytest.raises(Exception, match="planned failure"):
        daily.run_day(warehouse, Mock(source=failing_df), day(1))
    assert_rows(
        warehouse.read(tables.RUN_LEDGER),
        [(1, 1, "extract", "raw_events", "failed", 3, 0, 3, 0)],
    )


def test_file_key_ranges_overlap_only_at_boundaries_or_hot_keys(
    spark, warehouse, tmp_path
):
    events = [
        make_event(
            at(1, n // 60, n % 60), f"repo/{n * 37 % 200:03}" if n % 3 else "repo/100"
        )
        for n in range(1200)
    ]
    inputs = Inputs(spark, write_inputs(tmp_path, source_events=events))
    with with_setting(spark, ROWS_PER_FILE_SETTING, "100"):
        daily.run_day(warehouse, inputs, day(1))
    for table in (tables.RAW_EVENTS, tables.STAGE_EVENTS):
        per_file = warehouse.read(table).groupBy("_metadata.file_path")
        ranges = sorted(
            row[1:]
            for row in collect_rows(
                per_file.agg(F.min("repo_name"), F.max("repo_name"), F.count("*"))
            )
        )
        assert len(ranges) == 12 and max(row_count for *_, row_count in ranges) < 200
        assert all(prev[1] <= curr[0] for prev, curr in pairwise(ranges))
        repo_events_df = drilldown.read_repo_events(
            warehouse, table.tier, "repo/007", day(1), day(2)
        )
        assert collect_values(repo_events_df, "repo_name") == ["repo/007"] * 4


@pytest.mark.parametrize(
    "call",
    [("mart", day(1), day(1)), ("raw", day(2), day(1)), ("raw", "1' OR '1", day(1))],
)
def test_read_repo_events_rejects_invalid_arguments(warehouse, call):
    with pytest.raises(ValueError):
        drilldown.read_repo_events(warehouse, call[0], "steady", *call[1:])


def test_erasure_preserves_file_key_ranges_without_shuffle(spark, warehouse, tmp_path):
    events = [
        make_event(at(1), f"repo/{n * 37 % 200:03}", "ada" if n % 3 else "gone")
        for n in range(600)
    ]
    inputs = Inputs(spark, write_inputs(tmp_path, source_events=events))
    with with_setting(spark, ROWS_PER_FILE_SETTING, "100"):
        extract.extract_day(warehouse, inputs.source, day(1))
        with plans_of_writes() as plans:
            corrections.erase_accounts(
                warehouse, inputs, make_df(spark, "actor_login string", [("gone",)])
            )
    [plan] = plans[tables.RAW_EVENTS.name]
    assert "Exchange" not in plan
    per_file = warehouse.read(tables.RAW_EVENTS).groupBy("_metadata.file_path")
    ranges = sorted(
        row[1:]
        for row in collect_rows(
            per_file.agg(F.min("repo_name"), F.max("repo_name"), F.count("*"))
        )
    )
    assert len(ranges) == 6 and sum(row_count for *_, row_count in ranges) == 400
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(ranges))


def test_extract_filters_by_shard_name_and_drops_events_from_other_dates(
    spark, warehouse, tmp_path
):
    events = [
        make_event(at(day_num), f"of/{day_num}", arrived=at(shard))
        for day_num in range(1, 6)
        for shard in (2, 4)
    ]
    inputs = Inputs(spark, write_inputs(tmp_path, source_events=events))
    with plans_of_writes() as plans:
        extract.extract_days(warehouse, inputs.source, [day(2), day(4)])
    assert "[20250102,20250103,20250104]" in plans[tables.RAW_EVENTS.name][0]
    raw_df = warehouse.read(tables.RAW_EVENTS).select("event_date", "repo_name")
    assert_rows(raw_df, [(day(2), "of/2"), (day(4), "of/4")])


def test_timestamps_are_written_as_int64_when_output_type_is_unset(spark, inputs):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    warehouse = create_temp_warehouse(session)
    extract.extract_day(warehouse, Inputs(session, inputs.location).source, day(1))
    [path] = warehouse.read(tables.RAW_EVENTS).inputFiles()
    assert pq.read_metadata(path).schema.column(0).physical_type == "INT64"
    assert session.conf.get("spark.sql.parquet.outputTimestampType", None) is None
