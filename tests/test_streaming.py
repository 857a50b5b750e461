"""Streaming output must match batch output regardless of micro-batch boundaries or interruptions."""

import gzip
import json
import os
import re
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.builders import at, day, make_event, make_df, write_inputs
from tests.compare import assert_rows, collect_values
from tests.faults import crash_before_writing
from upswell import Inputs
from upswell.operators.activity import aggregate_daily_repo_activity
from upswell.plans.corrections import erase_accounts
from upswell.plans.extract import extract_day
from upswell.plans.inventory import get_run_status
from upswell.plans.maintenance import audit_source, compact_raw_table, merge_late_events
from upswell.sources import tables
from upswell.streaming import ingest


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def make_archive_line(event_id, created_at):
    fields = {
        "actor": {"login": "ada"},
        "repo": {"name": "from/file"},
        "payload": {"size": 1},
    }
    return json.dumps({"id": event_id, "created_at": created_at, **fields}) + "\n"


def test_archive_files_are_ingested_exactly_once_after_crash(warehouse, landing):
    # The malformed lines are synthetic test data.
    bad_timestamp_line = make_archive_line("2", "soon")
    (landing / "0.json").write_text(
        make_archive_line("1", "2025-01-01T23:30:00-01:00")
        + "  \n{cut off\n"
        + bad_timestamp_line
    )
    with crash_before_writing(tables.REJECTED_LINES):
        ingest.ingest_archive_files(warehouse, str(landing))
    (landing / "1.json.gz").write_bytes(
        gzip.compress(make_archive_line("3", "2025-01-02T05:00:00Z").encode() * 2)
    )
    old_mtime = at(2).timestamp()
    os.utime(landing / "1.json.gz", (old_mtime, old_mtime))
    for _ in range(2):
        ingest.ingest_archive_files(warehouse, str(landing))
    loaded_df = warehouse.read(tables.RAW_FILE_EVENTS)
    assert_rows(
        loaded_df.select("event_id", "event_date"),
        [("1", day(2)), ("3", day(2)), ("3", day(2))],
    )
    assert [
        json.loads(payload) for payload in collect_values(loaded_df, "payload")
    ] == [{"size": 1}] * 3
    rejected_df = warehouse.read(tables.REJECTED_LINES).select("status", "line")
    assert_rows(
        rejected_df,
        [("bad_json", "{cut off"), ("bad_time", bad_timestamp_line.strip())],
    )


def test_erased_account_stays_excluded_from_ingested_files_and_late_events(
    spark, warehouse, landing, tmp_path
):
    late_events = [
        make_event(at(1), "late", actor, arrived=at(2)) for actor in ("ada", "bo")
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", source_events=late_events))
    for run_num in (1, 2):
        (landing / f"{run_num}.json").write_text(
            make_archive_line(str(run_num), "2025-01-01T05:00:00Z")
        )
        ingest.ingest_archive_files(warehouse, str(landing))
        merge_late_events(warehouse, inputs.source)
        erased_df = erase_accounts(
            warehouse, inputs, make_df(spark, "actor_login string", [("ada",)])
        )
        assert_rows(erased_df, [(day(1), 2)] if run_num == 1 else [])
    assert warehouse.read(tables.RAW_FILE_EVENTS).isEmpty()
    assert_rows(
        warehouse.read(tables.DAILY_REPO_ACTIVITY).select("repo_name", "events_total"),
        [("late", 1)],
    )


def shuffle_partition_counts(plan):
    return {
        int(num_partitions)
        for num_partitions in re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", plan)
    }
