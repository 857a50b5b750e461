"""Tests for repair, compaction, late-arriving events, quarantine, the metadata change feed and publishing."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    at,
    day,
    make_event,
    make_df,
    make_source_df,
    make_staged_df,
    write_inputs,
)
from tests.compare import assert_rows, collect_rows, collect_values
from tests.faults import crash_before_writing
from upswell import Inputs
from upswell.operators.activity import aggregate_daily_repo_activity
from upswell.operators.events import extract_events, extract_and_stage
from upswell.plans import daily, extract, maintenance, metadata, publish
from upswell.sources import tables
from upswell.sources.inputs import SCHEMAS
from upswell.sources.tables import RAW_EVENTS


@pytest.fixture
def source(spark):
    events = [
        make_event(at(n, hour), f"repo/{hour % 5}" if hour else None)
        for n in (1, 2, 3)
        for hour in range(24)
    ]
    return make_source_df(spark, events + events[:2])


@pytest.fixture
def fragmented(warehouse, source):
    warehouse.append(RAW_EVENTS, extract_events(source).repartition(6))
    return warehouse


def test_repair_rewrites_only_mismatched_partitions(warehouse, source):
    for day_num in (1, 2, 2):
        extract.extract_day(warehouse, source, day(day_num), append=True)
    assert_rows(
        maintenance.repair_raw_days(warehouse, source),
        [
            (day(1), 26, 26, "keep", 26),
            (day(2), 24, 48, "reload", 24),
            (day(3), 24, 0, "load", 24),
        ],
    )
    repaired_files = set(warehouse.read(RAW_EVENTS).inputFiles())
    assert (
        collect_values(maintenance.repair_raw_days(warehouse, source), "action")
        == ["keep"] * 3
    )
    assert set(warehouse.read(RAW_EVENTS).inputFiles()) == repaired_files


def test_compaction_merges_files_and_preserves_rows(fragmented, source):
    def count_files_per_partition():
        partition_dirs = [
            Path(path).parent.name for path in fragmented.read(RAW_EVENTS).inputFiles()
        ]
        return [
            partition_dirs.count(f"event_date={day(day_num)}") for day_num in (1, 2, 3)
        ]

    maintenance.compact_raw_table(fragmented, [day(2)])
    assert count_files_per_partition() == [6, 1, 6]
    maintenance.compact_raw_table(fragmented)
    assert count_files_per_partition() == [1, 1, 1]
    assert_rows(fragmented.read(RAW_EVENTS), extract_events(source))


def test_compaction_restores_partition_lost_during_file_swap(fragmented, source):
    with crash_before_writing(RAW_EVENTS):
        maintenance.compact_raw_table(fragmented)
    assert_rows(fragmented.read(RAW_EVENTS), extract_events(source))
    fragmented.replace_days(RAW_EVENTS, extract_events(source).limit(0), [day(2)])
    maintenance.compact_raw_table(fragmented)
    assert_rows(fragmented.read(RAW_EVENTS), extract_events(source))


def test_compaction_runs_in_batches_sizes_files_and_skips_compacted_partitions(
    fragmented, source
):
    day_bytes = (
        sum(
            path.stat().st_size
            for path in Path(fragmented.root.removeprefix("file:")).rglob("*.parquet")
        )
        // 3
    )
    with patch.object(
        maintenance, "rewrite_days", wraps=maintenance.rewrite_days
    ) as rewrite_spy:
        maintenance.compact_raw_table(
            fragmented, file_bytes=day_bytes * 2 // 3, files_per_step=1
        )
    assert [call.args[1:] for call in rewrite_spy.call_args_list] == [
        ([day(day_num)], 2) for day_num in (1, 2, 3)
    ]
    assert maintenance.compact_raw_table(fragmented) == []
    assert_rows(fragmented.read(RAW_EVENTS), extract_events(source))
    assert fragmented.read(tables.RAW_EVENTS_SWAP_BUFFER).isEmpty()


def test_compaction_splits_highly_compressible_data_by_row_count(spark, warehouse):
    events_df = extract_events(
        make_source_df(spark, [make_event(at(1), f"repo/{i:03}") for i in range(400)])
    )
    warehouse.append(RAW_EVENTS, events_df.repartition(12))
    assert maintenance.compact_raw_table(warehouse, file_rows=100) == [day(1)]
    rows_per_file = collect_values(
        warehouse.read(RAW_EVENTS).groupBy("_metadata.file_path").count(), "count"
    )
    assert len(rows_per_file) == 4 and max(rows_per_file) <= 101
    assert maintenance.compact_raw_table(warehouse, file_rows=100) == []
    assert_rows(warehouse.read(RAW_EVENTS), events_df)


def test_interrupted_compaction_does_not_revert_later_repair(fragmented, source):
    extract.extract_day(fragmented, source, day(2), append=True)
    with crash_before_writing(RAW_EVENTS):
        maintenance.compact_raw_table(fragmented)
    maintenance.repair_raw_days(fragmented, source)
    maintenance.compact_raw_table(fragmented)
    assert_rows(fragmented.read(RAW_EVENTS), extract_events(source))


def test_compaction_aborts_when_output_is_missing_rows(fragmented, monkeypatch):
    original_replace_all = fragmented.replace_all
    original_files = set(fragmented.read(RAW_EVENTS).inputFiles())
    monkeypatch.setattr(
        fragmented,
        "replace_all",
        lambda table, df: original_replace_all(table, df.distinct()),
    )
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        maintenance.compact_raw_table(fragmented)
    assert set(fragmented.read(RAW_EVENTS).inputFiles()) == original_files


def test_late_event_merge_is_idempotent(spark, warehouse):
    on_time = make_event(at(1), "a", "ada")
    late = make_event(at(1), "a", "ada", "WatchEvent", arrived=at(2))
    redelivered = [
        {**row, "shard": "20250103", "archive_hour": at(3)} for row in (on_time, late)
    ]
    other_events = [
        make_event(at(1), "calm"),
        make_event(at(1), "just in", arrived=at(15)),
        make_event(at(1), "too late", arrived=at(16)),
    ]
    source = make_source_df(spark, [on_time, late, *redelivered, *other_events])
    warehouse.replace_all(
        tables.DAILY_REPO_ACTIVITY,
        aggregate_daily_repo_activity(extract_and_stage(source)),
    )
    merged_df = maintenance.merge_late_events(warehouse, source)
    assert_rows(
        merged_df.select("repo_name", "late_events", "action"),
        [("a", 1, "update"), ("just in", 1, "insert")],
    )
    maintenance.merge_late_events(warehouse, source)
    assert_rows(
        warehouse.read(tables.DAILY_REPO_ACTIVITY).select(
            "repo_name", "events_total", "actors_unique", "stars"
        ),
        [("a", 2, 1, 1), ("calm", 1, 1, 0), ("just in", 1, 1, 0)],
    )


def test_late_events_increment_totals_when_original_shards_are_missing(
    spark, warehouse, tmp_path
):
    on_time = [make_event(at(1)) for _ in range(60)]
    daily.run_day(
        warehouse, Inputs(spark, write_inputs(tmp_path, source_events=on_time)), day(1)
    )
    for arrival_day, expected_total in [(2, 61), (3, 62)]:
        redelivered = {
            **on_time[0],
            "shard": f"2025010{arrival_day}",
            "archive_hour": at(arrival_day),
        }
        source = make_source_df(
            spark, [make_event(at(1), arrived=at(arrival_day)), redelivered]
        )
        assert collect_values(
            maintenance.merge_late_events(warehouse, source), "events_total"
        ) == [expected_total]


def test_late_event_merge_fails_and_preserves_totals_when_original_events_are_missing(
    spark, warehouse
):
    warehouse.replace_all(
        tables.DAILY_REPO_ACTIVITY,
        aggregate_daily_repo_activity(make_staged_df(spark, [make_event(at(1))] * 2)),
    )
    with pytest.raises(RuntimeError, match="2025-01-01 are missing"):
        maintenance.merge_late_events(
            warehouse, make_source_df(spark, [make_event(at(1), arrived=at(2))])
        )
    assert collect_values(
        warehouse.read(tables.DAILY_REPO_ACTIVITY), "events_total"
    ) == [2]


def test_dropped_rows_are_quarantined_with_first_matching_reason(spark, warehouse):
    events_by_reason = {
        "no_time": make_event(None, None, arrived=at(1)),
        "other_day": make_event(at(1), None, arrived=at(2)),
        "no_repo": make_event(at(1), None, None),
        "no_actor": make_event(at(1), "", None),
    }
    maintenance.audit_source(
        warehouse,
        make_source_df(spark, [*events_by_reason.values(), make_event(at(1))]),
    )
    dropped_df = warehouse.read(tables.DROPPED_EVENTS).select("drop_reason", "event_id")
    assert_rows(
        dropped_df,
        [(reason, row["event_id"]) for reason, row in events_by_reason.items()],
    )


def test_metadata_merge_handles_replayed_and_out_of_order_batches(
    spark, warehouse, tmp_path
):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, repo_licenses=[("kept", "mit"), ("gone", "mit"), ("moved", "mit")]
        ),
    )
    newer_batch = [
        (1, "gone", at(5), "delete", None, None),
        (2, "moved", at(5), "upsert", [("C", 1)], None),
    ]
    older_batch = [
        (i, repo, at(1), "upsert", None, "gpl")
        for i, repo in enumerate(["gone", "moved", "new"], 3)
    ]
    metadata.load_snapshots(warehouse, inputs)
    for batch in (newer_batch, older_batch, newer_batch):
        metadata.merge_changes(
            warehouse, make_df(spark, SCHEMAS["repo_changes"], batch)
        )
    metadata.load_snapshots(warehouse, inputs)
    assert_rows(
        metadata.read_current_metadata(warehouse),
        [
            ("kept", None, "mit", None),
            ("moved", "C", None, at(5)),
            ("new", None, "gpl", at(1)),
        ],
    )


def test_metadata_merge_appends_small_batches_and_compacts_after_large_batches(
    spark, warehouse, tmp_path
):
    def merge_deletes(repo_indices):
        changes = [(i, f"repo/{i}", at(1), "delete", None, None) for i in repo_indices]
        metadata.merge_changes(
            warehouse, make_df(spark, SCHEMAS["repo_changes"], changes)
        )
        return (
            set(warehouse.read(tables.REPO_METADATA).inputFiles()),
            metadata.read_current_metadata(warehouse).count(),
        )

    licenses = [(f"repo/{i}", "mit") for i in range(1000)]
    metadata.load_snapshots(
        warehouse, Inputs(spark, write_inputs(tmp_path, repo_licenses=licenses))
    )
    original_files = set(warehouse.read(tables.REPO_METADATA).inputFiles())
    files, repo_count = merge_deletes(range(50))
    assert original_files < files and repo_count == 950
    files, repo_count = merge_deletes(range(400))
    assert (
        not original_files & files
        and repo_count == 600
        and warehouse.read(tables.REPO_METADATA).count() == 1000
    )


def compute_with_repo(warehouse, event_date: date, repo: str | None):
    row = (event_date, repo, "C", "mit", 2**53 + 1, 1, 0, None, 7.0, 0.1 + 0.2)
    warehouse.replace_days(
        tables.TRENDING_REPOS_ENRICHED,
        make_df(warehouse.spark, tables.TRENDING_REPOS_ENRICHED.schema, [row]),
        [event_date],
    )
    daily.compute_day(warehouse, event_date)


def test_published_documents_round_trip_and_overwrite_by_date(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path)
    repo_name = 'zoë/"😀"\\'
    compute_with_repo(warehouse, day(1), repo_name)
    daily.compute_day(warehouse, day(2))
    publish.export_days(warehouse, output_dir)
    publish.export_days(warehouse, output_dir, [day(1)])
    documents_df = publish.read_documents(spark, output_dir).orderBy("date")
    assert collect_rows(
        documents_df, "date", "alerts.entity", "repos.events_today", "repos.trend_score"
    ) == [
        ("2025-01-01", [repo_name], [2**53 + 1], [0.1 + 0.2]),
        ("2025-01-02", [], [], []),
    ]


def test_export_rejects_null_repo_name(warehouse, tmp_path):
    compute_with_repo(warehouse, day(1), None)
    with pytest.raises(Exception, match="incomplete"):
        publish.export_days(warehouse, str(tmp_path))
    assert not list(tmp_path.rglob("*.json"))
