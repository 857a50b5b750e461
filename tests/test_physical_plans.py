"""Tests for physical plan properties that determine cost at scale but are not visible in query results."""

import re

import pytest

from tests.builders import at, day, make_event, make_df, make_source_df
from tests.plans import plans_of_collects
from upswell import Inputs
from upswell.operators import reads
from upswell.operators.activity import aggregate_daily_repo_activity
from upswell.operators.dimension import build_new_dim_rows
from upswell.operators.events import list_archive_days, extract_events, filter_shards
from upswell.queries import marts, scoring
from upswell.queries.catalogue import discover_queries
from upswell.session import with_setting
from upswell.sources import tables
from upswell.sources.ranges import repartition_by_range

SCORING_QUERIES = discover_queries(marts, scoring)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_plan_avoids_python_udfs_single_partition_bottlenecks_and_cross_joins(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(SCORING_QUERIES[name](spark, odd_dir))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
    single_partition_operators = re.findall(r"SinglePartition.*\n\n\(\d+\) (\w+)", plan)
    assert set(single_partition_operators) <= {"HashAggregate"}


def test_scoring_scans_archive_once_and_prunes_payload_column(spark, odd_dir, plan_of):
    plan = plan_of(marts.trending_repos_daily(spark, odd_dir))
    assert (operators(plan, "Scan"), operators(plan, "Exchange")) == (1, 3)
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert "payload" not in read_schema
    assert "repo:struct<name:string>" in read_schema


def test_event_only_scoring_skips_distinct_count(spark, odd_dir, plan_of):
    assert operators(plan_of(scoring.robust_scores(spark, odd_dir)), "Exchange") == 2


def test_alerts_apply_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 50, Partial" in plan_of(marts.repo_alerts(spark, odd_dir))


def test_extract_prunes_partitioned_archive_to_one_shard(spark, tmp_path, plan_of):
    archive_df = make_source_df(spark, [make_event(at(1)), make_event(at(2))])
    archive_df.write.partitionBy("shard").parquet(
        str(tmp_path / "source_events.parquet")
    )
    extracted_df = extract_events(
        filter_shards(Inputs(spark, str(tmp_path)).source, [day(2)])
    )
    assert re.search(r"PartitionFilters: .*shard#\d+ = 20250102", plan_of(extracted_df))
    assert extracted_df.count() == 1


@pytest.mark.parametrize(
    ("read", "table"),
    [
        (reads.read_trending_repos, tables.TRENDING_REPOS_ENRICHED),
        (reads.read_trending_languages, tables.TRENDING_LANGUAGES_DAILY),
        (reads.read_alerts, tables.ALERTS_DAILY),
        (reads.read_summary, tables.DAILY_SUMMARY),
    ],
)
def test_read_query_prunes_to_one_date_partition(warehouse, plan_of, read, table):
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ = 2025-01-09",
        plan_of(read(warehouse.read(table), day(9))),
    )


def test_new_dim_rows_semi_join_each_snapshot_before_shuffle(spark, odd_dir, capsys):
    inputs = Inputs(spark, odd_dir)
    repos_df = make_df(spark, "repo_name string", [("ada/engine",)])
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        build_new_dim_rows(
            repos_df, repos_df.limit(0), inputs.languages, inputs.licenses
        ).explain()
    plan_segments = capsys.readouterr().out.split("Exchange hashpartitioning")
    scan_segments = [
        segment
        for segment in plan_segments
        if re.search(r"FileScan parquet \[.*(language|license)#", segment)
    ]
    assert len(scan_segments) == 2 and all(
        re.search("BroadcastHashJoin.*LeftSemi", segment) for segment in scan_segments
    )


def test_list_archive_days_parses_each_shard_name_once(spark):
    source_df = make_source_df(
        spark,
        [
            make_event(at(2)),
            make_event(at(1)),
            make_event(at(1)),
            make_event(at(3), shard="latest"),
        ],
    )
    with plans_of_collects() as plans:
        assert list_archive_days(source_df) == [day(1), day(2)]
    *_, pre_shuffle_plan = plans[0].split("Exchange")
    assert "RLIKE" in plans[0] and "RLIKE" not in pre_shuffle_plan


def test_range_boundary_estimation_builds_keys_only_for_sampled_rows(spark, odd_dir):
    with plans_of_collects() as plans:
        repartition_by_range(
            extract_events(Inputs(spark, odd_dir).source), "repo_name", 2
        )
    post_sample_plan, pre_sample_plan = plans[0].split("Sample")
    assert (
        "concat_ws" in post_sample_plan
        and "concat_ws" not in pre_sample_plan
        and "payload" not in pre_sample_plan
    )
