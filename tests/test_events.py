"""Tests for event extraction, staging, daily aggregation and the repo dimension."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from tests.builders import at, day, make_event, make_df, make_source_df, make_staged_df
from tests.compare import assert_rows, collect_rows, collect_values
from upswell import Inputs
from upswell.operators import events
from upswell.operators.activity import aggregate_daily_repo_activity
from upswell.operators.dimension import repo_dim
from upswell.sources.inputs import SCHEMAS


def test_extract_keeps_only_events_matching_shard_date(spark):
    duplicate_event = make_event(at(1, 0), actor="at midnight")
    source_df = make_source_df(
        spark,
        [
            duplicate_event,
            duplicate_event,
            make_event(at(1, 23, 59, 59), actor="last second"),
            make_event(at(1, 23, 59, 59), actor="late", arrived=at(2, 0)),
            make_event(None, actor="timeless", arrived=at(1)),
            {**make_event(at(1)), "actor": None},
        ],
    )
    logins = collect_values(events.extract_events(source_df), "actor_login")
    assert Counter(logins) == {"at midnight": 2, "last second": 1, None: 1}


def test_catalog_source_struct_payload_is_serialized_to_json(spark):
    spark.sql("CREATE DATABASE archive")
    structured_df = make_source_df(spark, [make_event(at(1))]).withColumn(
        "payload", F.struct(F.lit(3).alias("size"))
    )
    structured_df.write.saveAsTable(
        "archive.source_events", format="orc", partitionBy="shard"
    )
    source_df = Inputs(spark, "catalog:archive").source
    assert collect_values(events.extract_events(source_df), "payload") == ['{"size":3}']


def test_staging_drops_null_names_but_keeps_empty_and_unnormalized_names(spark):
    names = [(None, "ada"), ("a/b", None), ("", ""), (" A/b", "Ada")]
    staged_df = make_staged_df(
        spark, [make_event(at(1), repo, actor) for repo, actor in names]
    )
    assert_rows(staged_df.select("repo_name", "actor_login"), names[2:])


def test_other_event_types_count_only_toward_total(spark):
    types = ["PushEvent"] * 2 + [
        "PullRequestEvent",
        "IssuesEvent",
        "WatchEvent",
        "watchevent",
        "CreateEvent",
        None,
    ]
    staged_df = make_staged_df(
        spark,
        [
            make_event(at(1), "a/b", f"user{n % 3}", name)
            for n, name in enumerate(types)
        ],
    )
    assert_rows(
        aggregate_daily_repo_activity(staged_df), [(day(1), "a/b", 8, 3, 2, 1, 1, 1, 0)]
    )


def test_repo_dim_has_one_row_per_active_repo_and_metadata_combination(spark):
    activity_df = make_df(spark, "repo_name string", [("a",), ("a",), ("b",), ("c",)])
    langs = [("Go", 100), ("C", 300)]
    languages_df = make_df(
        spark,
        SCHEMAS["repo_languages"],
        [("a", langs), ("B", langs), ("c", []), (None, langs)],
    )
    licenses_df = make_df(
        spark,
        SCHEMAS["repo_licenses"],
        [("a", "mit"), ("a", "mit"), ("inactive", "gpl")],
    )
    assert_rows(
        repo_dim(activity_df, languages_df, licenses_df),
        [
            ("a", "C", langs, "mit"),
            ("a", "C", langs, "mit"),
            ("b", None, [], None),
            ("c", None, [], None),
        ],
    )


def test_list_archive_days_ignores_non_date_shards(spark):
    source_df = make_source_df(
        spark,
        [
            make_event(at(3)),
            make_event(at(1)),
            make_event(at(1)),
            make_event(at(1), shard="latest"),
        ],
    )
    assert events.list_archive_days(source_df) == [day(1), day(3)]


def test_sample_is_subset_of_requested_shard(spark, odd_dir):
    source_df = Inputs(spark, odd_dir).source
    sample = Counter(collect_rows(events.sample_rows(source_df, date(2025, 10, 1))))
    shard = Counter(
        collect_rows(
            source_df.filter("shard = '20251001'"),
            "created_at",
            "type",
            "repo.name",
            "actor.login",
        )
    )
    assert sample.total() == 50
    assert sample <= shard
