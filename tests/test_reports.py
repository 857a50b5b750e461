"""Tests for reports and data quality checks, using small synthetic datasets and hand-calculated results."""

import re
from datetime import date
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import at, day, make_event, make_df, make_source_df, make_staged_df
from tests.compare import assert_rows, collect_values
from tests.plans import physical_plan
from tests.test_analyses import SETTINGS, make_activity_df
from upswell import TrendSettings
from upswell.graphs.forks import family_trends
from upswell.graphs.star_rings import ring_accounts
from upswell.operators import (
    alert_analysis,
    breakdowns,
    deliveries,
    leaderboards,
    payloads,
    quality,
    regrouped,
)
from upswell.operators.activity import aggregate_daily_repo_activity
from upswell.operators.bulk_reads import build_responses
from upswell.operators.events import extract_and_stage
from upswell.operators.trends import trending_repos
from upswell.session import with_setting
from upswell.sources.inputs import SCHEMAS
from upswell.sources.tables import SERVED_TABLES
from upswell.tasks import ROWS_PER_TASK_SETTING

# Daily counts of 1, 2 and 3 give a mean of 2 and a stddev of 1. Only a fourth day with at least 6 events is scored.
FOURTH_DAY_SETTINGS = TrendSettings(lookback_days=3, min_events=6)


def make_baseline_events(repo, **overrides):
    return [
        {**make_event(at(day_num), repo), **overrides}
        for day_num in (1, 2, 3)
        for _ in range(day_num)
    ]


def make_languages_df(spark, *rows):
    return make_df(spark, SCHEMAS["repo_languages"], rows)


def make_licenses_df(spark, *rows):
    return make_df(spark, SCHEMAS["repo_licenses"], rows)


def make_staged_df_with_repo_id(spark, rows):
    """Build staged events that share one repo ID, regardless of repo name."""
    return extract_and_stage(
        make_source_df(
            spark, [{**row, "repo": {**row["repo"], "id": 7}} for row in rows]
        ),
        "repo_id",
    )


def test_alert_explanation_reports_top_actor_event_type_and_hour(spark):
    spike_events = [make_event(at(4, 9), "a", "bo", "WatchEvent")] * 3
    spike_events += [make_event(at(4, 7), "a", actor) for actor in ("ada", "cy", "cy")]
    staged_df = make_staged_df(spark, make_baseline_events("a") + spike_events)
    trends_df = trending_repos(
        aggregate_daily_repo_activity(staged_df), FOURTH_DAY_SETTINGS
    )
    explanations_df = alert_analysis.explain_alerts(
        trends_df, staged_df, FOURTH_DAY_SETTINGS
    )
    assert_rows(explanations_df, [(day(4), "a", 6, "bo", 0.5, "PushEvent", 7, 3, 2)])


def test_sweep_applies_per_profile_settings(spark):
    rows = [
        {"profile": "usual"},
        {"profile": "one", "max_repo_alerts": 1},
        {"profile": "busy", "min_events": 50},
    ]
    profiles_df = make_df(
        spark,
        SCHEMAS["settings_profiles"],
        [*rows, {"profile": "short", "lookback_days": 1}],
    )
    sweep_df = alert_analysis.sweep_settings(
        make_activity_df(spark, a=[1, 2, 3, 30], b=[5, 10, 15, 20]),
        profiles_df,
        SETTINGS,
    )
    columns = [
        "profile",
        "scored",
        "qualifying",
        "high_alerts",
        "low_alerts",
        "top_repo",
    ]
    assert_rows(
        sweep_df.filter(sweep_df.event_date == day(4)).select(*columns),
        [
            ("usual", 2, 2, 1, 1, "a"),
            ("one", 2, 2, 1, 0, "a"),
            ("busy", 0, 0, 0, 0, None),
            ("short", 2, 0, 0, 0, None),
        ],
    )


def test_backtest_requires_three_days_of_follow_up(spark):
    activity_df = make_activity_df(
        spark, a=[1, 2, 3, 40, 20, 0, 10], b=[0, 0, 0, 20, 20, 20, 50]
    )
    assert_rows(
        alert_analysis.backtest_alerts(activity_df, SETTINGS),
        [("high", 1, 1, 0, 0.25, 0.25), ("none", 1, 1, 1, 1.5, 1.5)],
    )


def test_cube_counts_distinct_repos_and_actors_per_group(spark):
    staged_df = make_staged_df(
        spark,
        [
            make_event(at(1), "a"),
            make_event(at(2), "a", "bo", "WatchEvent"),
            make_event(at(2), "b"),
        ],
    )
    cube_df = breakdowns.build_activity_cube(
        staged_df, make_languages_df(spark, ("a", [("C", 1)])), make_licenses_df(spark)
    )
    assert_rows(
        cube_df.filter("level IN ('nnn', 'ynn', 'nyn')").drop("level", "license"),
        [
            ("*", "*", 3, 1, 2, 2),
            ("2025-01-01", "*", 1, 0, 1, 1),
            ("2025-01-02", "*", 2, 1, 2, 2),
            ("*", "C", 2, 1, 1, 2),
            ("*", "Unknown", 1, 0, 1, 1),
        ],
    )


def test_cube_scales_partitions_with_input_size_and_preserves_session_config(spark):
    plans = []
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    for num_events in (50, 100):
        staged_df = make_staged_df(
            spark, [make_event(at(1), f"repo/{i}") for i in range(num_events)]
        )
        with with_setting(spark, ROWS_PER_TASK_SETTING, "10"):
            with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
                cube_df = breakdowns.build_activity_cube(
                    staged_df, make_languages_df(spark), make_licenses_df(spark)
                )
        assert_rows(
            cube_df.filter("level = 'nnn'").select("events", "repos", "actors"),
            [(num_events, num_events, 1)],
        )
    assert re.findall(
        r"hashpartitioning\(member#\d+, is_repo#\d+, (\d+)\)", "".join(plans)
    ) == ["10", "20"]
    assert spark.conf.getAll == original_conf


def test_events_are_allocated_to_languages_by_code_size(spark):
    languages_df = make_languages_df(
        spark, ("a", [("C", 1), ("Go", 2), (None, 9), ("Zig", 0)]), ("a", [("Go", 1)])
    )
    shares_df = breakdowns.allocate_activity_by_language(
        make_activity_df(spark, a=[8], b=[2]), languages_df
    )
    expected = [("C", 2, 0.2), ("Go", 6, 0.6), ("Unknown", 2, 0.2)]
    assert_rows(shares_df.select("language", "weighted_events", "day_share"), expected)


def test_leaderboard_week_ends_on_sunday(spark):
    scores = [
        (day(4), "a", 5, 1.0),
        (day(5), "a", 7, 2.0),
        (day(5), "b", 9, 3.0),
        (day(6), "b", 1, 0.5),
    ]
    trends_df = make_df(
        spark,
        "event_date date, repo_name string, events_today bigint, trend_score double",
        scores,
    )
    assert_rows(
        leaderboards.build_weekly_leaderboard(
            trends_df, make_languages_df(spark), size=1
        ),
        [
            (date(2024, 12, 30), "Unknown", 1, "a", 2, 12, 3.0, day(5)),
            (day(6), "Unknown", 1, "b", 1, 1, 0.5, day(6)),
        ],
    )


def test_cold_start_repos_are_classified_by_reason(spark):
    histories = {
        "new": [0, 0, 0, 0, 23],
        "revived": [1, 0, 0, 0, 22],
        "one_day": [0, 0, 0, 1, 21],
    }
    histories |= {"flat": [0, 0, 2, 2, 20]}
    cold_start_df = leaderboards.find_cold_start_repos(
        make_activity_df(spark, warm=[0, 0, 1, 2, 30], **histories), SETTINGS
    )
    assert_rows(
        cold_start_df.select("place", "repo_name", "reason"),
        [(rank, name, name) for rank, name in enumerate(histories, 1)],
    )


def test_hourly_spikes_use_preceding_active_hours_as_baseline(spark):
    hourly_counts = {0: 9, 5: 1, 6: 2, 8: 3, 9: 5}
    staged_df = make_staged_df(
        spark,
        [
            make_event(at(1, hour, minute))
            for hour, count in hourly_counts.items()
            for minute in range(count)
        ],
    )
    spikes_df = regrouped.detect_hourly_spikes(
        staged_df, lookback_hours=4, min_events=5
    )
    expected = [(at(1, 0), 0, None, False), (at(1, 9), 3, 3.0, True)]
    assert_rows(
        spikes_df.select("hour_start", "prior_hours", "z_events", "is_spike"), expected
    )


def test_owner_score_aggregates_all_owned_repos(spark):
    spike_events = (
        [make_event(at(4), "ada/x")] * 2
        + [make_event(at(4), "ada/y", "bo")] * 4
        + [make_event(at(4), "adam/x")]
    )
    scored_df = regrouped.score_owner_trends(
        make_staged_df(spark, make_baseline_events("ada/x") + spike_events),
        FOURTH_DAY_SETTINGS,
    )
    assert_rows(scored_df, [(day(4), "ada", 2, 6, 2, 0, 4.0, 2.4, "ada/y")])


def test_fork_family_score_includes_transitive_forks(spark):
    payloads_by_parent = {
        "a": '{"forkee": {"full_name": "b"}}',
        "b": '{"forkee": {"full_name": "c"}}',
    }
    fork_events = [
        make_event(at(4), parent, "ada", "ForkEvent", payload=payload)
        for parent, payload in payloads_by_parent.items()
    ]
    scored_df = family_trends(
        make_staged_df(
            spark,
            make_baseline_events("a") + fork_events + [make_event(at(4), "c")] * 4,
        ),
        FOURTH_DAY_SETTINGS,
    )
    assert_rows(scored_df, [(day(4), "a", 3, 6, 1, 0, 4.0, 2.4, "c")])


def test_renamed_repo_keeps_baseline_but_loses_language(spark):
    rename_events = [
        make_event(at(4, 1), "ada/old"),
        *[make_event(at(4, 2), "ada/new")] * 5,
        make_event(at(5), " ADA/NEW"),
    ]
    staged_df = make_staged_df_with_repo_id(
        spark, make_baseline_events("ada/old") + rename_events
    )
    assert_rows(
        regrouped.score_by_repo_id(staged_df, FOURTH_DAY_SETTINGS),
        [(day(4), 7, "ada/new", 2, 6, 4.0, 2.4)],
    )
    renames_df = quality.detect_repo_renames(
        staged_df, make_languages_df(spark, ("ada/old", [("C", 1)]))
    )
    assert_rows(renames_df, [(day(4), 7, "ada/old", "ada/new", "C")])


def test_rescoring_excludes_star_ring_accounts(spark):
    ring_events = [
        make_event(at(4), repo, actor, "WatchEvent")
        for repo in "axy"
        for actor in ("seller1", "seller2")
    ]
    staged_df = make_staged_df(
        spark, make_baseline_events("a") + [make_event(at(4), "a")] * 6 + ring_events
    )
    comparison_df = regrouped.score_without_accounts(
        staged_df, ring_accounts(staged_df), FOURTH_DAY_SETTINGS
    )
    assert_rows(comparison_df, [(day(4), "a", 8, 3.6, 6, 1, 0.25, 2.4)])


def test_hour_below_20_percent_of_typical_volume_is_flagged_as_gap(spark):
    counts = [10, 2, 1, 0, 10, 10, 10]
    staged_df = make_staged_df(
        spark,
        [
            make_event(at(day_num, 3))
            for day_num, count in enumerate(counts, 1)
            for _ in range(count)
        ],
    )
    assert_rows(
        quality.detect_archive_gaps(staged_df).filter("is_gap"),
        [(at(3, 3), 1, 10.0, True), (at(4, 3), 0, 10.0, True)],
    )


def test_audit_reports_missing_and_duplicate_metadata(spark):
    staged_df = make_staged_df(
        spark,
        [make_event(at(1), name) for name in ("fine", "twice", "twice", "misspelt")],
    )
    languages_df = make_languages_df(
        spark,
        *[(name, []) for name in ("fine", "twice", "twice", " MISSPELT", "inactive")],
    )
    licenses_df = make_licenses_df(
        spark, ("fine", "mit"), ("twice", "mit"), ("twice", "gpl"), ("twice", "gpl")
    )
    assert_rows(
        quality.audit_metadata(staged_df, languages_df, licenses_df),
        [("twice", 2, 2, 3, 6, 2, False), ("misspelt", 1, 0, 0, 1, 0, True)],
    )


def test_logged_requests_return_results_or_first_validation_error(spark):
    scores = [("a", "C", 1.0), ("b", "Go", 3.0), ("c", "C", 2.0)]
    repos = [
        dict(
            zip(("repo_name", "primary_language", "trend_score"), row),
            event_date=day(1),
        )
        for row in scores
    ]
    serving_dfs = [
        make_df(spark, table.schema, rows)
        for table, rows in zip(SERVED_TABLES, (repos, [], [], []), strict=True)
    ]
    cases = [
        ({}, "ok", ["b", "c", "a"]),
        ({"language": "C", "limit_text": "1"}, "ok", ["c"]),
        ({"language": "c"}, "ok", []),
        ({"endpoint": "summary", "limit_text": "x"}, "ok", []),
        ({"limit_text": "201"}, "bad_limit", None),
        ({"date_text": "2025-02-30", "limit_text": "0"}, "bad_date", None),
        ({"endpoint": "users", "date_text": None}, "bad_endpoint", None),
    ]
    defaults = {"endpoint": "repos", "date_text": "2025-01-01"}
    requests = [
        {"request_id": request_id, **defaults, **case[0]}
        for request_id, case in enumerate(cases)
    ]
    responses_df = build_responses(
        make_df(spark, SCHEMAS["read_requests"], requests), *serving_dfs
    )
    assert_rows(
        responses_df, [(request_id, *case[1:]) for request_id, case in enumerate(cases)]
    )


def test_payload_size_is_counted_only_for_valid_integer_values(spark):
    size_literals = ["2", "3.0", "1e2", "2.5", '"7"', "-1", "1e10", '"NaN"']
    push_events = [
        make_event(at(1), payload=f'{{"size": {size}}}') for size in size_literals
    ]
    merge_payload = '{"action": "closed", "pull_request": {"merged": true}}'
    merged_pr = make_event(at(1), event_type="PullRequestEvent", payload=merge_payload)
    opened_issue = make_event(
        at(1), event_type="IssuesEvent", payload='{"action": "opened", "size": 9}'
    )
    malformed_events = [
        make_event(at(1), payload=text) for text in (None, '{"size":2}],"x":[1')
    ]
    activity_df = payloads.aggregate_payload_activity(
        make_staged_df(
            spark, [*push_events, merged_pr, opened_issue, *malformed_events]
        )
    )
    assert_rows(activity_df, [(day(1), "ada/engine", 105, 0, 1, 1, 0, 2)])


def test_field_share_excludes_malformed_payloads(spark):
    raw_payloads = [
        '{"a": 1, "a": 2}',
        '{"a": null, "b": {"inner": 1}}',
        "{}",
        "{}",
        '{"cut": ',
    ]
    profile_df = payloads.profile_payload_fields(
        make_staged_df(
            spark,
            [make_event(at(n), payload=text) for n, text in enumerate(raw_payloads, 1)],
        )
    )
    assert_rows(
        profile_df,
        [
            ("PushEvent", "a", 2, 0.5, day(1), day(2)),
            ("PushEvent", "b", 1, 0.25, day(2), day(2)),
        ],
    )


def test_earliest_delivery_is_kept_and_delays_are_bucketed(spark):
    first_delivery = make_event(at(1, 22), "first")
    redeliveries = [
        {
            **make_event(at(1, 22), "again", arrived=at(2, hour)),
            "event_id": first_delivery["event_id"],
        }
        for hour in (4, 5, 5)
    ]
    source_df = make_source_df(
        spark,
        [*redeliveries, first_delivery, make_event(None, "undated", arrived=at(2))],
    )
    assert_rows(
        deliveries.deduplicate_deliveries(source_df).select(
            "repo_name", "deliveries", "last_archive_hour"
        ),
        [("first", 4, at(2, 5)), ("undated", 1, at(2))],
    )
    assert_rows(
        deliveries.compute_delivery_delays(source_df),
        [
            ("20250101", "same_hour", 1, 0, 1.0),
            ("20250102", "6_hours", 1, 1, 0.25),
            ("20250102", "1_day", 2, 2, 0.5),
            ("20250102", "unknown", 1, 1, 0.25),
        ],
    )


def test_deduplication_sizes_partitions_by_row_count_before_sorting(spark):
    source_df = make_source_df(
        spark, [make_event(at(1)) for _ in range(2000)]
    ).coalesce(1)
    with with_setting(spark, ROWS_PER_TASK_SETTING, "100"):
        deduplicated_df = deliveries.deduplicate_deliveries(source_df)
    assert "Sort" not in physical_plan(deduplicated_df).split("Exchange")[-1]
    rows_per_partition = collect_values(
        deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == 2000 and max(rows_per_partition) < 200


def test_deduplication_partially_aggregates_hot_key_before_shuffle(cramped_spark):
    hot_event = make_event(at(1), "hot")
    rare_event = make_event(at(1), "rare")
    source_df = make_source_df(
        cramped_spark,
        [
            *[{**hot_event, "archive_hour": at(2)}] * 60,
            hot_event,
            rare_event,
            rare_event,
        ],
    ).repartition(4)
    deduplicated_df = deliveries.deduplicate_deliveries(source_df)
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*partial_min_by",
        physical_plan(deduplicated_df),
    )
    assert_rows(
        deduplicated_df.select(
            "repo_name", "archive_hour", "deliveries", "last_archive_hour"
        ),
        [("hot", at(1), 61, at(2)), ("rare", at(1), 2, at(1))],
    )
