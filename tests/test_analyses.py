"""Tests for alternative scores and reports, using small hand-computed histories and non-default settings."""

from math import sqrt
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from tests.builders import at, day, make_event, make_df, make_staged_df
from tests.compare import assert_rows
from upswell import TrendSettings
from upswell.operators import (
    alert_analysis,
    audiences,
    baselines,
    leaderboards,
    metadata_changes,
    regrouped,
    trends,
)
from upswell.operators.payloads import compute_pull_request_cycle_times
from upswell.sources.inputs import SCHEMAS
from upswell.sources.tables import DAILY_REPO_ACTIVITY

SETTINGS = TrendSettings(lookback_days=3, min_events=20)


def make_activity_df(spark, **counts_by_repo):
    """Build daily activity from each repo's single-actor push counts, starting on day 1. Zero counts produce no row."""
    rows = [
        (day(day_number), repo, n_events, 1, n_events, 0, 0, 0, 0)
        for repo, counts in counts_by_repo.items()
        for day_number, n_events in enumerate(counts, start=1)
        if n_events
    ]
    return make_df(spark, DAILY_REPO_ACTIVITY.schema, rows)


def test_zero_fills_inactive_days_back_to_earliest_table_date(spark):
    scores_df = baselines.zero_filled_scores(
        make_activity_df(spark, a=[9, 6, 0, 3, 30], b=[0, 0, 25]), SETTINGS
    )
    assert_rows(
        scores_df.select(
            "repo_name",
            "baseline_days",
            "avg_events_prev",
            "std_events_prev",
            "z_events",
        ),
        [("a", 3, 3.0, 3.0, 9.0), ("b", 2, 0.0, 0.0, None)],
    )


def test_robust_score_is_insensitive_to_prior_outlier(spark):
    scores_df = baselines.robust_scores(
        make_activity_df(spark, a=[1, 2, 19, 4, 30]), SETTINGS
    )
    assert_rows(
        scores_df.select("prior_days", "median_prev", "mad_prev", "robust_z"),
        [(3, 4.0, 2.0, 26 / (2 * 1.4826))],
    )


def test_traffic_adjusted_score_ignores_site_wide_spike(spark):
    activity_df = make_activity_df(spark, a=[1, 3, 200], b=[9, 7, 800])
    assert_rows(
        baselines.traffic_adjusted_scores(activity_df, SETTINGS).select("z_share"),
        [(0.0,), (0.0,)],
    )


def test_decayed_baseline_skips_inactive_days(spark):
    scores_df = baselines.decayed_baseline_scores(
        make_activity_df(spark, a=[2, 0, 0, 6, 30]), SETTINGS
    )
    assert_rows(
        scores_df.select("mean_prev", "std_prev", "z_events"), [(4.0, 2.0, 13.0)]
    )


@pytest.mark.parametrize(
    "score",
    [
        trends.trending_repos,
        baselines.zero_filled_scores,
        baselines.robust_scores,
        baselines.traffic_adjusted_scores,
        baselines.decayed_baseline_scores,
        baselines.event_type_scores,
    ],
)
def test_scores_have_no_lookahead_bias(spark, score):
    activity_df = make_activity_df(
        spark, a=[5, 8, 21, 40, 900, 3], b=[1, 0, 2, 3, 70, 80]
    )
    cutoff_filter = F.col("event_date") <= day(4)
    assert_rows(
        score(activity_df, SETTINGS).filter(cutoff_filter),
        score(activity_df.filter(cutoff_filter), SETTINGS),
    )


def test_human_baseline_excludes_bot_only_days(spark):
    actors_by_day = {
        1: ["ada"] * 2,
        2: ["ci[bot]"] * 9,
        3: ["ada"] * 4,
        4: ["ada"] * 20 + ["seller"] * 60,
    }
    staged_df = make_staged_df(
        spark,
        [
            make_event(at(day_number), actor=actor)
            for day_number, actors in actors_by_day.items()
            for actor in actors
        ],
    )
    labels_df = make_df(
        spark,
        SCHEMAS["actor_labels"],
        [("seller", True), ("seller", True), ("seller", False)],
    )
    scores_df = regrouped.score_without_bots(staged_df, labels_df, SETTINGS)
    score_with_bots = 0.6 * (80 - mean([2, 9, 4])) / stdev([2, 9, 4])
    assert_rows(
        scores_df.select("trend_score", "bot_share", "human_score"),
        [(score_with_bots, 0.75, 0.6 * 17 / sqrt(2))],
    )


def test_one_day_without_alert_ends_episode(spark):
    episodes_df = alert_analysis.build_alert_episodes(
        make_activity_df(spark, a=[1, 2, 20, 90, 5, 900]), SETTINGS
    )
    assert_rows(
        episodes_df.select("first_day", "last_day", "events", "is_open"),
        [(day(3), day(4), 110, False), (day(6), day(6), 900, True)],
    )


def test_rank_changes_include_ranks_outside_top_n(spark):
    activity_df = make_activity_df(
        spark, a=[1, 2, 90, 20], b=[1, 2, 20, 90], c=[1, 2, 50, 70]
    )
    assert_rows(
        leaderboards.compute_rank_changes(activity_df, SETTINGS, size=1),
        [
            (day(3), "a", 1, None, "entered"),
            (day(4), "a", 3, 1, "dropped"),
            (day(4), "b", 1, 3, "entered"),
        ],
    )


def test_rolling_counts_and_retention_handle_returning_actors(spark):
    visits = [(1, "ada"), (1, "bo"), (2, "ada"), (3, "cy"), (4, "bo"), (9, "bo")]
    staged_df = make_staged_df(
        spark, [make_event(at(day_number), actor=actor) for day_number, actor in visits]
    )
    assert_rows(
        audiences.count_rolling_actors(staged_df, span_days=2).drop("repo_name"),
        [
            (day(1), 2, 2, 2, 2),
            (day(2), 1, 2, 0, 2),
            (day(3), 1, 2, 1, 3),
            (day(4), 1, 2, 0, 3),
            (day(9), 1, 1, 0, 3),
        ],
    )
    retention_df = audiences.compute_newcomer_retention(
        staged_df, within_days=2, min_newcomers=1
    ).drop("repo_name")
    assert_rows(retention_df, [(day(1), 2, 1, 0.5), (day(3), 1, 0, 0.0)])


def test_pull_request_cycle_time_uses_first_close_after_open(spark):
    def make_pr_event(hour, pr_number, action, merged="false"):
        payload = f'{{"number": {pr_number}, "action": "{action}", "pull_request": {{"merged": {merged}}}}}'
        return make_event(at(1, hour), event_type="PullRequestEvent", payload=payload)

    closed_before_open = [
        make_pr_event(1, 1, "closed", "true"),
        make_pr_event(2, 1, "opened"),
        make_pr_event(5, 1, "closed"),
    ]
    merged_immediately = [
        make_pr_event(3, 2, "opened"),
        make_pr_event(3, 2, "closed"),
        make_pr_event(3, 2, "closed", "true"),
    ]
    other_events = [
        make_pr_event(9, 1, "closed", "true"),
        make_pr_event(4, 3, "opened"),
        make_pr_event(4, 4, "closed", "true"),
    ]
    staged_df = make_staged_df(
        spark, closed_before_open + merged_immediately + other_events
    )
    assert_rows(
        compute_pull_request_cycle_times(staged_df), [("ada/engine", 3, 2, 1, 1.5)]
    )


def test_metadata_change_at_midnight_applies_to_new_day(spark):
    changes = [
        (1, "a", at(1), "upsert", None, "mit"),
        (2, "a", at(2, 0), "delete", None, None),
        (3, "a", at(2, 0), "upsert", None, "gpl"),
        (4, "a", at(3, 23, 59, 59), "delete", None, None),
    ]
    states_df = metadata_changes.build_all_states(
        make_df(spark, SCHEMAS["repo_languages"], []),
        make_df(spark, SCHEMAS["repo_licenses"], [("a", "mit")]),
        make_df(spark, SCHEMAS["repo_changes"], changes),
    )
    history_df = metadata_changes.build_metadata_history(states_df).select(
        "version", "license", "valid_from", "valid_to"
    )
    assert_rows(
        history_df,
        [(1, "mit", None, at(2, 0)), (2, "gpl", at(2, 0), at(3, 23, 59, 59))],
    )
    scores_df = trends.trending_repos(make_activity_df(spark, a=[20, 20, 20]), SETTINGS)
    assert_rows(
        metadata_changes.join_metadata_as_of(scores_df, states_df).select(
            "event_date", "license", "relabelled"
        ),
        [(day(1), "mit", True), (day(2), "gpl", True), (day(3), "Unknown", False)],
    )
