"""Tests for baselines, scores, labels and the language rollup, using hand-calculated results."""

from random import Random
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from tests.builders import day, make_df
from tests.compare import assert_rows, collect_rows
from upswell import TrendSettings
from upswell.operators import trends
from upswell.operators.dimension import repo_dim
from upswell.sources.inputs import SCHEMAS
from upswell.sources.tables import TRENDING_REPOS_ENRICHED

ACTIVITY_SCHEMA = "repo_name string, event_date date, events_total bigint, actors_unique bigint, stars bigint"
SETTINGS = TrendSettings(min_events=5)


@pytest.fixture(scope="module")
def activity(spark):
    rows = [
        ("a", day(1), 100, 50, 9),
        ("a", day(2), 10, 4, 1),
        ("a", day(15), 20, 8, 1),
        ("a", day(16), 40, 10, 3),
        ("b", day(14), 5, 2, 0),
        ("b", day(15), 3, 2, 0),
        ("b", day(16), 6, 3, 0),
        ("c", day(16), 4, 4, 4),
    ]
    return make_df(spark, ACTIVITY_SCHEMA, rows)


@pytest.fixture(scope="module")
def scored(activity):
    return {
        (row.repo_name, row.event_date.day): row
        for row in trends.trending_repos(activity, SETTINGS).collect()
    }


def test_only_days_meeting_min_events_are_scored(scored):
    assert set(scored) == {
        ("a", 1),
        ("a", 2),
        ("a", 15),
        ("a", 16),
        ("b", 14),
        ("b", 16),
    }


def test_baseline_includes_days_below_min_events(scored):
    assert scored["b", 16].avg_events_prev == 4


def test_baseline_covers_exact_lookback_window_and_skips_inactive_days(scored):
    assert scored["a", 15].avg_events_prev == 55
    assert scored["a", 16].avg_events_prev == 15


def test_score_is_zero_with_fewer_than_two_prior_days(scored):
    first, second = scored["a", 1], scored["a", 2]
    assert (
        first.avg_events_prev,
        first.std_events_prev,
        first.z_events,
        first.trend_score,
    ) == (None, None, None, 0)
    assert (
        second.avg_events_prev,
        second.std_events_prev,
        second.z_events,
        second.trend_score,
    ) == (100, None, None, 0)


def test_zero_variance_baseline_gives_null_ratio_and_z_score(scored):
    row = scored["a", 16]
    assert (row.std_stars_prev, row.growth_stars_ratio, row.z_stars) == (0, None, None)


def test_growth_ratio_divides_by_baseline_stddev(scored):
    assert scored["a", 16].growth_events_ratio == pytest.approx(40 / stdev([10, 20]))


def test_trend_score_is_weighted_sum_of_three_z_scores(scored):
    trend_scores = [
        scored[key].trend_score for key in [("a", 15), ("a", 16), ("b", 16)]
    ]
    assert trend_scores == pytest.approx([-0.575933, 2.545584, 0.848528], abs=1e-6)


@pytest.mark.parametrize("lookback", [1, 3, 14])
def test_trailing_baseline_matches_brute_force(spark, lookback):
    rng = Random(lookback)
    rows = [
        (repo, day(n), rng.randrange(1, 9), 1, 0)
        for repo in "abc"
        for n in rng.sample(range(1, 32), 15)
    ]
    expected = []
    for repo, event_date, *_ in rows:
        prior_counts = [
            events
            for other_repo, other_date, events, *_ in rows
            if other_repo == repo and 0 < (event_date - other_date).days <= lookback
        ]
        expected.append(
            (
                repo,
                event_date,
                len(prior_counts),
                mean(prior_counts) if prior_counts else None,
                stdev(prior_counts) if prior_counts[1:] else None,
            )
        )
    baseline_df = trends.compute_trailing_baseline(
        make_df(spark, ACTIVITY_SCHEMA, rows), TrendSettings(lookback_days=lookback)
    )
    stat_columns = ["prior_days", "avg_events_prev", "std_events_prev"]
    assert_rows(baseline_df.select("repo_name", "event_date", *stat_columns), expected)


def test_enrich_defaults_missing_labels_to_unknown_and_fans_out_on_duplicate_keys(
    spark, activity
):
    languages_df = make_df(
        spark, SCHEMAS["repo_languages"], [("a", [("Go", 100), ("C", 300)]), ("b", [])]
    )
    licenses_df = make_df(spark, SCHEMAS["repo_licenses"], [("a", "mit"), ("a", "")])
    latest_trends_df = trends.trending_repos(activity, SETTINGS).filter(
        F.col("event_date") == day(16)
    )
    enriched_df = trends.enrich(
        latest_trends_df, repo_dim(activity, languages_df, licenses_df)
    )
    assert_rows(
        enriched_df.select("repo_name", "primary_language", "license"),
        [("a", "C", "mit"), ("a", "C", ""), ("b", "Unknown", "Unknown")],
    )
    assert_rows(
        trends.enrich_from_snapshots(latest_trends_df, languages_df, licenses_df),
        enriched_df,
    )
    assert [name for name in enriched_df.columns if name.startswith("growth")] == [
        "growth_events_ratio"
    ]


def test_rollup_counts_every_row_and_lists_top_five_repos(spark):
    # The scores of b and a differ only by floating-point error, so they tie.
    scores = [
        ("z", 9.0),
        ("z", 9.0),
        ("b", 0.1 + 0.2),
        ("a", 0.3),
        ("c", 0.0),
        ("d", -0.6),
    ]
    rows = [
        (day(1), repo, "C", "mit", 10, 2, 1, None, None, score)
        for repo, score in scores
    ]
    [row] = collect_rows(
        trends.aggregate_trending_languages(
            make_df(spark, TRENDING_REPOS_ENRICHED.schema, rows)
        )
    )
    assert row[2:8] == pytest.approx((6, 60, 12, 6, 3.0, 18.0))
    assert [repo for repo, *_ in row[8]] == ["z", "z", "a", "b", "c"]
