"""Compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import collect_rows, run_sql
from upswell.operators import sketches
from upswell.queries import estimates
from upswell.queries.marts_sql import DAILY_REPO_ACTIVITY, ONE_LABEL_PER_REPO, STAGED


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_composite_key(rows):
    return {row[:2]: row[2:] for row in rows}


def assert_close_counts(estimated, exact):
    """Assert that each key's first metric matches exactly and the rest are within 5% or 1, whichever is larger."""
    assert estimated.keys() == exact.keys()
    for key, (total, *counts) in exact.items():
        assert estimated[key][0] == total
        assert estimated[key][1:] == pytest.approx(counts, rel=0.05, abs=1)


def test_daily_actor_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"SELECT event_date, repo_name, events_total, actors_unique FROM ({DAILY_REPO_ACTIVITY})"
    estimated = index_by_composite_key(
        collect_rows(estimates.approx_daily_actors(spark, data_dir))
    )
    assert_close_counts(
        estimated, index_by_composite_key(run_sql(exact_sql, data_dir).fetchall())
    )
    assert all(1 <= actors <= events for events, actors in estimated.values())


def test_language_reach_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
    SELECT event_date, primary_language, events, len(logins), list_unique(flatten(list(logins) OVER recent))
    FROM (SELECT event_date, primary_language, count(*) AS events, list(DISTINCT actor_login) AS logins
          FROM ({STAGED}) JOIN ({ONE_LABEL_PER_REPO}) USING (repo_name) GROUP BY ALL)
    WINDOW recent AS (PARTITION BY primary_language ORDER BY event_date RANGE INTERVAL 13 DAYS PRECEDING)
    """
    estimated = index_by_composite_key(
        collect_rows(estimates.approx_language_reach(spark, data_dir))
    )
    assert_close_counts(
        estimated, index_by_composite_key(run_sql(exact_sql, data_dir).fetchall())
    )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    exact_sql = f"SELECT event_date, list(events_total ORDER BY events_total) FROM ({DAILY_REPO_ACTIVITY}) GROUP BY ALL"
    counts_by_date = dict(run_sql(exact_sql, data_dir).fetchall())
    estimated = index_by_composite_key(
        collect_rows(estimates.approx_activity_quantiles(spark, data_dir))
    )
    assert len(estimated) == len(counts_by_date) * len(sketches.QUANTILES)
    for (event_date, quantile_name), (
        repo_count,
        scored_count,
        value,
    ) in estimated.items():
        counts, quantile = counts_by_date[event_date], sketches.QUANTILES[quantile_name]
        assert (repo_count, scored_count) == (
            len(counts),
            sum(count >= 50 for count in counts),
        )
        assert value in counts
        assert bisect_left(counts, value) <= (quantile + 0.0005) * repo_count + 1
        assert bisect_right(counts, value) >= (quantile - 0.0005) * repo_count - 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    login = (
        F.when(bucket < 333, "")
        .when(bucket < 343, "one percent")
        .when(bucket < 347, "under half a percent")
    )
    staged_df = spark.range(400_000).select(
        F.lit(day(1)).alias("event_date"),
        login.otherwise(F.col("id").cast("string")).alias("actor_login"),
    )
    heavy_hitters = collect_rows(
        sketches.find_heavy_hitters(staged_df), "actor_login", "events_estimate"
    )
    assert dict(heavy_hitters) == pytest.approx(
        {"": 133_200, "one percent": 4000}, abs=1000
    )
