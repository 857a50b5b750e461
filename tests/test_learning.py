"""Test models against holdout data and NumPy reference implementations."""

import json
import zlib
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, day, make_event, make_df, make_staged_df
from tests.compare import assert_rows, collect_rows, run_sql, collect_values
from upswell.learning import bots, forecast, languages, moments, profiles
from upswell.queries import models
from upswell.queries.context import DerivedTables
from upswell.queries.marts_sql import DAILY_REPO_ACTIVITY, TRENDING_REPOS_DAILY
from upswell.scratch import materialize
from upswell.sources import tables
from upswell.sources.inputs import SCHEMAS

CUTOFF = date(2025, 9, 28)


@pytest.fixture(scope="module")
def data(spark, large_sample_dir):
    return DerivedTables(spark, large_sample_dir)


@pytest.fixture(scope="module")
def activity(data):
    return materialize(data.activity)


def make_activity_df(spark, rows):
    return make_df(spark, tables.DAILY_REPO_ACTIVITY.schema, rows)


def is_held_out(name):
    return zlib.crc32(name.encode()) % 5 == 0


def test_forecast_outperforms_naive_and_mean_baselines(activity, tmp_path):
    result = forecast.forecast_next_day(activity, CUTOFF, str(tmp_path))
    actual, predicted = np.log1p(
        collect_rows(result.predictions.dropna(), "actual_next", "predicted_next")
    ).T
    metrics = result.quality
    assert metrics["rmsle_model"] == pytest.approx(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )
    assert metrics["rmsle_model"] < 0.9 * min(
        metrics["rmsle_same_as_today"], metrics["rmsle_training_mean"]
    )
    assert json.loads(next(tmp_path.glob("quality/*.json")).read_text()) == metrics


def test_forecast_has_no_future_data_leakage(spark, odd_dir, tmp_path):
    activity_df = DerivedTables(spark, odd_dir).stored_activity(forecast.COUNT_COLUMNS)
    cutoff_filter = F.col("event_date") <= CUTOFF
    with_future_df, without_future_df = (
        forecast.forecast_next_day(df, CUTOFF, str(tmp_path / name)).predictions.drop(
            "actual_next"
        )
        for name, df in {
            "all": activity_df,
            "past": activity_df.filter(cutoff_filter),
        }.items()
    )
    assert not without_future_df.isEmpty()
    assert_rows(with_future_df.filter(cutoff_filter), without_future_df)


def test_forecast_falls_back_to_current_count_without_training_data(spark, tmp_path):
    activity_df = make_activity_df(
        spark,
        [(day(1), "a", 60, 1, 60, 0, 0, 0, 0), (day(2), "b", 70, 1, 70, 0, 0, 0, 0)],
    )
    predictions_df = forecast.forecast_next_day(
        activity_df, day(1), str(tmp_path)
    ).predictions
    assert_rows(
        predictions_df, [(day(1), "a", 60, 0, 60.0), (day(2), "b", 70, None, 70.0)]
    )


def test_forecast_is_finite_with_single_training_example(spark, tmp_path):
    activity_df = make_activity_df(
        spark,
        [(day(1), "a", 60, 1, 60, 0, 0, 0, 0), (day(2), "a", 70, 1, 70, 0, 0, 0, 0)],
    )
    predictions_df = forecast.forecast_next_day(
        activity_df, day(2), str(tmp_path)
    ).predictions
    assert collect_values(predictions_df, "predicted_next") == pytest.approx([70])


def test_bot_classifier_meets_holdout_auc_threshold(data, tmp_path):
    result = bots.classify_accounts(
        data.staged, data.table("actor_labels"), str(tmp_path)
    )
    rows = collect_rows(
        result.predictions, "actor_login", "label", "held_out", "bot_probability"
    )
    assert all(
        held_out == is_held_out(login) and 0 <= probability <= 1
        for login, _, held_out, probability in rows
    )
    bot_scores, human_scores = (
        [row[3] for row in rows if row[1] is label and row[2]]
        for label in (True, False)
    )
    area_under_roc = (
        np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1
    ) / 2
    assert area_under_roc >= 0.9
    assert result.quality["area_under_roc"] == pytest.approx(area_under_roc, abs=0.01)


def test_bot_probability_is_constant_without_both_label_classes(spark, tmp_path):
    staged_df = make_staged_df(
        spark,
        [
            make_event(at(1), actor=actor)
            for actor in ("bot", "disputed", "undecided", "")
        ],
    )
    label_rows = [
        ("bot", True),
        ("bot", None),
        ("disputed", True),
        ("disputed", False),
        ("undecided", None),
    ]
    result = bots.classify_accounts(
        staged_df, make_df(spark, SCHEMAS["actor_labels"], label_rows), str(tmp_path)
    )
    labels = dict(collect_rows(result.predictions, "actor_login", "label"))
    assert labels == {"bot": True, "disputed": None, "undecided": None, "": None}
    assert len(set(collect_values(result.predictions, "bot_probability"))) == 1


def test_language_inference_outperforms_majority_class_baseline(data, tmp_path):
    result = languages.infer_languages(data.staged, data.languages, str(tmp_path))
    held_out = collect_rows(
        result.predictions.filter("held_out"), "known_language", "predicted_language"
    )
    assert result.quality["accuracy"] == pytest.approx(
        np.mean([actual == predicted for actual, predicted in held_out])
    )
    assert result.quality["accuracy"] >= result.quality["accuracy_of_most_common"] + 0.2


def test_language_inference_does_not_leak_holdout_labels(spark, tmp_path):
    names = [f"repo/{i}" for i in range(30)]
    holdout_repo, (go_repo, *zig_repos) = (
        next(filter(is_held_out, names)),
        [name for name in names if not is_held_out(name)][:3],
    )
    actors = {
        holdout_repo: "ada",
        go_repo: "ada",
        "unlabelled": "ada",
        "stranger": "cy",
        **dict.fromkeys(zig_repos, "bo"),
    }
    known_languages = {
        holdout_repo: "Secret",
        go_repo: "Go",
        **dict.fromkeys(zig_repos, "Zig"),
    }
    result = languages.infer_languages(
        make_staged_df(
            spark, [make_event(at(1), repo, actor) for repo, actor in actors.items()]
        ),
        make_df(
            spark,
            SCHEMAS["repo_languages"],
            [(repo, [(name, 1)]) for repo, name in known_languages.items()],
        ),
        str(tmp_path),
    )
    assert_rows(
        result.predictions,
        [
            (holdout_repo, "Secret", True, "Go"),
            ("unlabelled", None, False, "Go"),
            ("stranger", None, False, "Zig"),
        ],
    )


def test_clusters_have_low_variance_and_centroids_are_saved(spark, activity, tmp_path):
    rows = np.array(
        collect_rows(
            profiles.cluster_repos(activity, str(tmp_path)),
            "cluster",
            *profiles.SHARE_COLUMNS,
        )
    )
    clusters = rows[:, 0].astype(int)
    points = rows[:, 1:]
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_centroids_df = spark.read.parquet(str(tmp_path / "centres")).select(
        *profiles.SHARE_COLUMNS
    )
    assert_rows(saved_centroids_df, map(tuple, centroids.tolist()))


@pytest.mark.parametrize("pushes", [(60, 60), (60, 60, 0)])
def test_identical_points_share_cluster_with_fewer_points_than_clusters(
    spark, tmp_path, pushes
):
    activity_df = make_activity_df(
        spark,
        [
            (day(1), f"repo{n}", 60, 1, count, 0, 0, 0, 0)
            for n, count in enumerate(pushes)
        ],
    )
    assignments = set(
        collect_rows(
            profiles.cluster_repos(activity_df, str(tmp_path)), "push_share", "cluster"
        )
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(pushes))
    )


def test_score_weights_match_least_squares_solution(spark, odd_dir):
    counts = {
        (row[0], row[1]): row[2]
        for row in run_sql(DAILY_REPO_ACTIVITY, odd_dir).fetchall()
    }
    examples = run_sql(
        f"""SELECT event_date, repo_name, avg_events_prev, std_events_prev,
                   1, z_events, ifnull(z_actors, 0), ifnull(z_stars, 0)
            FROM ({TRENDING_REPOS_DAILY}) WHERE z_events IS NOT NULL AND event_date < '{max(counts)[0]}'""",
        odd_dir,
    ).fetchall()
    next_day_z = [
        (counts.get((dt + timedelta(days=1), repo), 0) - mean) / std
        for dt, repo, mean, std, *_ in examples
    ]
    weights = np.linalg.lstsq([example[4:] for example in examples], next_day_z)[
        0
    ].tolist()
    terms = zip(
        ["intercept", "z_events", "z_actors", "z_stars"],
        weights,
        [0, 0.6, 0.3, 0.1],
        strict=True,
    )
    assert_rows(
        models.fit_score_weights(spark, odd_dir),
        [(*term, len(examples)) for term in terms],
    )


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, odd_dir):
    rows = run_sql(
        f"FROM ({DAILY_REPO_ACTIVITY}) WHERE events_total >= 50", odd_dir
    ).fetchall()
    points = np.log1p([row[2:] for row in rows])
    centred = points - points.mean(axis=0)
    distances = (
        (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1).tolist()
    )
    expected = [
        (*row[:3], distance, distance > 24.32)
        for row, distance in zip(rows, distances, strict=True)
    ]
    assert_rows(models.activity_mix_anomalies(spark, odd_dir), expected)


def test_collinear_features_yield_null_weights_and_distances(spark):
    counts = np.random.default_rng(1).integers(50, 99, (30, 6)).tolist()
    activity_df = make_activity_df(
        spark,
        [
            (day(day_num), "a", row[0], *row)
            for day_num, row in enumerate(counts, start=1)
        ],
    )
    assert (
        collect_values(moments.fit_score_weights(activity_df), "fitted_weight")
        == [None] * 4
    )
    assert set(
        collect_rows(
            moments.unusual_activity_mixes(activity_df), "distance", "is_unusual"
        )
    ) == {(None, False)}


def test_active_days_and_event_types_are_counted_exactly(spark):
    event_types = "Push Release PullRequest Member Delete Public Issues Watch Fork Create Gollum IssueComment".split()
    events = [
        make_event(
            at(1, n % 5) + timedelta(days=n), event_type=f"{event_types[n % 12]}Event"
        )
        for n in range(100)
    ]
    assert collect_rows(
        bots.account_behaviour(make_staged_df(spark, events)), "hours", "days", "types"
    ) == [(5, 100, 12)]
