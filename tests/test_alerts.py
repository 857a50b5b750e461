"""Tests for alerts, daily summaries and the read queries that serve them."""

import pytest

from tests.builders import at, day, make_df
from tests.compare import assert_rows, collect_rows, collect_values
from upswell import TrendSettings
from upswell.days import create_dates_df
from upswell.operators import alerts, reads
from upswell.operators.trends import aggregate_trending_languages
from upswell.sources.tables import ALERTS_DAILY, DAILY_SUMMARY, TRENDING_REPOS_ENRICHED


def make_scored_row(repo, score=0.0, z=3.0, growth=None, language="C", on=1):
    return (day(on), repo, language, "mit", 50, 5, 1, growth, z, score)


def make_enriched_df(spark, rows):
    return make_df(spark, TRENDING_REPOS_ENRICHED.schema, rows)


def test_repo_severity_is_max_of_z_score_and_growth_severities(spark):
    expected = {
        (2.9, 2.9): None,
        (None, None): None,
        (3.0, None): "low",
        (None, 3.0): "low",
        (3 - 1e-13, 0.0): "low",
        (3.9, 4.9): "low",
        (4.0, 0.0): "medium",
        (-1.0, 5.0): "medium",
        (5.9, 9.9): "medium",
        (6.0, None): "high",
        (0.0, 10.0): "high",
    }
    alerts_df = alerts.build_repo_alerts(
        make_enriched_df(
            spark, [make_scored_row("a", z=z, growth=growth) for z, growth in expected]
        )
    )
    assert_rows(
        alerts_df.select("z_events", "growth_events_ratio", "severity"),
        [(*metrics, severity) for metrics, severity in expected.items() if severity],
    )


def test_alert_limit_applies_per_day_and_breaks_ties_by_name(spark):
    rows = [
        make_scored_row(f"repo{i:02}", on=day_number)
        for i in reversed(range(60))
        for day_number in (1, 2)
    ]
    alerts_df = alerts.build_repo_alerts(make_enriched_df(spark, rows))
    assert_rows(
        alerts_df.select("event_date", "entity"),
        [(day(day_number), f"repo{i:02}") for i in range(50) for day_number in (1, 2)],
    )


def test_language_alerts_rank_by_total_and_set_severity_by_average_without_threshold(
    spark,
):
    scores = {
        "Many": [3.0] * 4,
        "Two": [4.0] * 2,
        "One": [6.0],
        "Down": [-1.0],
        "Last": [-2.0],
    }
    rows = [
        make_scored_row("a", score, language=language)
        for language, values in scores.items()
        for score in values
    ]
    alerts_df = alerts.build_language_alerts(
        aggregate_trending_languages(make_enriched_df(spark, rows)),
        TrendSettings(max_language_alerts=4),
    )
    assert_rows(
        alerts_df.select("entity", "severity", "trend_score", "events_today"),
        [
            ("Many", "low", 3.0, 200),
            ("Two", "medium", 4.0, 100),
            ("One", "high", 6.0, 50),
            ("Down", "low", -1.0, 50),
        ],
    )


def test_summaries_cover_every_date_and_count_distinct_repos(spark):
    enriched_df = make_enriched_df(
        spark,
        [
            make_scored_row("a", 2.0),
            make_scored_row("a", 2.0),
            make_scored_row("b", 5.0, z=None, language="Unknown"),
        ],
    )
    languages_df = aggregate_trending_languages(enriched_df)
    alerts_df = alerts.build_all_alerts(enriched_df, languages_df)
    template = "Daily trend summary for 2025-01-0{}: Trending repos analyzed: {}. Repo alerts: {}. Language alerts: {}."
    assert_rows(
        alerts.build_daily_summaries(
            create_dates_df(spark, [day(1), day(2)]),
            enriched_df,
            languages_df,
            alerts_df,
        ),
        [
            (day(1), template.format(1, 2, 2, 2), ["b", "a", "a"], ["Unknown", "C"]),
            (day(2), template.format(2, 0, 0, 0), [], []),
        ],
    )


def test_read_trending_repos_sorts_by_score_and_treats_filters_as_literals(spark):
    rows = [
        make_scored_row("a", 1.0),
        make_scored_row("b", 3.0, language="Go"),
        make_scored_row("c", 2.0),
        make_scored_row("other day", 9.0, on=2),
    ]

    def read_repo_names(**kwargs):
        return collect_values(
            reads.read_trending_repos(
                make_enriched_df(spark, rows), "2025-01-01", **kwargs
            ),
            "repo_name",
        )

    assert read_repo_names() == ["b", "c", "a"]
    assert read_repo_names(limit=2) == ["b", "c"]
    assert read_repo_names(language="C") == ["c", "a"]
    assert (
        read_repo_names(language="c")
        == read_repo_names(language="")
        == read_repo_names(language="' OR true --")
        == []
    )


def test_read_alerts_sorts_by_severity_then_score(spark):
    alert_values = [
        ("e", "odd", 9.0),
        ("d", "low", -1.0),
        ("c", "low", None),
        ("b", "low", 1.0),
        ("a", "high", -5.0),
    ]
    common_fields = {"event_date": day(1), "alert_type": "repo", "created_at": at(2, 2)}
    rows = [
        {**common_fields, "entity": entity, "severity": severity, "trend_score": score}
        for entity, severity, score in alert_values
    ]
    alerts_df = make_df(spark, ALERTS_DAILY.schema, rows)
    assert collect_values(reads.read_alerts(alerts_df, day(1)), "entity") == [
        "a",
        "b",
        "c",
        "d",
        "e",
    ]
    high_severity_df = reads.read_alerts(
        alerts_df, day(1), alert_type="repo", severity="high"
    )
    assert collect_rows(high_severity_df, "place", "event_date", "created_at") == [
        (1, "2025-01-01", "2025-01-02 02:00:00+00")
    ]


def test_read_summary_returns_placeholder_for_missing_date(spark):
    summaries_df = make_df(
        spark, DAILY_SUMMARY.schema, [(day(1), "text", ["a"], ["C"], at(2, 2))]
    )
    assert_rows(
        reads.read_summary(summaries_df, day(1)),
        [("2025-01-01", "text", ["a"], ["C"], "2025-01-02 02:00:00+00")],
    )
    placeholder = ("2025-01-02", "No summary available for this date.", [], [], "")
    assert_rows(reads.read_summary(summaries_df, day(2)), [placeholder])


@pytest.mark.parametrize(
    ("read", "greatest"),
    [
        (reads.read_trending_repos, 200),
        (reads.read_trending_languages, 200),
        (reads.read_alerts, 500),
    ],
)
def test_rejects_invalid_parameters(spark, read, greatest):
    empty_df = make_enriched_df(spark, [])
    for limit in (0, greatest + 1, 1.5, "5", True):
        with pytest.raises(ValueError, match="limit"):
            read(empty_df, day(1), limit=limit)
    with pytest.raises(ValueError, match="date"):
        read(empty_df, "yesterday")
