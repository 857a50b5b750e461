"""Tests for column expressions, date parameters and settings validation."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_values
from upswell import TrendSettings
from upswell.days import parse_day, yesterday
from upswell.functions import labels, scores, strict_json, times


@pytest.fixture
def assert_maps(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def check(column_fn, input_type, *cases):
        input_df = make_df(
            spark, f"argument {input_type}", [(value,) for value, _ in cases]
        )
        assert collect_values(input_df, column_fn(F.col("argument"))) == [
            expected for _, expected in cases
        ]

    return check


def test_dates_and_hours_use_utc_regardless_of_session_timezone(assert_maps):
    assert_maps(
        lambda ts: F.struct(
            times.utc_date(ts),
            times.utc_hour_of_day(ts),
            times.format_utc_timestamp(ts),
        ),
        "timestamp",
        (
            datetime(2025, 10, 2, 0, tzinfo=UTC),
            (date(2025, 10, 2), 0, "2025-10-02 00:00:00+00"),
        ),
        (
            datetime(2025, 10, 1, 23, 59, 59, 500000, UTC),
            (date(2025, 10, 1), 23, "2025-10-01 23:59:59.5+00"),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
            (date(1969, 12, 31), 23, "1969-12-31 23:59:59+00"),
        ),
        (None, (None, None, None)),
    )


def test_shard_names_are_valid_yyyymmdd_dates(assert_maps):
    invalid = [
        "20250230",
        "2025101",
        "202510011",
        "2025-1-1",
        " 2025101",
        "2025101 ",
        "latest",
        None,
    ]
    assert_maps(
        times.shard_date,
        "string",
        ("20240229", date(2024, 2, 29)),
        *[(name, None) for name in invalid],
    )
    assert_maps(
        times.shard_name,
        "date",
        (date(2024, 2, 9), "20240209"),
        (date(999, 1, 1), "09990101"),
    )


def test_timestamp_parsing_requires_seconds_and_timezone(assert_maps):
    invalid = [
        "2025-10-06T01:02:03",
        "2025-10-06T01:02Z",
        "2025-10-06T24:00:00Z",
        "2025-10-06T01:02:03Z\n",
    ]
    assert_maps(
        times.strict_instant,
        "string",
        ("2025-10-06T01:02:03Z", datetime(2025, 10, 6, 1, 2, 3)),
        ("2025-10-06T01:02:03+05:30", datetime(2025, 10, 5, 19, 32, 3)),
        *[(text, None) for text in invalid],
    )


def test_primary_language_has_most_bytes_with_ties_broken_by_name(assert_maps):
    assert_maps(
        labels.primary_language,
        "array<struct<name:string,bytes:bigint>>",
        ([("Go", 100), ("C", 300)], "C"),
        ([("b", 5), ("Z", 5), (None, 5)], "Z"),
        ([("A", None), ("B", -(2**63))], "B"),
        ([(None, 9), ("A", 1)], None),
        ([None, ("A", None)], "A"),
        ([], None),
        (None, None),
    )


def test_owner_is_prefix_before_first_slash(assert_maps):
    assert_maps(labels.owner_of, "string", ("a/b/c", "a"), ("/b", ""), ("solo", "solo"))


def test_json_must_be_exactly_one_object(assert_maps):
    # The malformed JSON strings are synthetic test data.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}{}",
        "[{}]",
        "null",
        "7",
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    invalid += [
        '{"created_at":"2025-10-06T01:00:00Z"}],"x":[1',
        '{"size":2}],"x":[1',
        '{}],"_values":[{},{}',
    ]
    valid = ["{}", '{"_mark": [1]}', ' {"a": [1, {"b": null}]} ', '{"a": 1, "a": 2}']
    cases = [(text, text in valid) for text in invalid + valid]
    assert_maps(strict_json.is_json_object, "string", *cases)


def test_json_type_mismatch_nulls_only_affected_field(assert_maps):
    assert_maps(
        lambda text: strict_json.parse_json_object(
            text, "size:bigint, pull:struct<merged:boolean>"
        ),
        "string",
        ('{"size": 2, "pull": {"merged": true}}', (2, (True,))),
        ('{"size": "2", "pull": {"merged": true}}', (None, (True,))),
        ('{"pull": [1], "size": 2}', (2, None)),
        ('{"size": 2, "pull":', None),
        ('{"size":2}],"x":[1', None),
    )


def test_median_of_sorted_array(assert_maps):
    assert_maps(
        scores.sorted_median,
        "array<bigint>",
        ([], None),
        ([4], 4),
        ([1, 2], 1.5),
        ([1, 1, 9], 1),
    )


def test_unknown_severities_rank_last(assert_maps):
    assert_maps(
        scores.severity_rank,
        "string",
        ("high", 3),
        ("medium", 2),
        ("low", 1),
        ("HIGH", 0),
        (None, 0),
    )


@pytest.mark.parametrize(
    "day",
    [
        "2025-02-30",
        "20251001",
        "2025-10-1",
        "2025-10-01\n",
        "",
        None,
        datetime(2025, 1, 1),
    ],
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_yesterday_is_last_complete_utc_day():
    today_before = datetime.now(UTC).date()
    result = yesterday()
    today_after = datetime.now(UTC).date()
    assert today_before <= result + timedelta(days=1) <= today_after


@pytest.mark.parametrize(
    "setting", [{"lookback_days": 0}, {"top_count": 0}, {"min_events": -1}]
)
def test_trend_settings_rejects_invalid_values(setting):
    with pytest.raises(ValueError):
        TrendSettings(**setting)
