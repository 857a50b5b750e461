"""The four read queries that serve the marts to a dashboard or an API.

Parameters are bound as literals in the plan, never interpolated into SQL. Each query filters on one day, so it reads a
single partition of a stored mart. Dates and timestamps are returned as strings, ready to serve.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.days import Day, create_dates_df, parse_day
from upswell.functions.scores import round_score, severity_rank
from upswell.functions.times import format_utc_timestamp
from upswell.operators.ranking import order_by_score_desc, top_n_per_group

# Placeholder returned by the summary query for a day that has not been computed.
NO_SUMMARY = "No summary available for this date."


@dataclass(frozen=True)
class ListEndpoint:
    """A read query that lists one mart's rows for a given day.

    Attributes:
        endpoint: Endpoint name exposed to callers.
        default_limit: Number of rows returned when no limit is given.
        max_limit: Maximum number of rows a caller may request.
        filters: Maps each optional parameter to the column it filters by equality.
        name_column: The column that identifies each row's entity.
        order: Builds the sort order.
    """

    endpoint: str
    default_limit: int
    max_limit: int
    filters: Mapping[str, str]
    name_column: str
    order: Callable[[], list[Column]]

    def first_rows(self, df: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` rows for each day in ``df``, formatted for serving."""
        if (
            isinstance(limit, bool)
            or not isinstance(limit, int)
            or not 1 <= limit <= self.max_limit
        ):
            raise ValueError(
                f"limit must be a whole number from 1 to {self.max_limit}, got {limit!r}"
            )
        return format_for_serving(
            top_n_per_group(df, ["event_date"], self.order(), limit).select(
                "place", *df.columns
            )
        )

    def answer(
        self, df: DataFrame, day: Day, limit: int, **filter_values: str | None
    ) -> DataFrame:
        """Return the rows for one request, ordered by ``place``. Filters set to None are ignored."""
        df = df.filter(F.col("event_date") == parse_day(day))
        for filter_name, value in filter_values.items():
            if value is not None:
                df = df.filter(F.col(self.filters[filter_name]) == value)
        return self.first_rows(df, limit).orderBy("place").limit(limit)


def _alert_order() -> list[Column]:
    priority_order = [
        severity_rank(F.col("severity")).desc(),
        round_score(F.zeroifnull("trend_score")).desc(),
    ]
    return [
        *priority_order,
        F.col("alert_type"),
        F.col("entity"),
        F.col("primary_language"),
    ]


REPOS = ListEndpoint(
    endpoint="repos",
    default_limit=50,
    max_limit=200,
    filters={"language": "primary_language"},
    name_column="repo_name",
    order=lambda: order_by_score_desc(
        "trend_score", "repo_name", "primary_language", "license"
    ),
)
LANGUAGES = ListEndpoint(
    endpoint="languages",
    default_limit=20,
    max_limit=200,
    filters={},
    name_column="primary_language",
    order=lambda: order_by_score_desc("total_trend_score", "primary_language"),
)
ALERTS = ListEndpoint(
    endpoint="alerts",
    default_limit=100,
    max_limit=500,
    filters={"alert_type": "alert_type", "severity": "severity"},
    name_column="entity",
    order=_alert_order,
)


def format_for_serving(df: DataFrame) -> DataFrame:
    """Format ``event_date`` and, if present, ``created_at`` as strings."""
    df = df.withColumn("event_date", F.col("event_date").cast("string"))
    return (
        df.withColumn("created_at", format_utc_timestamp("created_at"))
        if "created_at" in df.columns
        else df
    )


def read_trending_repos(
    enriched: DataFrame,
    day: Day,
    language: str | None = None,
    limit: int = REPOS.default_limit,
) -> DataFrame:
    """Return a day's trending repos by descending score, optionally filtered by language."""
    return REPOS.answer(enriched, day, limit, language=language)


def read_trending_languages(
    languages: DataFrame, day: Day, limit: int = LANGUAGES.default_limit
) -> DataFrame:
    """Return a day's languages by descending total score, each with its top repos."""
    return LANGUAGES.answer(languages, day, limit)


def read_alerts(
    alerts: DataFrame,
    day: Day,
    alert_type: str | None = None,
    severity: str | None = None,
    limit: int = ALERTS.default_limit,
) -> DataFrame:
    """Return a day's alerts, most severe first, optionally filtered by type and severity."""
    return ALERTS.answer(alerts, day, limit, alert_type=alert_type, severity=severity)


def get_summaries_or_placeholders(summaries: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the formatted summary for each ``event_date`` in ``dates``, or a placeholder if none is stored."""
    formatted = format_for_serving(dates.join(summaries, "event_date", "left"))
    filled_arrays = {
        col_name: F.coalesce(col_name, F.array())
        for col_name in ("top_repos", "top_languages")
    }
    return formatted.withColumns(filled_arrays).fillna(
        {"summary_text": NO_SUMMARY, "created_at": ""}
    )


def read_summary(summaries: DataFrame, day: Day) -> DataFrame:
    """Return exactly one row: the day's stored summary, or a placeholder."""
    day = parse_day(day)
    stored = summaries.filter(F.col("event_date") == day)
    return get_summaries_or_placeholders(
        stored, create_dates_df(summaries.sparkSession, [day])
    )
