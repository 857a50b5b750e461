"""Batch versions of the read queries, which process many requests or days in a single job."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.times import parse_strict_date
from upswell.operators.ranking import collect_by_rank, top_n_per_group
from upswell.operators.reads import (
    ALERTS,
    LANGUAGES,
    REPOS,
    ListEndpoint,
    format_for_serving,
)
from upswell.operators.skew import SkewAwareLookup

LIST_ENDPOINTS = (REPOS, LANGUAGES, ALERTS)
SUMMARY_ENDPOINT = "summary"

_FILTER_PARAMETERS = [
    parameter for spec in LIST_ENDPOINTS for parameter in spec.filters
]
_REQUIRED_FIELDS = {
    REPOS.endpoint: ("event_date", "repo_name", "primary_language", "license"),
    LANGUAGES.endpoint: ("event_date", "primary_language"),
    ALERTS.endpoint: ("event_date", "alert_type", "entity", "severity", "created_at"),
    SUMMARY_ENDPOINT: ("event_date", "summary_text", "created_at"),
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed ``event_date`` and ``limit`` to each logged request. Summaries have no limit."""
    endpoint = F.col("endpoint")
    limit_text = F.col("limit_text")
    parsed_limit = F.when(limit_text.rlike(r"\A[0-9]+\z"), limit_text.try_cast("int"))
    limits = [
        F.when(
            endpoint == spec.endpoint,
            F.when(limit_text.isNull(), spec.default_limit).when(
                parsed_limit.between(1, spec.max_limit), parsed_limit
            ),
        )
        for spec in LIST_ENDPOINTS
    ]
    status = (
        F.when(
            ~endpoint.isin(
                SUMMARY_ENDPOINT, *[spec.endpoint for spec in LIST_ENDPOINTS]
            ),
            "bad_endpoint",
        )
        .when(F.isnull("event_date"), "bad_date")
        .when(F.isnull("limit") & (endpoint != SUMMARY_ENDPOINT), "bad_limit")
        .otherwise("ok")
    )
    parsed = requests.withColumns(
        {
            "event_date": parse_strict_date(F.col("date_text")),
            "limit": F.coalesce(*limits),
        }
    )
    return parsed.withColumn("status", status)


def build_responses(
    requests: DataFrame,
    enriched: DataFrame,
    languages: DataFrame,
    alerts: DataFrame,
    summaries: DataFrame,
) -> DataFrame:
    """Return each logged request's status and, if it is valid, the names returned by its read query.

    Responses are precomputed once per request key at the maximum limit, then sliced to each request's limit. The
    cost therefore scales with the sum of the request and mart sizes, not their product.
    """
    responses = [
        _precompute_responses(*pair)
        for pair in zip(LIST_ENDPOINTS, (enriched, languages, alerts), strict=True)
    ]
    responses.append(
        summaries.select(
            _build_request_key(F.lit(SUMMARY_ENDPOINT), {}),
            F.col("top_repos").alias("names"),
        )
    )
    endpoint = F.col("endpoint")
    endpoint_filters = {
        parameter: F.when(endpoint == spec.endpoint, F.col(parameter))
        for spec in LIST_ENDPOINTS
        for parameter in spec.filters
    }
    keyed_requests = validate_requests(requests).select(
        "request_id", "status", "limit", _build_request_key(endpoint, endpoint_filters)
    )
    joined = SkewAwareLookup(reduce(DataFrame.unionByName, responses), "question").join(
        keyed_requests, "left"
    )
    names = F.coalesce(F.slice("names", 1, F.col("limit")), "names", F.array())
    return joined.select(
        "request_id", "status", F.when(F.col("status") == "ok", names).alias("names")
    )


def _build_request_key(endpoint: Column, filters: dict[str, Column]) -> Column:
    """Build a request's join key, excluding the limit. The struct makes comparison of unset filters null-safe."""
    parameters = [
        filters.get(name, F.lit(None)).cast("string").alias(name)
        for name in _FILTER_PARAMETERS
    ]
    return F.struct(endpoint.alias("endpoint"), "event_date", *parameters).alias(
        "question"
    )


def _precompute_responses(spec: ListEndpoint, df: DataFrame) -> DataFrame:
    """Build the max-limit response for every request key matching a row: each filter is the row's value or unset."""
    for parameter, column in spec.filters.items():
        df = df.withColumn(
            f"asked_{parameter}",
            F.explode(F.array_distinct(F.array(column, F.lit(None)))),
        )
    filters = {parameter: F.col(f"asked_{parameter}") for parameter in spec.filters}
    matches = df.select("*", _build_request_key(F.lit(spec.endpoint), filters))
    top_rows = top_n_per_group(matches, ["question"], spec.order(), spec.max_limit)
    return top_rows.groupBy("question").agg(
        collect_by_rank(F.col(spec.name_column)).alias("names")
    )


def build_daily_documents(
    enriched: DataFrame, languages: DataFrame, alerts: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Build one nested row per summary date, containing the default responses of the four read queries.

    Evaluation fails if an item is missing a required field (e.g. name, date or severity), as consumers rely on those.
    """
    summary = _to_validated_struct(SUMMARY_ENDPOINT, summaries).alias(SUMMARY_ENDPOINT)
    documents = format_for_serving(summaries).select("event_date", summary)
    for spec, df in zip(LIST_ENDPOINTS, (enriched, languages, alerts), strict=True):
        endpoint = spec.endpoint
        per_day = spec.first_rows(df, spec.default_limit).groupBy("event_date")
        items = per_day.agg(
            collect_by_rank(_to_validated_struct(endpoint, df)).alias(endpoint)
        )
        documents = documents.join(items, "event_date", "left").withColumn(
            endpoint, F.coalesce(endpoint, F.array())
        )
    return documents


def _to_validated_struct(endpoint: str, df: DataFrame) -> Column:
    """Pack each row into a struct, raising an error on evaluation if a required field is null."""
    item = F.struct(*df.columns)
    is_complete = F.expr(
        " AND ".join(f"{field} IS NOT NULL" for field in _REQUIRED_FIELDS[endpoint])
    )
    error_message = F.concat(F.lit(f"incomplete {endpoint} item: "), F.to_json(item))
    return F.when(is_complete, item).otherwise(F.raise_error(error_message))
