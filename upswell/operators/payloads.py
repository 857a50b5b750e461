"""Parse and aggregate the JSON payloads of staged events. Only a single, complete JSON object is a valid payload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import matches_measure
from upswell.functions.strict_json import (
    is_json_object,
    parse_json_object,
    variant_text,
)
from upswell.functions.times import HOUR_SECONDS
from upswell.operators.activity import REPO_DAY_KEY
from upswell.operators.ranking import first_by
from upswell.operators.skew import SkewAwareLookup, exact_median
from upswell.scratch import materialize

# A push that reports more commits than this is treated as corrupt.
MAX_COMMITS_PER_PUSH = 1_000_000_000

_PAYLOAD_SCHEMA = (
    "action:string, size:double, number:bigint, pull_request:struct<merged:boolean>"
)


def profile_payload_fields(staged: DataFrame) -> DataFrame:
    """Return the frequency and the first and last date seen of each top-level payload field, per event type."""
    payload = F.col("payload")
    # Add a null field to every valid payload; its count is the denominator for the shares.
    fields = F.when(
        is_json_object(payload),
        F.array_union(F.json_object_keys(payload), F.array(F.lit(None))),
    )
    occurrences = staged.dropna(subset="event_type").withColumn(
        "field", F.explode(fields)
    )
    field_counts = occurrences.groupBy("event_type", "field").agg(
        F.count("*").alias("events"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )
    field_counts = materialize(field_counts)
    totals = field_counts.filter("field IS NULL").selectExpr(
        "event_type", "events AS readable"
    )
    shares = field_counts.dropna(subset="field").join(totals, "event_type")
    return shares.selectExpr(
        "event_type",
        "field",
        "events",
        "events / readable AS share",
        "first_day",
        "last_day",
    )


def aggregate_payload_activity(staged: DataFrame) -> DataFrame:
    """Count commits, opened and merged pull requests, opened and closed issues, and invalid payloads per repo-day.

    JSON has a single number type, so a push's size is validated as an integer by value: ``3.0`` and ``1e2`` are
    accepted, ``2.5`` is not.
    """
    parsed = staged.select(
        *REPO_DAY_KEY,
        "event_type",
        parse_json_object(F.col("payload"), _PAYLOAD_SCHEMA).alias("said"),
    )
    size = F.col("said.size")
    opened = F.col("said.action") == "opened"
    closed = F.col("said.action") == "closed"
    is_valid_size = size.between(0, MAX_COMMITS_PER_PUSH) & (size == F.rint(size))
    return parsed.groupBy(*REPO_DAY_KEY).agg(
        F.sum(
            F.when(matches_measure("pushes") & is_valid_size, size)
            .otherwise(0)
            .cast("bigint")
        ).alias("commits"),
        F.count_if(matches_measure("pull_requests") & opened).alias("prs_opened"),
        F.count_if(
            matches_measure("pull_requests")
            & closed
            & F.col("said.pull_request.merged")
        ).alias("prs_merged"),
        F.count_if(matches_measure("issues") & opened).alias("issues_opened"),
        F.count_if(matches_measure("issues") & closed).alias("issues_closed"),
        F.count_if(F.isnull("said")).alias("unreadable"),
    )


def pull_requests(staged: DataFrame) -> DataFrame:
    """Return one row per pull request with an opened event: ``hours`` to its first close and whether that merged it."""
    pr_key = ["repo_name", "number"]
    parsed = staged.filter(matches_measure("pull_requests")).select(
        "repo_name",
        F.unix_micros("created_at").alias("at"),
        parse_json_object(F.col("payload"), _PAYLOAD_SCHEMA).alias("said"),
    )
    is_merged = F.expr("said.pull_request.merged IS TRUE").alias("merged")
    pr_events = parsed.select(
        "repo_name", "said.number", "said.action", "at", is_merged
    )
    pr_events = materialize(
        pr_events.filter("number IS NOT NULL AND action IN ('opened', 'closed')")
    )
    open_times = SkewAwareLookup(
        pr_events.filter("action = 'opened'")
        .groupBy(*pr_key)
        .agg(F.min("at").alias("opened_at")),
        *pr_key,
    )
    is_close_event = F.expr("action = 'closed' AND at >= opened_at")
    outcomes = (
        open_times.join(pr_events)
        .groupBy(*pr_key, "opened_at")
        .agg(
            F.min(F.when(is_close_event, F.col("at"))).alias("closed_at"),
            F.min(F.when(is_close_event & F.col("merged"), F.col("at"))).alias(
                "merged_at"
            ),
        )
    )
    hours = (F.col("closed_at") - F.col("opened_at")) / (HOUR_SECONDS * 1e6)
    return outcomes.select(
        *pr_key,
        hours.alias("hours"),
        F.expr("(merged_at = closed_at) IS TRUE").alias("merged"),
    )


def compute_pull_request_cycle_times(staged: DataFrame) -> DataFrame:
    """Return opened, closed and merged pull request counts and the median hours to close for each repo."""
    prs = materialize(pull_requests(staged))
    counts = prs.groupBy("repo_name").agg(
        F.count("*").alias("opened"),
        F.count("hours").alias("closed"),
        F.count_if("merged").alias("merged"),
    )
    return counts.join(
        exact_median(prs, ["repo_name"], "hours", "median_hours"), "repo_name", "left"
    )


def extract_fork_parents(staged: DataFrame) -> DataFrame:
    """Return each fork with the ``parent`` from its earliest fork event, ignoring self-references."""
    payload = parse_json_object(
        F.col("payload"), "forkee:struct<full_name:variant>"
    ).alias("said")
    parsed = staged.filter(matches_measure("forks")).select(
        F.col("repo_name").alias("parent"), "created_at", payload
    )
    edges = parsed.withColumn(
        "repo_name", variant_text(F.col("said.forkee.full_name"))
    ).filter("repo_name != parent")
    return edges.groupBy("repo_name").agg(
        first_by("parent", "created_at", "parent").alias("parent")
    )
