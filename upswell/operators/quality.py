"""Data quality checks for input defects that would silently distort the scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.labels import normalize_name
from upswell.functions.strict_json import is_json_object
from upswell.functions.times import DAY_SECONDS, HOUR_SECONDS, utc_hour_of_day
from upswell.operators.activity import build_date_spine, sum_columns
from upswell.operators.dimension import deduplicate_languages
from upswell.operators.events import flatten, is_in_event_date_shard
from upswell.operators.ranking import most_frequent
from upswell.operators.trends import series_window
from upswell.scratch import materialize

DROP_REASONS = ("no_time", "other_day", "no_repo", "no_actor")

# An hour is a gap if the median for that hour of day exceeds its event count by more than this factor.
GAP_FACTOR = 5


def with_drop_reason(source: DataFrame) -> DataFrame:
    """Flatten the archive and add ``drop_reason``: the first extract or staging check a row fails, or null if none."""
    conditions = (
        F.isnull("created_at"),
        ~is_in_event_date_shard(),
        F.isnull("repo_name"),
        F.isnull("actor_login"),
    )
    reason = F.coalesce(
        *[
            F.when(condition, name)
            for condition, name in zip(conditions, DROP_REASONS, strict=True)
        ]
    )
    return flatten(source).withColumn("drop_reason", reason)


def build_source_quality_report(source: DataFrame) -> DataFrame:
    """Reconcile row counts per shard: dropped rows by reason, staged rows, and defects in the staged rows."""
    reason = F.col("drop_reason")
    is_staged = reason.isNull()
    # Parsing the JSON inside the aggregation would disable code generation for the whole aggregation.
    is_bad_payload = is_staged & ~is_json_object(F.col("payload"))
    per_shard = (
        with_drop_reason(source)
        .withColumn("is_bad_payload", is_bad_payload)
        .groupBy("shard")
    )
    return per_shard.agg(
        F.count("*").alias("source_rows"),
        *[F.count_if(reason == name).alias(name) for name in DROP_REASONS],
        F.count_if(is_staged).alias("staged_rows"),
        (
            F.count_if(is_staged)
            - F.count_distinct(F.when(is_staged, F.col("event_id")))
        ).alias("repeated_rows"),
        F.count_if(is_staged & F.isnull("type")).alias("no_type"),
        F.count_if("is_bad_payload").alias("bad_payload"),
    )


def detect_archive_gaps(staged: DataFrame) -> DataFrame:
    """Return every hour in the history with its event count, the median for that hour of day, and a gap flag.

    All steps after the initial count operate on at most one row per hour.
    """
    hourly = staged.groupBy(
        "event_date", utc_hour_of_day("created_at").alias("hour")
    ).count()
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    daily = materialize(
        hourly.groupBy("event_date").agg(counts_by_hour.alias("counts"))
    )
    all_hours = (
        build_date_spine(daily)
        .join(daily, "event_date", "left")
        .withColumn("hour", F.explode(F.lit(list(range(24)))))
    )
    event_count = F.zeroifnull(F.col("counts")[F.col("hour")])
    epoch_seconds = (
        F.unix_date("event_date").cast("bigint") * DAY_SECONDS
        + F.col("hour") * HOUR_SECONDS
    )
    with_median = all_hours.select(
        F.timestamp_seconds(epoch_seconds).alias("hour_start"),
        event_count.alias("events"),
        F.median(event_count).over(Window.partitionBy("hour")).alias("usual_events"),
    )
    return with_median.withColumn(
        "is_gap", F.col("events") * GAP_FACTOR < F.col("usual_events")
    )


def audit_metadata(
    staged: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Find active repos that are missing from a snapshot (labelled unknown) or duplicated in one (overcounted).

    ``near_match`` is true if a snapshot missing the repo contains its name with different case or padding.
    """
    combined = (
        staged.selectExpr(
            "repo_name",
            "1 AS events",
            "0 AS language_rows",
            "0 AS license_rows",
            "NULL AS license",
        )
        .union(languages.selectExpr("repo_name", "0", "1", "0", "NULL"))
        .union(licenses.selectExpr("repo_name", "0", "0", "1", "license"))
    )
    per_name = (
        combined.dropna(subset="repo_name")
        .groupBy("repo_name")
        .agg(
            *sum_columns("events", "language_rows", "license_rows"),
            F.count_distinct("license").alias("distinct_licenses"),
        )
    )
    per_name = materialize(per_name.withColumn("folded", normalize_name("repo_name")))
    per_normalized_name = per_name.groupBy("folded").agg(
        F.expr("any(language_rows > 0) AS in_languages"),
        F.expr("any(license_rows > 0) AS in_licenses"),
    )
    flagged_repos = per_name.filter(
        "events > 0 AND (language_rows != 1 OR license_rows != 1)"
    )
    return flagged_repos.join(per_normalized_name, "folded").selectExpr(
        "repo_name",
        "events",
        "language_rows",
        "license_rows",
        "greatest(language_rows, 1) * greatest(license_rows, 1) AS dim_rows",
        "distinct_licenses",
        "(language_rows = 0 AND in_languages) OR (license_rows = 0 AND in_licenses) AS near_match",
    )


def detect_repo_renames(staged: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the dates on which a ``repo_id`` changes name, and any language label lost as a result.

    Baselines and metadata are keyed by name, so a renamed repo loses its baseline and may be labelled unknown. Each day
    uses the most frequent name of the form ``owner/repo``. Changes in case or padding do not count as renames.
    """
    well_formed = staged.filter(
        F.isnotnull("repo_id") & F.trim("repo_name").like("_%/_%")
    )
    name_counts = well_formed.groupBy("event_date", "repo_id", "repo_name").count()
    daily = name_counts.groupBy("event_date", "repo_id").agg(
        most_frequent("repo_name", "count").alias("new_name")
    )
    renames = daily.withColumn(
        "old_name", F.lag("new_name").over(series_window("repo_id"))
    )
    renames = renames.filter(normalize_name("old_name") != normalize_name("new_name"))
    repo_languages = deduplicate_languages(languages)
    for prefix in ("old", "new"):
        renames = renames.join(
            repo_languages.toDF(f"{prefix}_name", f"{prefix}_language"),
            f"{prefix}_name",
            "left",
        )
    lost_language = F.when(F.isnull("new_language"), F.col("old_language")).alias(
        "lost_language"
    )
    return renames.select(
        "event_date", "repo_id", "old_name", "new_name", lost_language
    )
