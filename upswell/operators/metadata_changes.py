"""Repo metadata history, built from the snapshots and the subsequent change data capture (CDC) feed.

Both are first normalized to *state* records: a repo's language, license and presence as of a timestamp. Snapshot
states have a null timestamp, so they sort before all changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.labels import primary_language
from upswell.functions.times import utc_date
from upswell.operators.dimension import deduplicate_repo_metadata
from upswell.operators.skew import SkewAwareWindow
from upswell.scratch import materialize
from upswell.settings import UNKNOWN

_STATE_COLUMNS = [
    "primary_language",
    "license",
    "is_present",
    "changed_at",
    "change_id",
]


def snapshots_to_states(languages: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return the initial state of every repo in the snapshots."""
    return deduplicate_repo_metadata(languages, licenses).selectExpr(
        "*",
        "true AS is_present",
        "CAST(NULL AS TIMESTAMP) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert changes to state records. Deletes are kept as tombstones so that older changes cannot undo them."""
    is_present = F.col("op") != "delete"
    return changes.select(
        "repo_name",
        F.when(is_present, primary_language("language")).alias("primary_language"),
        F.when(is_present, F.col("license")).alias("license"),
        is_present.alias("is_present"),
        "changed_at",
        "change_id",
    )


def build_all_states(
    languages: DataFrame, licenses: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the union of the snapshot and change feed states."""
    return snapshots_to_states(languages, licenses).unionByName(
        changes_to_states(changes)
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each repo's latest state. Idempotent and order-independent, so batches can be merged incrementally."""
    latest = F.max_by(F.struct(*_STATE_COLUMNS), F.struct("changed_at", "change_id"))
    return (
        states.groupBy("repo_name")
        .agg(latest.alias("state"))
        .select("repo_name", "state.*")
    )


def build_metadata_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per contiguous period a repo existed with the same language and license.

    ``valid_from`` is inclusive and null for an unbounded start; ``valid_to`` is exclusive and null if still current.
    """
    latest_state = F.max_by(
        F.struct("is_present", "primary_language", "license"), F.struct("change_id")
    ).alias("state")
    repo_window = SkewAwareWindow(["repo_name"], ["changed_at"])
    per_timestamp = repo_window.split(
        states.groupBy("repo_name", "changed_at").agg(latest_state)
    )
    with_previous = repo_window.with_lag(per_timestamp, "state", 1, "previous")
    transitions = materialize(
        with_previous.filter("NOT state <=> previous").drop("previous")
    )
    periods = repo_window.with_lag(transitions, "changed_at", -1, "valid_to").filter(
        "state.is_present"
    )
    return repo_window.with_totals(periods, F.lit(1)).selectExpr(
        "repo_name",
        "CAST(running_total AS INT) AS version",
        "state.primary_language",
        "state.license",
        "changed_at AS valid_from",
        "valid_to",
    )


def join_metadata_as_of(trends: DataFrame, states: DataFrame) -> DataFrame:
    """Enrich each scored repo-day with its metadata as of the end of that day, alongside the current metadata.

    Only each day's last state is needed. These states are unioned with the scores and forward-filled per repo, so a
    window partition has at most two rows per day regardless of how often the repo changes.
    """
    latest_state = F.max_by(
        F.struct("primary_language", "license"), F.struct("changed_at", "change_id")
    )
    daily = states.groupBy("repo_name", utc_date("changed_at").alias("event_date")).agg(
        latest_state.alias("labels")
    )
    scores = trends.select("event_date", "repo_name", "trend_score")
    is_score = F.isnull("labels")
    repo_window = Window.partitionBy("repo_name").orderBy("event_date", is_score)
    as_of_labels, current_labels = (
        F.last("labels", ignorenulls=True).over(
            repo_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    labels = {
        "primary_language": as_of_labels["primary_language"],
        "license": as_of_labels["license"],
        "current_language": current_labels["primary_language"],
        "current_license": current_labels["license"],
    }
    enriched = (
        scores.unionByName(daily, allowMissingColumns=True)
        .withColumns(labels)
        .filter(is_score)
        .drop("labels")
    )
    has_changed = F.expr(
        "primary_language != current_language OR license != current_license"
    )
    return enriched.fillna(UNKNOWN, list(labels)).withColumn("relabelled", has_changed)
