"""Extract, flatten and stage events from the nested event archive."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.days import days_between
from upswell.functions.times import shard_date, shard_name, utc_date
from upswell.operators.ranking import top_n_per_group

_MAX_LISTED_DAYS = 1000


def filter_shards(source: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter the archive to the shards for ``days``. The predicate is pushed down to the scan."""
    return source.filter(F.col("shard").isin([_format_shard_name(day) for day in days]))


def _format_shard_name(day: date) -> str:
    return day.isoformat().replace("-", "")


def list_archive_days(source: DataFrame) -> list[date]:
    """Return the sorted shard dates, ignoring shards whose names are not dates."""
    shards = source.select("shard").distinct()
    # With collect_set, Spark would optimize away the distinct() above and parse the shard name of every row.
    return sorted(shards.agg(F.collect_list(shard_date(F.col("shard")))).first()[0])


def flatten(source: DataFrame) -> DataFrame:
    """Add the nested fields and UTC event date as top-level columns. A structured payload is serialized to JSON."""
    if dict(source.dtypes)["payload"] != "string":
        source = source.withColumn("payload", F.to_json("payload"))
    return source.withColumns(
        {
            "event_date": utc_date("created_at"),
            "repo_id": F.col("repo.id"),
            "repo_name": F.col("repo.name"),
            "actor_login": F.col("actor.login"),
        }
    )


def is_in_event_date_shard(usual_days: Sequence[date] = ()) -> Column:
    """Return whether a flattened row's shard matches its event date. Only matching rows are extracted.

    Shard names for ``usual_days`` are precomputed to avoid per-row formatting. This does not affect the result.
    """
    expected_shard = shard_name("event_date")
    if usual_days:
        days = days_between(min(usual_days), max(usual_days))[-_MAX_LISTED_DAYS:]
        shard_names = F.split(F.lit(" ".join(map(_format_shard_name, days))), " ")
        expected_shard = F.coalesce(
            F.get(
                shard_names,
                F.datediff("event_date", F.lit(days[0].isoformat()).cast("date")),
            ),
            expected_shard,
        )
    return F.col("shard") == expected_shard


def has_repo_and_actor() -> Column:
    """Return whether both the repo name and actor login are non-null. Empty strings are allowed."""
    return F.col("repo_name").isNotNull() & F.col("actor_login").isNotNull()


def extract_events(
    source: DataFrame, *extra_cols: str, usual_days: Sequence[date] = ()
) -> DataFrame:
    """Extract raw events from every shard in ``source``, keeping duplicates and any ``extra_cols`` from ``flatten``."""
    extracted = flatten(source).filter(is_in_event_date_shard(usual_days))
    return extracted.select(
        "event_date",
        "created_at",
        "type",
        "repo_name",
        "actor_login",
        "payload",
        *extra_cols
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Keep raw events that have both a repo and an actor, and rename ``type`` to ``event_type``."""
    return raw.filter(has_repo_and_actor()).withColumnRenamed("type", "event_type")


def extract_and_stage(source: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract raw events from the archive and stage them."""
    return stage_events(extract_events(source, *extra_cols))


def event_type_histogram(source: DataFrame, day: date, limit: int = 50) -> DataFrame:
    """Return the most frequent event types in a day's shard, counting all rows regardless of validity."""
    counts = (
        filter_shards(source, [day])
        .groupBy("shard", "type")
        .agg(F.count("*").alias("events"))
    )
    top_types = top_n_per_group(
        counts, ["shard"], [F.desc("events"), F.asc_nulls_last("type")], limit
    )
    return top_types.select("place", "type", "events")


def sample_rows(source: DataFrame, day: date, limit: int = 50) -> DataFrame:
    """Return arbitrary flattened rows from a day's shard as a preview. The scan stops once ``limit`` is reached."""
    return (
        flatten(filter_shards(source, [day]))
        .select("created_at", "type", "repo_name", "actor_login")
        .limit(limit)
    )
