"""Keeping stored events right and tidy: repair, compaction, late arrivals and quarantine."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell.days import create_dates_df, collect_distinct_dates
from upswell.functions.times import utc_date
from upswell.operators.activity import REPO_DAY_KEY, aggregate_daily_repo_activity
from upswell.operators.deliveries import MAX_DAYS_LATE, late_events
from upswell.operators.events import (
    list_archive_days,
    extract_events,
    filter_shards,
    extract_and_stage,
)
from upswell.operators.quality import build_source_quality_report, with_drop_reason
from upswell.operators.skew import SkewAwareLookup
from upswell.plans.extract import extract_days
from upswell.plans.raw_tier import (
    read_extracted_ids,
    recover_pending_swap,
    rewrite_days,
    exclude_erased_accounts,
)
from upswell.scratch import materialize, materialize_with_metrics
from upswell.sources.batches import compact_batches
from upswell.sources.ranges import repartition_by_range
from upswell.sources.tables import (
    DAILY_REPO_ACTIVITY,
    DROPPED_EVENTS,
    LATE_EVENTS,
    RAW_EVENTS,
    RAW_FILE_EVENTS,
    STAGE_EVENTS,
)
from upswell.sources.warehouse import Warehouse
from upswell.tasks import small_tasks


def repair_raw_days(
    warehouse: Warehouse, source: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Extract again the days whose stored row count differs from the archive's, and report on every day checked.

    By default these are the days that have a shard. A day that the archive no longer holds is never emptied.
    """
    recover_pending_swap(warehouse)
    days = list_archive_days(source) if days is None else days

    def with_count(report: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy("event_date").agg(F.count("*").alias(name))
        return report.join(counts, "event_date", "left").fillna(0, name)

    wanted = exclude_erased_accounts(
        warehouse, extract_events(filter_shards(source, days))
    )
    findings = with_count(create_dates_df(warehouse.spark, days), wanted, "source_rows")
    findings = with_count(findings, warehouse.read(RAW_EVENTS, days), "rows_before")
    stored = F.col("rows_before")
    action = (
        F.when(stored == F.col("source_rows"), "keep")
        .when(stored == 0, "load")
        .otherwise("reload")
    )
    findings = materialize(findings.withColumn("action", action))
    wrong = collect_distinct_dates(findings.filter("action != 'keep'"))
    if wrong:
        extract_days(warehouse, source, wrong)
    return with_count(findings, warehouse.read(RAW_EVENTS, days), "rows_after")


def compact_raw_table(
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    file_bytes: int = 128 << 20,
    files_per_step: int = 8192,
    file_rows: int = 1_000_000,
) -> list[date]:
    """Rewrite raw days, all by default, into files of about ``file_bytes`` clustered by repo. Returns those rewritten.

    One task sorts a file's rows uncompressed, so rows that compress well go into smaller files of about ``file_rows``.

    Days that are compact already are skipped. The others go in groups of about ``files_per_step`` files, which bounds
    the extra storage and what a stop can cost. Events loaded from hourly files are folded into one partition per day.
    """
    recover_pending_swap(warehouse)
    if warehouse.was_written(RAW_FILE_EVENTS):
        compact_batches(
            warehouse,
            RAW_FILE_EVENTS,
            days,
            lambda rows: repartition_by_range(rows, "repo_name"),
        )
    pending = _find_fragmented_days(warehouse, days, file_bytes, file_rows)
    group = []
    size = 0
    for day, day_files in pending.items():
        group, size = [*group, day], size + day_files
        if size >= files_per_step or day == max(pending):
            with small_tasks(warehouse.spark):
                rewrite_days(warehouse, group, math.ceil(size))
            group, size = [], 0
    return list(pending)


def _find_fragmented_days(
    warehouse: Warehouse, days: Sequence[date] | None, file_bytes: int, file_rows: int
) -> dict[date, float]:
    """The days whose files overlap or are far too many, in order, with how many each fills. Only names are read."""
    per_file = warehouse.read(RAW_EVENTS, days).groupBy(
        "event_date", "_metadata.file_path", "_metadata.file_size"
    )
    spans = per_file.agg(
        F.min("repo_name").alias("first"),
        F.max("repo_name").alias("last"),
        F.count("*").alias("n"),
    )
    overlaps = F.lag("last").over(
        Window.partitionBy("event_date").orderBy("first", "last")
    ) > F.col("first")
    per_day = spans.withColumn("overlaps", overlaps).groupBy("event_date")
    filled = F.greatest(F.sum("file_size") / file_bytes, F.sum("n") / file_rows)
    too_many = F.count("*") > 2 * F.ceil(filled)
    judged = per_day.agg(filled, (F.bool_or("overlaps") | too_many).alias("fragmented"))
    return dict(sorted(judged.filter("fragmented").drop("fragmented").collect()))


def merge_late_events(
    warehouse: Warehouse,
    source: DataFrame,
    days: Sequence[date] | None = None,
    max_days_late: int = MAX_DAYS_LATE,
) -> DataFrame:
    """Add events that arrived in a later shard to the stored activity, and return the repo-days that have any.

    Late events are stored, and their repo-days are counted again from these and the staged events. That keeps distinct
    accounts exact, makes a second merge change nothing, and works after the archive has lost any of the shards. If the
    events behind a stored count are nowhere to be found, RuntimeError is raised before anything is written.

    A full rebuild knows only the raw table, so merge again after one. With ``days``, other days are left alone, and
    only the shards that can hold events of those days are read.
    """
    if days is not None:
        arrival_days = {
            day + timedelta(days=delay)
            for day in days
            for delay in range(max_days_late + 1)
        }
        source = filter_shards(source, sorted(arrival_days)).filter(
            utc_date("created_at").isin(list(days))
        )
    merged = warehouse.read(LATE_EVENTS, days)
    found = SkewAwareLookup(
        exclude_erased_accounts(warehouse, late_events(source, max_days_late)),
        "event_id",
    )
    counted_ids = read_extracted_ids(
        warehouse, collect_distinct_dates(found.rows)
    ).unionByName(merged.select("event_id"))
    new = materialize(
        found.rows.join(
            found.join(counted_ids, "left_semi").distinct(), "event_id", "left_anti"
        )
    )
    late = merged.unionByName(
        new.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )

    days = collect_distinct_dates(late)
    stored = warehouse.read(DAILY_REPO_ACTIVITY, days).selectExpr(
        *REPO_DAY_KEY, "events_total AS stored"
    )
    gains = late.groupBy(*REPO_DAY_KEY).agg(
        F.count("*").alias("late_events"), F.count("is_new").alias("new")
    )
    gains = SkewAwareLookup(gains.join(stored, REPO_DAY_KEY, "left"), *REPO_DAY_KEY)
    on_time = gains.join(_read_on_time_events(warehouse, source, days), "left_semi")
    recounted, check = materialize_with_metrics(
        aggregate_daily_repo_activity(
            on_time.unionByName(late.select(*on_time.columns))
        ).join(gains.rows, REPO_DAY_KEY),
        short_days=F.collect_set(
            F.expr("if(events_total - new < stored, string(event_date), NULL)")
        ),
    )
    if short_days := ", ".join(sorted(check["short_days"])):
        raise RuntimeError(
            f"events counted on {short_days} are missing; nothing was merged"
        )
    warehouse.append(LATE_EVENTS, new)
    warehouse.upsert(DAILY_REPO_ACTIVITY, recounted, REPO_DAY_KEY)
    actions = gains.rows.selectExpr(
        *REPO_DAY_KEY, "late_events", "if(stored IS NULL, 'insert', 'update') AS action"
    )
    return warehouse.read(DAILY_REPO_ACTIVITY, days).join(actions, REPO_DAY_KEY)


def _read_on_time_events(
    warehouse: Warehouse, source: DataFrame, days: Sequence[date]
) -> DataFrame:
    """The stored staged events of some days. The archive stands in only for days that were never staged."""
    columns = [*REPO_DAY_KEY, "event_type", "actor_login"]
    unstaged = extract_and_stage(
        filter_shards(source, set(days) - set(warehouse.days(STAGE_EVENTS)))
    )
    return (
        warehouse.read(STAGE_EVENTS, days)
        .select(*columns)
        .unionByName(unstaged.select(*columns))
    )


def audit_source(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Replace the quarantine table by the rows of ``source`` that never reach staging, and report on every shard."""
    dropped = with_drop_reason(source).dropna(subset="drop_reason")
    warehouse.replace_all(DROPPED_EVENTS, exclude_erased_accounts(warehouse, dropped))
    return build_source_quality_report(source)
