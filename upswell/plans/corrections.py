"""Corrections to historical data: relabeling all days and erasing accounts.

Both jobs produce the same tables as a full rebuild. They are idempotent and can be rerun after an interruption.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.days import collect_distinct_dates
from upswell.operators.dimension import get_active_repos, filter_to_repos, repo_dim
from upswell.operators.skew import SkewAwareLookup
from upswell.operators.trends import aggregate_trending_languages
from upswell.plans.daily import compute_days
from upswell.plans.maintenance import merge_late_events
from upswell.plans.marts import label_scores, recount_days, rescore_after
from upswell.plans.raw_tier import (
    delete_erased_rows,
    recover_pending_swap,
    rewrite_days,
)
from upswell.scratch import materialize
from upswell.settings import DEFAULTS, TrendSettings
from upswell.sources import tables
from upswell.sources.inputs import Inputs
from upswell.sources.warehouse import Warehouse
from upswell.streaming.erasure import erase_from_streams
from upswell.streaming.signals import MIN_BURST_STARS


def relabel_history(
    warehouse: Warehouse,
    languages: DataFrame,
    licenses: DataFrame,
    settings: TrendSettings = DEFAULTS,
) -> None:
    """Refresh the repo dimension, marts, alerts and summaries from new snapshots, without reading any events."""
    read = warehouse.read
    active_repos = SkewAwareLookup(
        get_active_repos(read(tables.DAILY_REPO_ACTIVITY)), "repo_name"
    )
    snapshots = [
        active_repos.join(snapshot, "left_semi") for snapshot in (languages, licenses)
    ]
    warehouse.replace_all(tables.REPO_DIM, repo_dim(active_repos.rows, *snapshots))
    enriched = label_scores(read(tables.TRENDING_REPOS_DAILY), read(tables.REPO_DIM))
    warehouse.replace_all(tables.TRENDING_REPOS_ENRICHED, enriched)
    language_trends = aggregate_trending_languages(
        read(tables.TRENDING_REPOS_ENRICHED), settings
    )
    warehouse.replace_all(tables.TRENDING_LANGUAGES_DAILY, language_trends)
    _recompute_days(warehouse, warehouse.days(tables.TRENDING_REPOS_DAILY), settings)


def erase_accounts(
    warehouse: Warehouse,
    inputs: Inputs,
    accounts: DataFrame,
    settings: TrendSettings = DEFAULTS,
    days_per_batch: int = 31,
    min_burst_stars: int = MIN_BURST_STARS,
) -> DataFrame:
    """Delete the events of each ``actor_login`` in ``accounts`` and return the ``erased_rows`` count per affected day.

    The logins are persisted first, so later extracts, audits, late-event merges and streams also exclude them. Only
    affected days are rewritten. The quarantine and streaming tables are also purged, but not included in the counts.
    Streams must be stopped while this runs. Payloads and malformed records are not searched.
    """
    read = warehouse.read
    logins = accounts.select("actor_login").dropna().distinct()
    warehouse.append(
        tables.ERASED_ACCOUNTS,
        logins.join(read(tables.ERASED_ACCOUNTS), "actor_login", "left_anti"),
    )
    erased_accounts = SkewAwareLookup(read(tables.ERASED_ACCOUNTS), "actor_login")
    recover_pending_swap(warehouse)

    other_tables = list(
        filter(warehouse.was_written, (tables.RAW_FILE_EVENTS, tables.LATE_EVENTS))
    )
    event_dfs = [
        read(table).select("event_date", "actor_login")
        for table in (tables.RAW_EVENTS, *other_tables)
    ]
    events_to_erase = erased_accounts.join(
        reduce(DataFrame.union, event_dfs), "left_semi"
    )
    report = materialize(
        events_to_erase.groupBy("event_date").agg(F.count("*").alias("erased_rows"))
    )
    # Checkpoint the affected days: once the rows are deleted, a restarted job has no other way to find them.
    warehouse.append(tables.PENDING_CORRECTION_DAYS, report)
    days = collect_distinct_dates(report)
    for start in range(0, len(days), days_per_batch):
        batch = days[start : start + days_per_batch]
        rewrite_days(
            warehouse,
            batch,
            keep=lambda df: erased_accounts.join(df, "left_anti"),
            file_by_file=erased_accounts.is_small,
        )
    for table in (*other_tables, tables.DROPPED_EVENTS):
        delete_erased_rows(warehouse, table, erased_accounts)
    erase_from_streams(warehouse, inputs, erased_accounts, settings, min_burst_stars)

    if days := collect_distinct_dates(read(tables.PENDING_CORRECTION_DAYS)):
        recount_days(warehouse, days)
        if tables.LATE_EVENTS in other_tables:
            merge_late_events(warehouse, inputs.source.limit(0), days)
        warehouse.replace_all(
            tables.REPO_DIM,
            *filter_to_repos(read(tables.DAILY_REPO_ACTIVITY), read(tables.REPO_DIM)),
        )
        _recompute_days(
            warehouse, rescore_after(warehouse, inputs, days, settings), settings
        )
        warehouse.clear(tables.PENDING_CORRECTION_DAYS)
    return report


def _recompute_days(
    warehouse: Warehouse, days: Iterable[date], settings: TrendSettings
) -> None:
    """Recompute alerts and summaries for the given days that already have any, preserving each day's run timestamp."""
    days = list(days)
    results = [
        warehouse.read(table, days)
        for table in (tables.ALERTS_DAILY, tables.DAILY_SUMMARY)
    ]
    per_day = (
        results[0]
        .unionByName(results[1], allowMissingColumns=True)
        .groupBy("event_date")
    )
    if micros_by_day := dict(per_day.agg(F.unix_micros(F.max("created_at"))).collect()):
        micros_map = F.create_map(*map(F.lit, chain(*micros_by_day.items())))
        compute_days(
            warehouse,
            sorted(micros_by_day),
            settings,
            F.timestamp_micros(micros_map[F.col("event_date")]),
        )
