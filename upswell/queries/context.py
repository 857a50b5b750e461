"""Shared helpers for the built-in queries: tables derived from an input directory, and temporary warehouses."""

import uuid
from collections.abc import Sequence
from dataclasses import astuple
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from upswell.operators.activity import (
    REPO_DAY_KEY,
    build_date_spine,
    aggregate_daily_repo_activity,
)
from upswell.operators.alerts import build_all_alerts, build_daily_summaries
from upswell.operators.events import extract_and_stage
from upswell.operators.trends import (
    SCORED_COUNTS,
    enrich_from_snapshots,
    aggregate_trending_languages,
    trending_repos,
)
from upswell.plans.daily import with_created_at
from upswell.scratch import register_cleanup, materialize, scratch_path
from upswell.sources.inputs import Inputs
from upswell.sources.tables import TRENDING_LANGUAGES_DAILY, TRENDING_REPOS_ENRICHED
from upswell.sources.warehouse import Namespaces, Warehouse

# Default date for single-day queries, and the timestamp of the nightly run that processes it.
EXAMPLE_DAY = date(2025, 10, 1)
EXAMPLE_RUN_TIME = datetime(2025, 10, 2, 2, tzinfo=UTC)


class ServingTables(NamedTuple):
    """The tables that back the four read queries."""

    enriched: DataFrame
    languages: DataFrame
    alerts: DataFrame
    summaries: DataFrame


class DerivedTables(Inputs):
    """Input tables and the tables derived from them, computed on demand with the default settings."""

    @property
    def staged(self) -> DataFrame:
        """Cleaned events for all dates."""
        return extract_and_stage(self.source)

    @property
    def staged_with_ids(self) -> DataFrame:
        """Cleaned events, including the nullable ``repo_id`` column."""
        return extract_and_stage(self.source, "repo_id")

    @property
    def activity(self) -> DataFrame:
        """Activity counts per day and repo."""
        return aggregate_daily_repo_activity(self.staged)

    @property
    def trends(self) -> DataFrame:
        """Trend scores for repo-days that meet the minimum event count."""
        return trending_repos(self.activity)

    @property
    def enriched(self) -> DataFrame:
        """Trend scores enriched with language and license."""
        return enrich_from_snapshots(self.trends, self.languages, self.licenses)

    def stored_activity(
        self, count_columns: Sequence[str] = SCORED_COUNTS
    ) -> DataFrame:
        """Materialize the selected activity counts so downstream operators do not rescan the events."""
        return materialize(self.activity.select(*REPO_DAY_KEY, *count_columns))

    def served(self) -> ServingTables:
        """Build the four serving tables, from the first event date through the day after the last."""
        activity = self.stored_activity()
        enriched = materialize(
            enrich_from_snapshots(
                trending_repos(activity), self.languages, self.licenses
            )
        )
        languages = aggregate_trending_languages(enriched)
        alerts = build_all_alerts(enriched, languages)
        summaries = build_daily_summaries(
            build_date_spine(activity, days_after=1), enriched, languages, alerts
        )
        return ServingTables(
            enriched,
            languages,
            with_created_at(alerts, EXAMPLE_RUN_TIME),
            with_created_at(summaries, EXAMPLE_RUN_TIME),
        )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory, with unique namespaces that are dropped on scratch cleanup."""
    root = scratch_path(spark, "warehouse")
    namespaces = Namespaces.prefixed(f"trial_{uuid.uuid4().hex}")

    def drop_namespaces() -> None:
        for namespace in astuple(namespaces):
            spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")

    register_cleanup(drop_namespaces)
    return Warehouse(spark, root, namespaces)


def create_warehouse_with_marts(data: DerivedTables) -> Warehouse:
    """Create a temporary warehouse with the full history of the two marts used by alerts and read queries."""
    warehouse = create_temp_warehouse(data.spark)
    warehouse.replace_all(TRENDING_REPOS_ENRICHED, data.enriched)
    warehouse.replace_all(
        TRENDING_LANGUAGES_DAILY,
        aggregate_trending_languages(warehouse.read(TRENDING_REPOS_ENRICHED)),
    )
    return warehouse
