"""Single-request and bulk read queries over the stored marts."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upswell.days import Day, parse_day
from upswell.operators import bulk_reads, reads
from upswell.operators.events import stage_events
from upswell.plans import daily, drilldown, publish
from upswell.plans.raw_tier import raw_events
from upswell.queries.context import (
    EXAMPLE_DAY,
    EXAMPLE_RUN_TIME,
    DerivedTables,
    create_temp_warehouse,
    create_warehouse_with_marts,
)
from upswell.queries.jobs import create_warehouse_with_raw_days
from upswell.scratch import scratch_path
from upswell.settings import DEFAULTS
from upswell.sources.tables import (
    ALERTS_DAILY,
    DAILY_SUMMARY,
    STAGE_EVENTS,
    TRENDING_LANGUAGES_DAILY,
    TRENDING_REPOS_ENRICHED,
)

# Example requests for stored events: request name -> (tier, repo name).
_CALLS = {
    "raw": ("raw", "thrandle-org/first-steps"),
    "staged": ("staging", "Ombrisk-Works/lantern.ui"),
    "busiest": ("staging", "quorvex-hub/status-ledger"),
}


def read_trending_repos(
    spark: SparkSession,
    data_dir: str,
    day: Day = EXAMPLE_DAY,
    language: str = "Quillet",
) -> DataFrame:
    """Return the top trending repos for a day, both overall and for one language."""
    warehouse = create_temp_warehouse(spark)
    warehouse.replace_all(
        TRENDING_REPOS_ENRICHED, DerivedTables(spark, data_dir).enriched
    )
    enriched = warehouse.read(TRENDING_REPOS_ENRICHED)
    return _union_responses(
        {
            "all": reads.read_trending_repos(enriched, day),
            language: reads.read_trending_repos(enriched, day, language),
        }
    )


def read_trending_languages(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Return a day's languages ranked by total trend score, each with its top repos."""
    warehouse = create_warehouse_with_marts(DerivedTables(spark, data_dir))
    return reads.read_trending_languages(warehouse.read(TRENDING_LANGUAGES_DAILY), day)


def read_alerts(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Return a day's alerts for three requests: all alerts, high-severity repo alerts and language alerts."""
    warehouse = create_warehouse_with_marts(DerivedTables(spark, data_dir))
    daily.replace_alerts(warehouse, [parse_day(day)], run_time=EXAMPLE_RUN_TIME)
    alerts = warehouse.read(ALERTS_DAILY)
    return _union_responses(
        {
            "all": reads.read_alerts(alerts, day),
            "repo_high": reads.read_alerts(
                alerts, day, alert_type="repo", severity="high"
            ),
            "language": reads.read_alerts(alerts, day, alert_type="language"),
        }
    )


def read_summary(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Return the summary for a computed day and the placeholder for the next day, which has not been computed."""
    warehouse = create_warehouse_with_marts(DerivedTables(spark, data_dir))
    day = parse_day(day)
    daily.compute_day(warehouse, day, run_time=EXAMPLE_RUN_TIME)
    summaries = warehouse.read(DAILY_SUMMARY)
    return reads.read_summary(summaries, day).unionByName(
        reads.read_summary(summaries, day + timedelta(days=1))
    )


def read_repo_events(
    spark: SparkSession, data_dir: str, day: Day = EXAMPLE_DAY
) -> DataFrame:
    """Return the stored events of three example repos for a day and its lookback window."""
    warehouse = create_warehouse_with_raw_days(DerivedTables(spark, data_dir))
    end_date = parse_day(day)
    warehouse.replace_all(STAGE_EVENTS, stage_events(raw_events(warehouse)))
    date_range = end_date - timedelta(days=DEFAULTS.lookback_days), end_date
    return _union_responses(
        {
            name: drilldown.read_repo_events(warehouse, *args, *date_range)
            for name, args in _CALLS.items()
        }
    )


def process_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged read request and build its response."""
    tables = DerivedTables(spark, data_dir)
    return bulk_reads.build_responses(tables.table("read_requests"), *tables.served())


def export_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per day, then read the files back and return their main fields."""
    output_dir = scratch_path(spark, "documents")
    publish.write_documents(
        bulk_reads.build_daily_documents(*DerivedTables(spark, data_dir).served()),
        output_dir,
    )
    return publish.read_documents(spark, output_dir).selectExpr(
        "event_date",
        "repos.repo_name AS repos",
        "languages.primary_language AS languages",
        "alerts.entity AS alerts",
        "get(repos, 0).trend_score AS top_score",
        "summary.summary_text",
    )


def _union_responses(responses: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(F.lit(request).alias("request"), "*")
        for request, df in responses.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
