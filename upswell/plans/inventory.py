"""Warehouse inventory and reconciliation reports for post-run validation."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.days import create_dates_df
from upswell.plans.raw_tier import raw_events
from upswell.scratch import materialize
from upswell.sources import tables
from upswell.sources.warehouse import Warehouse
from upswell.tasks import small_tasks

# Maps each derived table to SQL expressions for a row's (event count, score).
_CONTROL_TOTAL_EXPRS = {
    tables.STAGE_EVENTS: ("1", "NULL"),
    tables.DAILY_REPO_ACTIVITY: ("events_total", "NULL"),
    tables.REPO_DIM: ("NULL", "NULL"),
    tables.TRENDING_REPOS_DAILY: ("events_today", "trend_score"),
    tables.TRENDING_REPOS_ENRICHED: ("events_today", "trend_score"),
    tables.TRENDING_LANGUAGES_DAILY: ("events_today_total", "total_trend_score"),
}


def list_catalog_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each catalog table, with the table's row count. The warehouse must be set up."""
    spark = warehouse.spark
    table_reports = []
    for namespace in sorted(set(astuple(warehouse.namespaces))):
        for table in (
            spark.sql(f"SHOW TABLES IN `{namespace}`")
            .filter("NOT isTemporary")
            .collect()
        ):
            qualified_name = f"`{namespace}`.`{table.tableName}`"
            columns = [
                F.struct(
                    F.lit(table.tableName).alias("table_name"),
                    F.lit(column.name).alias("column_name"),
                    F.lit(column.dataType).alias("data_type"),
                    F.lit(column.isPartition).alias("is_partition"),
                )
                for column in spark.catalog.listColumns(qualified_name)
            ]
            row_count_df = spark.table(qualified_name).agg(
                F.count("*").alias("table_rows")
            )
            table_reports.append(
                row_count_df.select(F.inline(F.array(*columns)), "table_rows")
            )
    return reduce(DataFrame.unionByName, table_reports)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, event count and maximum score per derived table and day.

    Event counts must reconcile between consecutive tables in the pipeline.
    """
    totals = []
    for table, (events_expr, score_expr) in _CONTROL_TOTAL_EXPRS.items():
        day = F.col("event_date").cast("string") if table.partition_by else F.lit("all")
        metrics = {
            "row_count": F.count("*"),
            "events": F.sum(F.expr(events_expr).cast("bigint")),
            "max_score": F.max(F.expr(score_expr).cast("double")),
        }
        per_day = warehouse.read(table).groupBy(*table.partition_by)
        aggregated = per_day.agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        totals.append(
            aggregated.select(
                F.lit(table.name).alias("table_name"),
                day.alias("partition_day"),
                *metrics,
            )
        )
    return reduce(DataFrame.unionByName, totals)


def get_run_status(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Return the daily job's progress for the given days: each step's stored row count and the summary text."""
    alerts = warehouse.read(tables.ALERTS_DAILY, days)
    summaries = warehouse.read(tables.DAILY_SUMMARY, days)
    steps = {
        "raw_rows": raw_events(warehouse, days),
        "staged_rows": warehouse.read(tables.STAGE_EVENTS, days),
        "enriched_rows": warehouse.read(tables.TRENDING_REPOS_ENRICHED, days),
        "repo_alerts": alerts.filter("alert_type = 'repo'"),
        "language_alerts": alerts.filter("alert_type = 'language'"),
        "summary_rows": summaries,
    }
    status = _count_rows_per_day(create_dates_df(warehouse.spark, days), steps)
    return status.join(
        summaries.select("event_date", "summary_text"), "event_date", "left"
    )


def compute_daily_funnel(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Return daily row counts at each step from raw events to alerts, with the maximum trend score."""
    trends = warehouse.read(tables.TRENDING_REPOS_DAILY, days)
    steps = {
        "raw_rows": raw_events(warehouse, days),
        "staged_rows": warehouse.read(tables.STAGE_EVENTS, days),
        "active_repos": warehouse.read(tables.DAILY_REPO_ACTIVITY, days),
        "trending_repos": trends,
    }
    alerts = {"alerts": warehouse.read(tables.ALERTS_DAILY, days)}
    row_counts = _count_rows_per_day(
        create_dates_df(warehouse.spark, days), steps | alerts
    )
    max_scores = trends.groupBy("event_date").agg(
        F.max("trend_score").alias("max_score")
    )
    return row_counts.join(max_scores, "event_date", "left").select(
        "event_date", *steps, "max_score", *alerts
    )


def _count_rows_per_day(
    dates_df: DataFrame, steps: Mapping[str, DataFrame]
) -> DataFrame:
    tagged_dfs = [
        df.select("event_date", F.lit(step).alias("step")) for step, df in steps.items()
    ]
    per_day = reduce(DataFrame.unionByName, tagged_dfs).groupBy("event_date")
    counts = per_day.agg(
        *[F.count_if(F.col("step") == step).alias(step) for step in steps]
    )
    return dates_df.join(counts, "event_date", "left").fillna(0)


def compute_raw_coverage(warehouse: Warehouse) -> DataFrame:
    """Profile raw events per day: row count, null repos and actors (dropped in staging), repo count and time range."""
    per_day = raw_events(warehouse).groupBy("event_date")
    return per_day.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.isnull("repo_name")).alias("null_repo_rows"),
        F.count_if(F.isnull("actor_login")).alias("null_actor_rows"),
        F.count_distinct("repo_name").alias("repos"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def compute_raw_volumes(warehouse: Warehouse) -> DataFrame:
    """Return the raw row count, distinct repo and account counts, and total payload bytes per day."""
    events = raw_events(warehouse).withColumn(
        "payload_bytes", F.zeroifnull(F.octet_length("payload"))
    )
    volumes = events.groupBy("event_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct("actor_login").alias("actors"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    with small_tasks(warehouse.spark, events.count()):
        return materialize(volumes)
