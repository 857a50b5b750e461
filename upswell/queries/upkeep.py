"""Data maintenance queries: deduplication, late-arriving events, metadata changes and input quality checks."""

from pyspark.sql import DataFrame, SparkSession

from upswell.operators import deliveries, metadata_changes, payloads, quality
from upswell.plans import maintenance, metadata
from upswell.queries.context import DerivedTables, create_temp_warehouse
from upswell.sources.tables import DAILY_REPO_ACTIVITY, REPO_METADATA_HISTORY


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived events, returning each event's first delivery and its delivery count."""
    return deliveries.deduplicate_deliveries(DerivedTables(spark, data_dir).source)


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily activity, merge in late-arriving events and return the inserted or updated rows."""
    tables = DerivedTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.replace_all(DAILY_REPO_ACTIVITY, tables.activity)
    return maintenance.merge_late_events(warehouse, tables.source)


def upsert_repo_metadata(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load the snapshots, merge the change feed into them in batches and return the current metadata."""
    tables = DerivedTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    metadata.load_snapshots(warehouse, tables)
    metadata.merge_change_feed(warehouse, tables.table("repo_changes"), batches)
    return metadata.read_current_metadata(warehouse)


def repo_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each repo's language and license and return the stored table."""
    warehouse = create_temp_warehouse(spark)
    metadata.rebuild_history(warehouse, DerivedTables(spark, data_dir))
    return warehouse.read(REPO_METADATA_HISTORY)


def enrich_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily repo scores with point-in-time metadata and flag rows where the current metadata differs."""
    tables = DerivedTables(spark, data_dir)
    states = metadata_changes.build_all_states(
        tables.languages, tables.licenses, tables.table("repo_changes")
    )
    return metadata_changes.join_metadata_as_of(tables.trends, states)


def source_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows rejected before staging and return per-shard counts of rejections and issues in staged rows."""
    return maintenance.audit_source(
        create_temp_warehouse(spark), DerivedTables(spark, data_dir).source
    )


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly event counts with the median for that hour of day and flag hours missing most events."""
    return quality.detect_archive_gaps(DerivedTables(spark, data_dir).staged)


def metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active repos with missing or duplicate language or license rows."""
    tables = DerivedTables(spark, data_dir)
    return quality.audit_metadata(tables.staged, tables.languages, tables.licenses)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and the first and last seen dates of each payload field, per event type."""
    return payloads.profile_payload_fields(DerivedTables(spark, data_dir).staged)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's delivery delay distribution and the number of rows missed by the daily extract."""
    return deliveries.compute_delivery_delays(DerivedTables(spark, data_dir).source)


def repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo rename with its date and any language metadata lost as a result."""
    tables = DerivedTables(spark, data_dir)
    return quality.detect_repo_renames(tables.staged_with_ids, tables.languages)
