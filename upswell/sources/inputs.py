"""Input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CATALOG_PREFIX = "catalog:"

LANGUAGE_LIST_TYPE = "array<struct<name:string,bytes:bigint>>"

SCHEMAS = {
    "source_events": (
        "event_id bigint, shard string, archive_hour timestamp, created_at timestamp, type string,"
        " repo struct<id:bigint,name:string>, actor struct<login:string>, payload string"
    ),
    "archive_lines": "line_id bigint, file_name string, line string",
    "repo_languages": f"repo_name string, language {LANGUAGE_LIST_TYPE}",
    "repo_licenses": "repo_name string, license string",
    "repo_changes": (
        f"change_id bigint, repo_name string, changed_at timestamp, op string, language {LANGUAGE_LIST_TYPE}, license string"
    ),
    "actor_labels": "actor_login string, is_bot boolean",
    "read_requests": (
        "request_id bigint, requested_at timestamp, endpoint string, date_text string,"
        " language string, alert_type string, severity string, limit_text string"
    ),
    "extract_runs": "run_id bigint, run_date date, started_at timestamp, status string",
    "settings_profiles": (
        "profile string, lookback_days int, min_events int, z_low double, growth_low double, max_repo_alerts int"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables at ``location``.

    The location is either a directory containing each table as ``<name>.parquet`` (one file or many), or ``catalog:``
    followed by a namespace containing the tables in any format. Partition a large event archive by ``shard`` so that
    jobs reading specific days benefit from partition pruning.
    """

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``SCHEMAS``. The explicit schema avoids scanning file footers to infer it."""
        if self.location.startswith(CATALOG_PREFIX):
            catalog_df = self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
            )
            return catalog_df.select(*StructType.fromDDL(SCHEMAS[name]).names)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    @property
    def source(self) -> DataFrame:
        """The event archive: one row per event delivery, sharded by arrival date."""
        return self.table("source_events")

    @property
    def languages(self) -> DataFrame:
        """Snapshot of each repo's code size per language. Repos may be missing or duplicated."""
        return self.table("repo_languages")

    @property
    def licenses(self) -> DataFrame:
        """Snapshot of each repo's license. Repos may be missing or duplicated."""
        return self.table("repo_licenses")
