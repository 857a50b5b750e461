"""Warehouse table definitions: schemas, partitioning and clustering."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from upswell.settings import COUNTED_EVENT_TYPES, SCORE_WEIGHTS
from upswell.sources.inputs import LANGUAGE_LIST_TYPE


class WriteDistribution(Enum):
    """How rows are distributed across writer tasks."""

    BALANCED = auto()
    """Evenly sized files: Spark splits large partitions across tasks and coalesces small ones."""

    AS_GIVEN = auto()
    """No shuffle, for input whose partitions are already well sized. Avoids sending payloads over the network."""

    AS_READ = auto()
    """No shuffle and at most one input file per task, which preserves the source's range partitioning."""

    ONE_FILE = auto()
    """One file per partition, for tables whose partitions don't grow with the number of events."""

    RANGES = auto()
    """Range partitioning with one shuffle. Files overlap in the clustering column only at their boundaries."""


# Constant partition column for otherwise unpartitioned tables, so a write replaces the table only after it succeeds.
WHOLE = "whole"


@dataclass(frozen=True, eq=False)
class Table:
    """A table in the ``raw``, ``staging`` or ``mart`` tier.

    Every file is sorted by ``cluster_by``, so a filter on those columns skips most row groups and pages.
    """

    tier: str
    name: str
    columns: Mapping[str, str]
    cluster_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ("event_date",)
    layout: WriteDistribution = WriteDistribution.BALANCED

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def partition_columns(self) -> dict[str, str]:
        """The partition columns and their data types."""
        return {name: self.columns[name] for name in self.partition_by} or {
            WHOLE: "int"
        }

    @property
    def data_columns(self) -> list[str]:
        """The non-partition columns, which are stored in the data files."""
        return [name for name in self.columns if name not in self.partition_by]


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_DATE_COLUMN = {"event_date": "date"}
_CREATED_AT_COLUMN = {"created_at": "timestamp"}
_DAILY_COUNT_COLUMNS = _columns_of_type(
    "bigint", "events_today", "actors_today", "stars_today"
)
_REPO_METADATA_COLUMNS = _columns_of_type(
    "string", "repo_name", "primary_language", "license"
)
_SCORE_COMPONENT_NAMES = [
    component
    for measure in SCORE_WEIGHTS
    for component in (
        f"avg_{measure}_prev",
        f"std_{measure}_prev",
        f"growth_{measure}_ratio",
        f"z_{measure}",
    )
]
_TOP_REPO_TYPE = "struct<repo_name:string,trend_score:double,events_today:bigint,actors_today:bigint,stars_today:bigint>"
_ALERT_COLUMNS = {
    **_DATE_COLUMN,
    **_columns_of_type("string", "alert_type", "entity", "severity"),
    **_columns_of_type("double", "trend_score", "z_events", "growth_events_ratio"),
    **_DAILY_COUNT_COLUMNS,
    "primary_language": "string",
}

# Daily job tables, in write order.

RAW_EVENTS = Table(
    "raw",
    "raw_events",
    {
        **_DATE_COLUMN,
        **_CREATED_AT_COLUMN,
        **_columns_of_type("string", "type", "repo_name", "actor_login", "payload"),
    },
    cluster_by=("repo_name",),
    layout=WriteDistribution.RANGES,
)
STAGE_EVENTS = Table(
    "staging",
    "stage_events",
    {
        **_DATE_COLUMN,
        **_CREATED_AT_COLUMN,
        **_columns_of_type(
            "string", "event_type", "repo_name", "actor_login", "payload"
        ),
    },
    cluster_by=("repo_name",),
    layout=WriteDistribution.AS_READ,
)
DAILY_REPO_ACTIVITY = Table(
    "staging",
    "daily_repo_activity",
    {
        **_DATE_COLUMN,
        "repo_name": "string",
        **_columns_of_type(
            "bigint", "events_total", "actors_unique", *COUNTED_EVENT_TYPES
        ),
    },
    cluster_by=("repo_name",),
)
REPO_DIM = Table(
    "staging",
    "repo_dim",
    {
        "repo_name": "string",
        "primary_language": "string",
        "all_languages": LANGUAGE_LIST_TYPE,
        "license": "string",
    },
    cluster_by=("repo_name",),
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
TRENDING_REPOS_DAILY = Table(
    "mart",
    "trending_repos_daily",
    {
        **_DATE_COLUMN,
        "repo_name": "string",
        **_DAILY_COUNT_COLUMNS,
        **_columns_of_type("double", *_SCORE_COMPONENT_NAMES, "trend_score"),
    },
    cluster_by=("repo_name",),
)
TRENDING_REPOS_ENRICHED = Table(
    "mart",
    "trending_repos_enriched",
    {
        **_DATE_COLUMN,
        **_REPO_METADATA_COLUMNS,
        **_DAILY_COUNT_COLUMNS,
        **_columns_of_type("double", "growth_events_ratio", "z_events", "trend_score"),
    },
    cluster_by=("primary_language", "repo_name"),
)
TRENDING_LANGUAGES_DAILY = Table(
    "mart",
    "trending_languages_daily",
    {
        **_DATE_COLUMN,
        "primary_language": "string",
        **_columns_of_type(
            "bigint",
            "trending_repos_count",
            "events_today_total",
            "actors_today_total",
            "stars_today_total",
        ),
        **_columns_of_type("double", "avg_trend_score", "total_trend_score"),
        "top_repos": f"array<{_TOP_REPO_TYPE}>",
    },
    cluster_by=("primary_language",),
    layout=WriteDistribution.ONE_FILE,
)
ALERTS_DAILY = Table(
    "mart",
    "alerts_daily",
    {**_ALERT_COLUMNS, **_CREATED_AT_COLUMN},
    cluster_by=("alert_type", "severity", "entity"),
    layout=WriteDistribution.ONE_FILE,
)
DAILY_SUMMARY = Table(
    "mart",
    "daily_summary",
    {
        **_DATE_COLUMN,
        "summary_text": "string",
        **_columns_of_type("array<string>", "top_repos", "top_languages"),
        **_CREATED_AT_COLUMN,
    },
    layout=WriteDistribution.ONE_FILE,
)

DECLARED_TABLES = (RAW_EVENTS, ALERTS_DAILY, DAILY_SUMMARY)
SERVED_TABLES = (
    TRENDING_REPOS_ENRICHED,
    TRENDING_LANGUAGES_DAILY,
    ALERTS_DAILY,
    DAILY_SUMMARY,
)
DERIVED_TABLES = (
    STAGE_EVENTS,
    DAILY_REPO_ACTIVITY,
    REPO_DIM,
    TRENDING_REPOS_DAILY,
    TRENDING_REPOS_ENRICHED,
    TRENDING_LANGUAGES_DAILY,
)

# Maintenance job tables.

JOB_PROGRESS = Table(
    "raw",
    "job_progress",
    {"milestone": "string", **_DATE_COLUMN},
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
RAW_EVENTS_SWAP_BUFFER = Table(
    "raw",
    "held_raw_events",
    RAW_EVENTS.columns,
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
PENDING_SWAP_DAYS = Table(
    "raw",
    "swapping_days",
    _DATE_COLUMN,
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
ERASED_ACCOUNTS = Table(
    "raw",
    "erased_accounts",
    {"actor_login": "string"},
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
PENDING_CORRECTION_DAYS = Table(
    "raw",
    "uncorrected_days",
    _DATE_COLUMN,
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
RUN_LEDGER = Table(
    "mart",
    "run_ledger",
    {
        **_columns_of_type("int", "run_number", "place"),
        **_columns_of_type("string", "step", "table_name", "status"),
        **_columns_of_type(
            "bigint", "source_rows", "rows_written", "rows_after", "bytes_processed"
        ),
    },
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
LATE_EVENTS = Table(
    "staging",
    "late_events",
    {
        **_DATE_COLUMN,
        "event_id": "bigint",
        **_columns_of_type("string", "event_type", "repo_name", "actor_login"),
    },
    cluster_by=("repo_name",),
)
DROPPED_EVENTS = Table(
    "raw",
    "dropped_events",
    {
        **_columns_of_type("string", "shard", "drop_reason"),
        "event_id": "bigint",
        "archive_hour": "timestamp",
        **_CREATED_AT_COLUMN,
        **_columns_of_type("string", "type", "repo_name", "actor_login", "payload"),
    },
    cluster_by=("shard", "drop_reason"),
    partition_by=(),
)
REPO_METADATA = Table(
    "staging",
    "repo_metadata",
    {
        **_REPO_METADATA_COLUMNS,
        "is_present": "boolean",
        "changed_at": "timestamp",
        "change_id": "bigint",
        "layer": "string",
    },
    cluster_by=("repo_name",),
    partition_by=("layer",),
    layout=WriteDistribution.AS_GIVEN,
)
REPO_METADATA_HISTORY = Table(
    "staging",
    "repo_metadata_history",
    {
        "repo_name": "string",
        "version": "int",
        **_columns_of_type("string", "primary_language", "license"),
        **_columns_of_type("timestamp", "valid_from", "valid_to"),
    },
    cluster_by=("repo_name",),
    partition_by=(),
    layout=WriteDistribution.AS_GIVEN,
)
LANGUAGE_SKETCHES = Table(
    "mart",
    "language_sketches",
    {
        **_DATE_COLUMN,
        "primary_language": "string",
        "events": "bigint",
        "actor_sketch": "binary",
    },
    cluster_by=("primary_language",),
    layout=WriteDistribution.ONE_FILE,
)

# Streaming job tables.


def _batch_table(
    tier: str, name: str, columns: dict[str, str], cluster_by: tuple[str, ...] = ()
) -> Table:
    """Define a table partitioned by micro-batch, so a replayed batch overwrites its own partitions."""
    partition_by = (
        ("event_date", "batch_id") if "event_date" in columns else ("batch_id",)
    )
    return Table(
        tier,
        name,
        {**columns, "batch_id": "bigint"},
        cluster_by,
        partition_by,
        WriteDistribution.AS_GIVEN,
    )


_LIVE_EVENT_COLUMNS = {
    "event_id": "bigint",
    **_CREATED_AT_COLUMN,
    **_columns_of_type("string", "type", "repo_name", "actor_login"),
}
_REPO_DAY_COLUMNS = {**_DATE_COLUMN, "repo_name": "string"}
_LANGUAGE_HOUR_COLUMNS = {
    **_DATE_COLUMN,
    "hour_start": "timestamp",
    "primary_language": "string",
    **_columns_of_type("bigint", "events", "pushes", "stars", "forks"),
}

RAW_FILE_EVENTS = _batch_table(
    "raw",
    "raw_file_events",
    {"event_id": "string", **RAW_EVENTS.columns},
    ("repo_name",),
)
REJECTED_LINES = _batch_table(
    "raw", "refused_lines", _columns_of_type("string", "status", "file_path", "line")
)
UNIQUE_EVENTS = _batch_table(
    "raw", "unique_events", {**_DATE_COLUMN, **_LIVE_EVENT_COLUMNS}, ("repo_name",)
)
REJECTED_EVENTS = _batch_table(
    "raw",
    "refused_events",
    {**_LIVE_EVENT_COLUMNS, "archive_hour": "timestamp", "reason": "string"},
)

ACTIVITY_PARTIALS = _batch_table(
    "staging",
    "activity_parts",
    {
        **_REPO_DAY_COLUMNS,
        "actor_login": "string",
        **_columns_of_type("bigint", "events_total", *COUNTED_EVENT_TYPES),
    },
)
CROSSING_PARTIALS = _batch_table(
    "staging",
    "crossing_parts",
    {**_REPO_DAY_COLUMNS, "events_today": "bigint", "earliest": "array<timestamp>"},
)
STAR_PARTIALS = _batch_table(
    "staging",
    "star_parts",
    {
        **_REPO_DAY_COLUMNS,
        "slot_start": "timestamp",
        "actor_login": "string",
        "stars": "bigint",
    },
)
LANGUAGE_HOUR_PARTIALS = _batch_table(
    "staging", "language_hour_parts", _LANGUAGE_HOUR_COLUMNS
)

LIVE_REPO_ALERTS = Table(
    "mart",
    "live_repo_alerts",
    _ALERT_COLUMNS,
    cluster_by=("severity", "entity"),
    layout=WriteDistribution.ONE_FILE,
)
THRESHOLD_CROSSINGS = Table(
    "mart",
    "threshold_crossings",
    {
        **_REPO_DAY_COLUMNS,
        "events_today": "bigint",
        **_columns_of_type("timestamp", "first_at", "crossed_at"),
    },
    cluster_by=("repo_name",),
)
STAR_BURSTS = Table(
    "mart",
    "star_bursts",
    {
        **_REPO_DAY_COLUMNS,
        "window_start": "timestamp",
        **_columns_of_type("bigint", "stars", "stargazers"),
    },
    cluster_by=("repo_name",),
)
LANGUAGE_HOURS = Table(
    "mart",
    "language_hours",
    _LANGUAGE_HOUR_COLUMNS,
    cluster_by=("hour_start",),
    layout=WriteDistribution.ONE_FILE,
)
