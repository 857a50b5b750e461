"""CLI subcommand handlers and their options."""

import inspect
import json
from argparse import Namespace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upswell.cli.arguments import (
    DATE,
    DATES,
    INPUTS,
    LANDING,
    RUN_TIME,
    SETTINGS,
    WAREHOUSE,
    Command,
    listing_options,
    option,
)
from upswell.days import parse_day
from upswell.learning import bots, forecast
from upswell.operators import reads
from upswell.plans import (
    corrections,
    daily,
    drilldown,
    extract,
    inventory,
    maintenance,
    marts,
    metadata,
    publish,
    raw_tier,
    reach,
)
from upswell.queries.catalogue import QUERIES
from upswell.queries.context import DerivedTables
from upswell.session import build_session
from upswell.sources import tables
from upswell.sources.feeds import event_feed, line_feed
from upswell.sources.warehouse import Warehouse
from upswell.streaming import ingest, live_trends, signals
from upswell.tasks import small_tasks


class CommandContext:
    """A command's parsed ``options``, with a lazily initialized Spark session, inputs and warehouse."""

    def __init__(self, options: Namespace) -> None:
        self.options = options
        self.settings = options.settings

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def inputs(self) -> DerivedTables:
        if self.options.inputs is None:
            raise SystemExit("this needs --inputs")
        return DerivedTables(self.spark, self.options.inputs)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.namespaces)


def _setup(call: CommandContext) -> None:
    """Create the namespaces and declared tables if they do not exist."""
    call.warehouse.setup()


def _extract(call: CommandContext) -> None:
    """Load one day of the archive into the raw table."""
    extract.extract_day(
        call.warehouse, call.inputs.source, call.options.date, call.options.append
    )


def _rebuild(call: CommandContext) -> None:
    """Recompute the staging tables and trend marts from all raw events."""
    marts.rebuild_marts(call.warehouse, call.inputs, call.settings)


def _compute(call: CommandContext) -> None:
    """Recompute and overwrite one day's alerts and summary."""
    daily.compute_day(
        call.warehouse, call.options.date, call.settings, call.options.run_time
    )


def _run(call: CommandContext) -> None:
    """Run the full daily pipeline: setup, extract, rebuild and compute."""
    job = daily.add_day if call.options.incremental else daily.run_day
    job(
        call.warehouse,
        call.inputs,
        call.options.date,
        call.settings,
        call.options.run_time,
    )


def _status(call: CommandContext) -> None:
    """Show the stored row counts for each step of the daily pipeline."""
    days = call.options.dates or raw_tier.list_raw_days(call.warehouse)
    _print_json_rows(
        inventory.get_run_status(call.warehouse, days).orderBy("event_date")
    )


def _ledger(call: CommandContext) -> None:
    """Show input and output metrics for each write in the latest runs."""
    ledger_df = call.warehouse.read(tables.RUN_LEDGER)
    latest_run = ledger_df.agg(F.max("run_number")).scalar()
    _print_json_rows(
        ledger_df.filter(F.col("run_number") > latest_run - call.options.runs).orderBy(
            "run_number", "place"
        )
    )


def _events(call: CommandContext) -> None:
    """Export one repo's events for a date range to Parquet."""
    options = call.options
    events_df = drilldown.read_repo_events(
        call.warehouse, options.tier, options.repo, options.first, options.last
    )
    events_df.write.parquet(options.output)


def _repos(call: CommandContext) -> None:
    """List a day's trending repos, highest ranked first."""
    enriched_df = call.warehouse.read(tables.TRENDING_REPOS_ENRICHED)
    options = call.options
    _print_json_rows(
        reads.read_trending_repos(
            enriched_df, options.date, options.language, options.limit
        )
    )


def _languages(call: CommandContext) -> None:
    """List a day's languages by total trend score."""
    languages_df = call.warehouse.read(tables.TRENDING_LANGUAGES_DAILY)
    _print_json_rows(
        reads.read_trending_languages(
            languages_df, call.options.date, call.options.limit
        )
    )


def _alerts(call: CommandContext) -> None:
    """List a day's alerts, most severe first."""
    alerts_df = call.warehouse.read(tables.ALERTS_DAILY)
    options = call.options
    _print_json_rows(
        reads.read_alerts(
            alerts_df, options.date, options.alert_type, options.severity, options.limit
        )
    )


def _summary(call: CommandContext) -> None:
    """Show a day's summary."""
    _print_json_rows(
        reads.read_summary(call.warehouse.read(tables.DAILY_SUMMARY), call.options.date)
    )


def _export(call: CommandContext) -> None:
    """Export one JSON document per computed day."""
    publish.export_days(call.warehouse, call.options.output, call.options.dates)


def _backfill(call: CommandContext) -> None:
    """Load all archive days into the raw table, resuming where an earlier backfill stopped."""
    extract.backfill_raw(call.warehouse, call.inputs.source, call.options.before)


def _repair(call: CommandContext) -> None:
    """Re-extract raw partitions with missing or duplicated data."""
    _print_json_rows(
        maintenance.repair_raw_days(
            call.warehouse, call.inputs.source, call.options.dates
        ).orderBy("event_date")
    )


def _compact(call: CommandContext) -> None:
    """Compact raw partitions into fewer files, clustered by repo."""
    maintenance.compact_raw_table(call.warehouse, call.options.dates)


def _merge_late(call: CommandContext) -> None:
    """Merge late-arriving events from later shards and recompute the affected scores and alerts."""
    daily.reprocess_late_events(
        call.warehouse,
        call.inputs,
        call.options.since,
        call.settings,
        call.options.run_time,
    )


def _relabel(call: CommandContext) -> None:
    """Apply the current language and license snapshots to all stored days without scanning events."""
    corrections.relabel_history(
        call.warehouse, call.inputs.languages, call.inputs.licenses, call.settings
    )


def _erase(call: CommandContext) -> None:
    """Permanently delete the given accounts' events and update all derived data."""
    accounts_df = call.spark.read.parquet(call.options.accounts)
    _print_json_rows(
        corrections.erase_accounts(
            call.warehouse, call.inputs, accounts_df, call.settings
        ).orderBy("event_date")
    )


def _audit(call: CommandContext) -> None:
    """Quarantine archive rows excluded from staging and reconcile row counts per shard."""
    _print_json_rows(
        maintenance.audit_source(call.warehouse, call.inputs.source).orderBy("shard")
    )


def _metadata(call: CommandContext) -> None:
    """Update current and historical repo languages and licenses from the change feed."""
    metadata.load_snapshots(call.warehouse, call.inputs)
    metadata.merge_changes(call.warehouse, call.inputs.table("repo_changes"))
    metadata.rebuild_history(call.warehouse, call.inputs)


def _reach(call: CommandContext) -> None:
    """Build cardinality sketches from staged events and show estimated distinct accounts per day and language."""
    warehouse = call.warehouse
    days = call.options.dates or call.warehouse.days(tables.STAGE_EVENTS)
    reach.store_sketches(
        warehouse, warehouse.read(tables.STAGE_EVENTS), call.inputs.languages, days
    )
    reach_df = reach.read_language_reach(warehouse).filter(
        F.col("event_date").isin(days)
    )
    _print_json_rows(reach_df.orderBy("event_date", "primary_language"))


def _ingest(call: CommandContext) -> None:
    """Incrementally ingest new hourly JSON files."""
    ingest.ingest_archive_files(call.warehouse, call.options.landing)


# Maps each stream name to its source reader and streaming job.
_STREAMS = {
    "archive-lines": (
        line_feed,
        lambda df, call: ingest.archive_lines(df, call.warehouse),
    ),
    "unique-events": (
        event_feed,
        lambda df, call: ingest.deduplicate_event_stream(df, call.warehouse),
    ),
    "activity": (
        event_feed,
        lambda df, call: live_trends.daily_activity(df, call.warehouse),
    ),
    "alerts": (
        event_feed,
        lambda df, call: live_trends.live_repo_alerts(
            df, call.warehouse, call.inputs, call.settings
        ),
    ),
    "crossings": (
        event_feed,
        lambda df, call: signals.threshold_crossings(df, call.warehouse, call.settings),
    ),
    "star-bursts": (
        event_feed,
        lambda df, call: signals.detect_star_bursts(df, call.warehouse),
    ),
    "language-hours": (
        event_feed,
        lambda df, call: signals.language_hours(
            df, call.warehouse, call.inputs.languages
        ),
    ),
}


def _stream(call: CommandContext) -> None:
    """Run a streaming job that updates a live table from new files in the landing directory."""
    options = call.options
    read_stream, job = _STREAMS[options.name]
    stream_df = read_stream(
        call.spark, options.landing, maxFilesPerTrigger=options.max_files
    )
    trigger = (
        {"processingTime": f"{options.every} seconds"}
        if options.every
        else {"availableNow": True}
    )
    with small_tasks(call.spark):
        job(stream_df, call).trigger(**trigger).start().awaitTermination()


def _train_bots(call: CommandContext) -> None:
    """Train and save a bot classifier, and show its holdout metrics."""
    training_result = bots.classify_accounts(
        call.inputs.staged, call.inputs.table("actor_labels"), call.options.model
    )
    print(json.dumps(training_result.quality))


def _score_bots(call: CommandContext) -> None:
    """Write each account's bot probability using a saved model."""
    bots.score_accounts(call.inputs.staged, call.options.model).write.parquet(
        call.options.output
    )


def _train_forecast(call: CommandContext) -> None:
    """Train and save a model that forecasts next-day event counts, and show its holdout error."""
    activity_df = call.inputs.stored_activity(forecast.COUNT_COLUMNS)
    training_result = forecast.forecast_next_day(
        activity_df, call.options.cutoff, call.options.model
    )
    print(json.dumps(training_result.quality))


def _forecast(call: CommandContext) -> None:
    """Write each trending repo's predicted next-day event count using a saved model."""
    activity_df = call.inputs.stored_activity(forecast.COUNT_COLUMNS)
    forecast.predict_next_day(activity_df, call.options.model).write.parquet(
        call.options.output
    )


def _queries(call: CommandContext) -> None:
    """List the built-in queries."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query)}")


def _query(call: CommandContext) -> None:
    """Run a built-in query over the input tables, and preview or save its result."""
    options = call.options
    query = QUERIES[call.options.name]
    parameters = {"day": options.date} if options.date else {}
    if parameters and "day" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} covers all days and takes no --date")
    result_df = query(call.spark, options.inputs, **parameters)
    if options.output:
        result_df.write.save(options.output, format=options.format)
    else:
        _print_json_rows(result_df.limit(options.preview))


def _print_json_rows(small_df: DataFrame) -> None:
    for (line,) in small_df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).collect():
        print(line)


_JOB_OPTIONS = INPUTS + WAREHOUSE
_TRAINING_OPTIONS = INPUTS + option(
    "--model", "new folder for the model", required=True, metavar="FOLDER"
)
_SCORING_OPTIONS = (
    INPUTS
    + option("--model", "folder of the model", required=True, metavar="FOLDER")
    + option("--output", "new folder for the result", required=True, metavar="FOLDER")
)

COMMANDS = {
    "setup": Command(_setup, WAREHOUSE),
    "extract": Command(
        _extract,
        _JOB_OPTIONS
        + DATE
        + option(
            "--append", "keep the rows already stored for the day", action="store_true"
        ),
    ),
    "rebuild": Command(_rebuild, _JOB_OPTIONS + SETTINGS),
    "compute": Command(_compute, WAREHOUSE + DATE + SETTINGS + RUN_TIME),
    "run": Command(
        _run,
        _JOB_OPTIONS
        + option(
            "--date", "UTC day, as YYYY-MM-DD (default: yesterday)", type=parse_day
        )
        + option(
            "--incremental",
            "recompute only what the day changes, also for a missed day",
            action="store_true",
        )
        + SETTINGS
        + RUN_TIME,
    ),
    "status": Command(_status, WAREHOUSE + DATES),
    "ledger": Command(
        _ledger,
        WAREHOUSE
        + option("--runs", "how many (default: %(default)s)", type=int, default=1),
    ),
    "events": Command(
        _events,
        option("repo", "the repo's exact name")
        + WAREHOUSE
        + option(
            "--tier",
            "the table to read (default: %(default)s)",
            choices=drilldown.TIERS,
            default="staging",
        )
        + option("--first", "first UTC day", type=parse_day, required=True)
        + option("--last", "last UTC day", type=parse_day, required=True)
        + option(
            "--output", "new folder for the events", required=True, metavar="FOLDER"
        ),
    ),
    "repos": Command(_repos, WAREHOUSE + DATE + listing_options(reads.REPOS)),
    "languages": Command(
        _languages, WAREHOUSE + DATE + listing_options(reads.LANGUAGES)
    ),
    "alerts": Command(_alerts, WAREHOUSE + DATE + listing_options(reads.ALERTS)),
    "summary": Command(_summary, WAREHOUSE + DATE),
    "export": Command(
        _export,
        WAREHOUSE + DATES + option("--output", "folder to publish in", required=True),
    ),
    "backfill": Command(
        _backfill,
        _JOB_OPTIONS
        + option("--before", "load only the days before this one", type=parse_day),
    ),
    "repair": Command(_repair, _JOB_OPTIONS + DATES),
    "compact": Command(_compact, WAREHOUSE + DATES),
    "merge-late": Command(
        _merge_late,
        _JOB_OPTIONS
        + option("--since", "leave earlier days alone", type=parse_day)
        + SETTINGS
        + RUN_TIME,
    ),
    "relabel": Command(_relabel, _JOB_OPTIONS + SETTINGS),
    "erase": Command(
        _erase,
        _JOB_OPTIONS
        + option("--accounts", "Parquet table of actor_login", required=True)
        + SETTINGS,
    ),
    "audit": Command(_audit, _JOB_OPTIONS),
    "metadata": Command(_metadata, _JOB_OPTIONS),
    "reach": Command(_reach, _JOB_OPTIONS + DATES),
    "ingest": Command(_ingest, WAREHOUSE + LANDING),
    "stream": Command(
        _stream,
        option("name", "the live table to keep", choices=_STREAMS)
        + WAREHOUSE
        + LANDING
        + option(
            "--inputs",
            "where the metadata snapshots are, for the streams that label repos",
            metavar="LOCATION",
        )
        + option(
            "--every",
            "keep running, with a batch this often (default: catch up)",
            type=int,
            metavar="SECONDS",
        )
        + option(
            "--max-files",
            "most files per batch (default: %(default)s)",
            type=int,
            default=1000,
        )
        + SETTINGS,
    ),
    "train-bots": Command(_train_bots, _TRAINING_OPTIONS),
    "score-bots": Command(_score_bots, _SCORING_OPTIONS),
    "train-forecast": Command(
        _train_forecast,
        _TRAINING_OPTIONS
        + option("--cutoff", "first day to hold out", type=parse_day, required=True),
    ),
    "forecast": Command(_forecast, _SCORING_OPTIONS),
    "queries": Command(_queries, []),
    "query": Command(
        _query,
        option(
            "name", "one of those that 'queries' lists", choices=QUERIES, metavar="NAME"
        )
        + INPUTS
        + option("--date", "UTC day, for a query about one day", type=parse_day)
        + option("--output", "new folder for the whole result", metavar="FOLDER")
        + option(
            "--format",
            "its format (default: %(default)s)",
            choices=["parquet", "orc", "json"],
            default="parquet",
        )
        + option(
            "--preview",
            "rows to print without --output (default: %(default)s)",
            type=int,
            default=20,
        ),
    ),
}
