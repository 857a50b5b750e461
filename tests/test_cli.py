"""End-to-end CLI tests, from argument parsing to JSON output."""

import json
import uuid

import pytest

from tests.builders import at, make_event, write_inputs
from tests.compare import collect_values
from upswell.cli import main
from upswell.cli.commands import COMMANDS
from upswell.queries.catalogue import QUERIES


@pytest.fixture
def inputs(spark, tmp_path):
    events = [
        make_event(at(day_num), actor=f"user{n}")
        for day_num, count in enumerate([2, 3, 30], 1)
        for n in range(count)
    ]
    languages = [("ada/engine", [("Go", 1)])]
    late_event = make_event(at(3), arrived=at(4))
    return write_inputs(
        tmp_path / "inputs",
        source_events=[*events, late_event],
        repo_languages=languages,
    )


@pytest.fixture
def upswell(inputs, tmp_path, capsys):
    """Return a CLI runner that passes shared options via an argument file and parses the JSON output."""
    prefix = f"cli_{uuid.uuid4().hex}"
    options = {
        "--inputs": [inputs],
        "--warehouse": [str(tmp_path / "warehouse")],
        "--namespaces": [f"{prefix}_{tier}" for tier in ("raw", "staging", "mart")],
        "--min-events": ["2"],
    }

    def run(command, *args):
        file_args = [
            arg
            for flag, _ in COMMANDS[command].options
            if flag in options
            for arg in (flag, *options[flag])
        ]
        (tmp_path / "arguments").write_text("\n".join(file_args))
        main([command, *args, f"@{tmp_path / 'arguments'}"])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_pipeline_runs_end_to_end_from_empty_warehouse(upswell, tmp_path):
    date_args = ["--date", "2025-01-03"]
    upswell("setup")
    upswell("backfill", "--before", "2025-01-03")
    upswell("run", *date_args, "--run-time", "2025-01-04T03:00+01:00")
    assert [
        row["repo_name"] for row in upswell("repos", *date_args, "--language", "Go")
    ] == ["ada/engine"]
    assert [
        row["events_today_total"]
        for row in upswell("languages", *date_args, "--limit", "1")
    ] == [30]
    assert [
        row["entity"]
        for row in upswell("alerts", *date_args, "--alert-type", "language")
    ] == ["Go"]
    assert upswell("summary", *date_args)[0]["created_at"] == "2025-01-04 02:00:00+00"
    assert [row["step"] for row in upswell("ledger")] == [
        "extract",
        *["transform"] * 6,
        "compute",
        "compute",
    ]
    upswell("merge-late", "--since", "2025-01-03")
    upswell("compute", *date_args, "--max-language-alerts", "0")
    upswell("export", "--output", str(tmp_path / "site"))
    [document] = [
        json.loads(path.read_text())
        for path in tmp_path.glob("site/event_date=2025-01-03/*.json")
    ]
    assert [
        (alert["entity"], alert["events_today"]) for alert in document["alerts"]
    ] == [("ada/engine", 31)]


def test_maintenance_commands(spark, upswell, tmp_path):
    for _ in range(2):
        upswell("extract", "--date", "2025-01-01", "--append")
    assert [
        row["action"]
        for row in upswell("repair", "--dates", "2025-01-01", "2025-01-02")
    ] == ["reload", "load"]
    upswell("compact")
    upswell("rebuild")
    upswell("metadata")
    assert [(row["raw_rows"], row["enriched_rows"]) for row in upswell("status")] == [
        (2, 1),
        (3, 1),
    ]
    assert [row["actors_14d"] for row in upswell("reach")] == [2, 3]
    assert [row["other_day"] for row in upswell("audit")] == [0, 0, 0, 1]
    upswell("relabel")
    spark.sql("SELECT 'user2' AS actor_login").write.parquet(f"{tmp_path}/accounts")
    assert upswell("erase", "--accounts", f"{tmp_path}/accounts") == [
        {"event_date": "2025-01-02", "erased_rows": 1}
    ]
    upswell(
        "events",
        "ada/engine",
        "--first",
        "2025-01-02",
        "--last",
        "2025-01-09",
        "--output",
        f"{tmp_path}/events",
    )
    assert sorted(
        collect_values(spark.read.parquet(f"{tmp_path}/events"), "actor_login")
    ) == ["user0", "user1"]


@pytest.mark.parametrize(
    ("name", "table", "days"),
    [
        ("alerts", "live_repo_alerts", 1),
        ("crossings", "threshold_crossings", 3),
        ("language-hours", "language_hours", 3),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, upswell, inputs, tmp_path, name, table, days
):
    spark.read.parquet(f"{inputs}/source_events.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    upswell("stream", name, "--landing", str(tmp_path / "landing"))
    partitions = sorted(
        path.name for path in tmp_path.glob(f"warehouse/*_mart/{table}/event_date=*")
    )
    assert (len(partitions), partitions[-1]) == (days, "event_date=2025-01-03")


def test_query_previews_or_writes_results(spark, upswell, tmp_path):
    histogram = upswell("query", "event_type_histogram", "--date", "2025-01-02")
    assert histogram == [{"place": 1, "type": "PushEvent", "events": 3}]
    assert len(upswell("query", "stage_events", "--preview", "4")) == 4
    upswell("query", "stage_events", "--output", str(tmp_path / "result"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == 35


@pytest.mark.parametrize(
    ("training", "scoring", "column"),
    [
        (["train-bots"], "score-bots", "bot_probability"),
        (["train-forecast", "--cutoff", "2025-09-29"], "forecast", "predicted_next"),
    ],
)
def test_scoring_loads_saved_model(
    spark, odd_dir, tmp_path, capsys, training, scoring, column
):
    common_args = ["--inputs", odd_dir, "--model", str(tmp_path / "model")]
    main([*training, *common_args])
    assert None not in json.loads(capsys.readouterr().out).values()
    main([scoring, *common_args, "--output", str(tmp_path / "scores")])
    assert (
        len(set(collect_values(spark.read.parquet(str(tmp_path / "scores")), column)))
        > 10
    )


def test_queries_command_lists_one_query_per_line(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["extract", "--date", "2025-02-30"],
        ["repos", "--date", "2025-01-01", "--limit", "201"],
        ["rebuild", "--lookback-days", "0"],
        ["query", "no_such_query"],
        ["query", "repo_dim", "--date", "2025-01-01"],
    ],
)
def test_invalid_arguments_exit_before_writing(upswell, tmp_path, arguments):
    with pytest.raises(SystemExit):
        upswell(*arguments)
    assert not (tmp_path / "warehouse").exists()
