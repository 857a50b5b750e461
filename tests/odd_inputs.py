"""Small, deliberately dirty input tables. All names, payloads and malformed strings are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta
from itertools import pairwise, product
from random import Random

from tests.builders import make_event
from upswell.settings import COUNTED_EVENT_TYPES

# The history has gaps and starts before the lookback window of its latest dates.
DAYS = [
    datetime(2025, 9, 15, tzinfo=UTC) + timedelta(days=offset)
    for offset in (0, 1, 2, 3, 8, 13, 14, 15, 16, 17)
]

HOT_REPO, HOT_ACTOR = "hot/repo", "sweeper[bot]"
BUSY_REPOS = [
    "ada/engine",
    "ADA/ENGINE",
    "ada/loom",
    'zoë/"naïve"',
    "😀/smile",
    "￮/ring",
    "",
]
QUIET_REPOS = [
    " ada/engine ",
    "/",
    "no-slash",
    "o'neil/it's",
    *[f"quiet/{i}" for i in range(30)],
]
ACTORS = ["", "Ünal", "shouter[BOT]", *[f"user{i}" for i in range(150)]]
TYPES = [*COUNTED_EVENT_TYPES.values(), "WatchEvent", "CreateEvent", "pushevent", None]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    '[{"size": 1}]',
    '{"size": 3, "action": "ope',
    '{"size": 3} and more',
    '{"size": "3", "action": 7, "number": "1"}',
    '{"size": -1, "action": null, "forkee": "ada/engine"}',
    '{"size": 1000000001, "forkee": {"full_name": 12}}',
    '{"pull_request": 5, "size": 2, "action": "closed", "number": 1}',
    '{"pull_request": {"merged": "true"}, "size": 1.5, "action": "closed", "number": 2}',
    '{"\\u0073ize": 4, "Action": "opened"}',
]

LANGUAGE_LISTS = [
    None,
    [],
    [("Quillet", 10)],
    [("Quillet", 7), ("Moss", 3), ("Moss", 2)],
    [("Quillet", 5), ("Moss", 5)],
    [("Zinc", None), ("Ärm", 0)],
    [(None, 9), ("Moss", 1)],
    [("", 4)],
]
LICENSES = ["mit", "MIT", "gpl", "", None]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    repo_names = [
        HOT_REPO,
        "twin/a",
        "twin/b",
        "old/name",
        None,
        *BUSY_REPOS,
        *QUIET_REPOS[:9],
        "never/active",
    ]
    return {
        "source_events": _inject_delivery_faults(rng, _make_skewed_events(rng))
        + _make_scenario_events(),
        "archive_lines": _make_archive_lines(),
        "repo_languages": [("old/name", [("Moss", 1)])]
        + [(rng.choice(repo_names), rng.choice(LANGUAGE_LISTS)) for _ in range(30)],
        "repo_licenses": [
            (rng.choice(repo_names), rng.choice(LICENSES)) for _ in range(30)
        ],
        "repo_changes": _make_changes(rng),
        "actor_labels": [
            (rng.choice(ACTORS), rng.choice([True, False, False, None]))
            for _ in range(90)
        ],
        "read_requests": _make_requests(rng),
        "extract_runs": [
            (run_id, rng.choice(DAYS).date(), DAYS[0], rng.choice(["ok", "ok", "OK"]))
            for run_id in range(14)
        ],
        "settings_profiles": [
            {"profile": "standard"},
            ("eager", 3, 1, 0.5, 1.0, 2000),
            ("tight", 30, 20, None, 1e9, 1),
            ("no_lookback", 0, 0, None, None, None),
            ("muted", None, None, None, None, -1),
        ],
    }


def _make_skewed_events(rng: Random) -> list[dict]:
    """Generate skewed events, with one hot repo and one hot actor each accounting for about a third."""
    repos = [HOT_REPO, *BUSY_REPOS, *QUIET_REPOS]
    events = []
    for day_start in DAYS:
        weights = [rng.choice([1, 6, 8, 20]) for _ in BUSY_REPOS] + [0.1] * len(
            QUIET_REPOS
        )
        for repo in rng.choices(
            repos, [sum(weights) / 2, *weights], k=rng.randrange(500, 900)
        ):
            actor = HOT_ACTOR if rng.random() < 1 / 3 else rng.choice(ACTORS)
            event_type = rng.choice(TYPES)
            row = make_event(
                day_start + timedelta(seconds=rng.randrange(86400)),
                repo,
                actor,
                event_type,
            )
            row["repo"]["id"] = repos.index(repo) if rng.random() < 0.98 else None
            events.append({**row, "payload": _make_payload(rng, event_type)})
    return events


def _make_payload(rng: Random, event_type: str | None) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_PAYLOADS)
    action = rng.choice(["opened", "closed", "reopened"])
    merged = rng.random() < 0.5
    payloads_by_type = {
        "PushEvent": {"ref": "main", "size": rng.randrange(5)},
        "PullRequestEvent": {
            "action": action,
            "number": rng.randrange(25),
            "pull_request": {"merged": merged},
        },
        "ForkEvent": {"forkee": {"full_name": f"quiet/{rng.randrange(300)}"}},
    }
    return json.dumps(payloads_by_type.get(event_type, {"action": action}))


def _inject_delivery_faults(rng: Random, events: list[dict]) -> list[dict]:
    """Inject null fields, bad timestamps, invalid shards, and late-arriving or duplicate events."""
    faults = [
        {"created_at": None},
        {"created_at": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)},
        {"created_at": datetime(2099, 1, 1, tzinfo=UTC)},
        {"repo": None},
        {"repo": {"id": 1}},
        {"actor": None},
        {"actor": {}},
        {"shard": "20250931"},
        {"shard": "latest"},
    ]
    delivered_events = []
    for row in events:
        arrival_hour = row["archive_hour"] + timedelta(
            hours=rng.choice([0, 1, 24, 72, 73, 14 * 24, 15 * 24])
        )
        late_row = {
            **row,
            "archive_hour": arrival_hour,
            "shard": f"{arrival_hour:%Y%m%d}",
        }
        outcomes = [
            [row],
            [row, late_row],
            [late_row],
            [late_row, late_row],
            [{**row, **rng.choice(faults)}],
        ]
        delivered_events += rng.choices(outcomes, [90, 3, 3, 1, 3])[0]
    return delivered_events


def _make_scenario_events() -> list[dict]:
    """Generate flat and tied series, cold starts, a rename, fork chains and cycles, and two linked star rings."""

    def make_burst(
        day_index: int, repo: str, n_events: int, repo_id: int
    ) -> list[dict]:
        rows = [
            make_event(DAYS[day_index] + timedelta(seconds=n // 2), actor=f"fan{n % 7}")
            for n in range(n_events)
        ]
        return [{**row, "repo": {"id": repo_id, "name": repo}} for row in rows]

    events = (
        make_burst(0, "back/again", 3, 100)
        + make_burst(8, "back/again", 60, 100)
        + make_burst(9, "back/again", 55, 100)
    )
    for day_index in range(len(DAYS)):
        events += make_burst(day_index, "cron/flat", 50, 101)
        events += make_burst(day_index, "twin/a", 5 + day_index**2, 102) + make_burst(
            day_index, "twin/b", 5 + day_index**2, 103
        )
        events += make_burst(
            day_index, "old/name" if day_index < 6 else "new/name", 48 + day_index, 104
        )
    for chain in (
        ["twin/a", *"bcdefghij", "twin/b"],
        ["loop/1", "loop/2", "loop/1", "loop/tail"],
        ["self/a"] * 2,
    ):
        for parent, fork in pairwise(chain):
            payload = json.dumps({"forkee": {"full_name": fork}})
            events.append(
                make_event(DAYS[1], parent, "forker", "ForkEvent", payload=payload)
            )
    for seller, repo in product(range(14), range(4)):
        starred_at = DAYS[2] + timedelta(seconds=seller * 200 - 900)
        events.append(
            make_event(
                starred_at, f"bought/{repo}", f"seller{seller * 5 % 14}", "WatchEvent"
            )
        )
    return events


def _make_archive_lines() -> list[tuple]:
    base_event = {
        "id": "1",
        "type": "PushEvent",
        "actor": {"login": "zoë"},
        "repo": {"id": 1, "name": "ada/engine"},
    }
    timestamps = [
        "2025-10-06T01:02:03Z",
        "2025-10-06T23:30:00-02:00",
        "2025-02-30T00:00:00Z",
        "2025-10-06 01:02:03",
        None,
    ]
    overrides = [
        {},
        {"actor": "zoë"},
        {"repo": None},
        {"payload": {"size": 1}, "extra": [1]},
    ]
    lines = [
        json.dumps({**base_event, **override, "created_at": ts})
        for ts, override in product(timestamps, overrides)
    ]
    lines += [
        "",
        "   ",
        "\t",
        "not JSON",
        "[]",
        "null",
        lines[0],
        lines[0][:-3],
        lines[0] + "}",
    ]
    return [
        (line_number, f"2025-10-06-{line_number % 3}.json", line)
        for line_number, line in enumerate(lines)
    ]


def _make_changes(rng: Random) -> list[tuple]:
    changes = [
        (
            change_id,
            rng.choice([HOT_REPO] * 4 + BUSY_REPOS + ["never/seen"]),
            rng.choice(DAYS) + timedelta(seconds=rng.choice([0, 0, 43200, 86399])),
            rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            rng.choice(LANGUAGE_LISTS[:4]),
            rng.choice(["mit", None]),
        )
        for change_id in range(150)
    ]
    return changes + changes[::9]


def _make_requests(rng: Random) -> list[tuple]:
    field_choices = [
        ["repos", "repos", "languages", "alerts", "alerts", "summary", "Repos"],
        ["2025-10-01"] * 6
        + [
            "2025-09-18",
            "2025-10-03",
            "2024-01-01",
            "2025-02-30",
            "2025-10-1",
            "",
            None,
        ],
        [None, None, "Quillet", "Unknown", "quillet", "", "' OR true --"],
        [None, None, "repo", "language", " repo"],
        [None, None, "high", "low", "HIGH"],
        [None] * 5
        + [
            "1",
            "003",
            "200",
            "201",
            "500",
            "501",
            "0",
            "-1",
            "+2",
            "2.0",
            "",
            "2\n",
            "٣",
            "9" * 30,
        ],
    ]
    return [
        (request_id, DAYS[-1], *map(rng.choice, field_choices))
        for request_id in range(600)
    ]
