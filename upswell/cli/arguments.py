"""Shared CLI option definitions and argument parsing."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import datetime
from typing import Any

from upswell.days import parse_day
from upswell.operators.reads import ListEndpoint
from upswell.settings import TrendSettings
from upswell.sources.warehouse import Namespaces

Options = list[tuple[str, dict[str, Any]]]


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and options. The handler's docstring is used as the help text."""

    handler: Callable[..., None]
    options: Options


def option(name: str, help: str, **kwargs: Any) -> Options:
    """Define an option as a single-item list, so options can be concatenated with ``+``.

    ``kwargs`` are passed to ``ArgumentParser.add_argument``.
    """
    return [(name, {"help": help, **kwargs})]


def listing_options(endpoint: ListEndpoint) -> Options:
    """Build the ``--limit`` and filter options for a list endpoint."""
    options = option(
        "--limit",
        f"most rows to list, up to {endpoint.max_limit} (default: %(default)s)",
        type=int,
        default=endpoint.default_limit,
        choices=range(1, endpoint.max_limit + 1),
        metavar="ROWS",
    )
    for parameter, column in endpoint.filters.items():
        options += option(
            _to_flag(parameter), f"list only rows with exactly this {column}"
        )
    return options


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _setting_option(name: str, help: str) -> Options:
    default = getattr(TrendSettings, name)
    return option(
        _to_flag(name),
        f"{help} (default: {default})",
        type=type(default),
        default=default,
    )


INPUTS = option(
    "--inputs",
    "folder of the input tables, or catalog:NAMESPACE",
    required=True,
    metavar="LOCATION",
)
WAREHOUSE = option(
    "--warehouse", "root folder of the warehouse", required=True, metavar="FOLDER"
) + option(
    "--namespaces",
    "catalog names of the three tiers",
    nargs=3,
    default=(),
    metavar=("RAW", "STAGING", "MART"),
)
LANDING = option(
    "--landing", "folder in which new files appear", required=True, metavar="FOLDER"
)
DATE = option("--date", "UTC day, as YYYY-MM-DD", type=parse_day, required=True)
DATES = option(
    "--dates",
    "UTC days, as YYYY-MM-DD (default: all)",
    type=parse_day,
    nargs="+",
    metavar="DATE",
)
RUN_TIME = option(
    "--run-time",
    "ISO time to stamp the results with (default: now)",
    type=datetime.fromisoformat,
)
SETTINGS = (
    _setting_option("lookback_days", "calendar days in a baseline")
    + _setting_option("min_events", "events that a repo needs on a day to be scored")
    + _setting_option("z_low", "least z-score that raises a repo alert")
    + _setting_option("growth_low", "least growth ratio that raises a repo alert")
    + _setting_option("max_repo_alerts", "most repo alerts per day")
    + _setting_option("max_language_alerts", "most language alerts per day")
    + _setting_option("top_count", "length of the lists of best repos and languages")
)


def parse_arguments(
    commands: Mapping[str, Command], argv: Sequence[str] | None
) -> Namespace:
    """Parse ``argv`` into the subcommand's options and ``handler``, plus validated ``settings`` and ``namespaces``."""
    parser = ArgumentParser(
        prog="upswell",
        description="Trend scores and alerts for the public events of a code-hosting site.",
        epilog="Arguments may be kept in a file, one per line, and given as @FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        help_text = inspect.getdoc(command.handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=command.handler)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    arguments = parser.parse_args(argv)
    setting_values = {
        field.name: getattr(arguments, field.name, field.default)
        for field in fields(TrendSettings)
    }
    try:
        arguments.settings = TrendSettings(**setting_values)
        arguments.namespaces = Namespaces(*getattr(arguments, "namespaces", ()))
    except ValueError as error:
        parser.error(str(error))
    return arguments
