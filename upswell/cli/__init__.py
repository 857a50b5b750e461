"""The ``upswell`` CLI. Writes results to stdout as JSON Lines and logs progress to stderr."""

import logging
from collections.abc import Sequence

from upswell.cli.arguments import parse_arguments
from upswell.cli.commands import COMMANDS, CommandContext
from upswell.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, validating its arguments before starting Spark."""
    arguments = parse_arguments(COMMANDS, argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("upswell").setLevel(logging.INFO)
    with scratch_scope():
        arguments.handler(CommandContext(arguments))
