"""Command-line interface. Each job is a subcommand that a scheduler can run as a single task."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from landfall.cli import checks, deliveries, loads, models, reports, streams
from landfall.session import create_session

log = logging.getLogger("landfall")

COMMANDS = [
    command
    for module in (deliveries, loads, checks, reports, models, streams)
    for command in module.COMMANDS
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landfall", description="Load, check and report on visitor-arrival records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a check fails or an input or output is invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command.run(create_session(f"landfall {args.command.name}"), args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
