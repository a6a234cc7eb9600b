"""Command-line interface. See `python -m zonewatt <command> --help`."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from zonewatt.commands import COMMANDS, OPTIONS
from zonewatt.deployment import (
    LOCATIONS,
    ConfigurationError,
    Deployment,
    read_locations,
)
from zonewatt.session import build_session


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per `COMMANDS` entry, including its location flags and options."""
    parser = ArgumentParser(
        prog="zonewatt", description="Spark jobs for electricity-grid snapshots."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.add_argument(
            "--config", help="TOML file that sets the locations not given as flags"
        )
        for argument in command.arguments:
            if argument in LOCATIONS:
                subparser.add_argument(f"--{argument}", help=LOCATIONS[argument])
            else:
                subparser.add_argument(argument, **OPTIONS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and await any streaming queries it starts. A failed query fails the process."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zonewatt").setLevel(logging.INFO)
    overrides = {
        name: value for name, value in vars(args).items() if name in LOCATIONS and value
    }
    try:
        locations = (read_locations(args.config) if args.config else {}) | overrides
        spark = build_session(f"zonewatt {args.command}")
        COMMANDS[args.command].run(Deployment(spark, locations), args)
    except ConfigurationError as error:
        parser.error(str(error))
    if not getattr(args, "until_drained", True):
        spark.streams.awaitAnyTermination()
