"""Command-line interface: one subcommand per scheduled job, plus ``query`` to run queries on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagereel.cli.commands import COMMANDS
from pagereel.registry import all_queries, parameters
from pagereel.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagereel", description="Spark jobs for a paged JSON movie catalogue."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
    subparsers.add_parser("queries", help="List the queries that 'query' can run.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
            for parameter, default in parameters(query).items():
                print(f"{'':34}--set {parameter} '{default}'")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagereel").setLevel(logging.INFO)
    try:
        COMMANDS[args.command].run(
            SparkSession.getActiveSession() or build_session(), args
        )
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog} {args.command}: {error}\n")
