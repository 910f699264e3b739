"""Command-line interface with one subcommand per job. Paths may be on any Hadoop file system."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from paysieve import catalog
from paysieve.cli import batch, streams
from paysieve.cli.options import OPTIONS, Command
from paysieve.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="paysieve", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    subcommands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    members = [*vars(batch).values(), *vars(streams).values()]
    for command, options in (
        member for member in members if isinstance(member, Command)
    ):
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand and return the process exit code."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:30}{query.__doc__}"
                for name, query in catalog.get_all_queries().items()
            )
        )
        return 0
    logging.basicConfig(level=logging.WARNING)
    return args.command(build_session(), args) or 0
