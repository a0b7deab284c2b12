"""Command-line interface. Each job is a subcommand that can be scheduled or run manually."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from shelfrank.cli import analyses, answers, commands
from shelfrank.cli.options import OPTIONS
from shelfrank.errors import InputError
from shelfrank.plans.scratch import discard_scratch
from shelfrank.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter.

    Parameters without a default become required options.
    """
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*commands.COMMANDS, *answers.COMMANDS, *analyses.COMMANDS):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.pop("command")(spark, **args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        discard_scratch(spark)
    return 0
