"""Command-line interface generated from the function signatures in :mod:`tallymill.commands`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill import commands
from tallymill.session import start_session
from tallymill.sources.scratch import temporary_scratch

_SHOW_MAX_ROWS = 50
_SHOW_TRUNCATE_CHARS = 80


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``commands``."""
    parser = argparse.ArgumentParser("tallymill", description="Run one Spark job.")
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, function in vars(commands).items():
        if (
            not name.startswith("_")
            and getattr(function, "__module__", None) == commands.__name__
        ):
            summary = inspect.getdoc(function)
            subparser = subparsers.add_parser(name.replace("_", "-"), help=summary)
            subparser.description = summary
            subparser.set_defaults(run=function)
            _spark, *parameters = inspect.signature(function).parameters.values()
            for parameter in parameters:
                _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    command = arguments.pop("run")
    spark = SparkSession.getActiveSession() or start_session(
        f"tallymill {command.__name__}"
    )
    with temporary_scratch():
        result = command(spark, **arguments)
        if result is not None:
            result.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_CHARS)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, type=parameter.annotation)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = "default: %(default)s" if parameter.default else None
        parser.add_argument(
            option, type=parameter.annotation, default=parameter.default, help=help_text
        )
