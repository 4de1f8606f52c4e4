"""Command-line interface: `ardoise <command> <home folder> [options]`.

Job metrics are printed as one line of JSON. DataFrame results are displayed, or written as Parquet with `--output`.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ardoise.cli.commands import COMMANDS
from ardoise.cli.context import Context
from ardoise.plans.serving import PAGE_SIZE
from ardoise.queries import discover_queries
from ardoise.session import log
from ardoise.sources.scratch import scratch_scope


def build_parser() -> ArgumentParser:
    parser_kwargs = {"formatter_class": RawDescriptionHelpFormatter}
    parser = ArgumentParser(prog="ardoise", description=__doc__, **parser_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the queries that `query` runs.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=inspect.getdoc(handler),
            **parser_kwargs,
        )
        subparser.add_argument("home", help="the folder of input tables")
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name:34}{_get_docstring_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    context = Context(
        options.pop("home"), options.pop("raw", None), options.pop("store", None)
    )
    output_path = options.pop("output", None)
    handler, _ = COMMANDS[command]
    with scratch_scope():
        result = handler(context, **options)
        if not isinstance(result, DataFrame):
            print(json.dumps(result))
        elif output_path:
            result.write.parquet(output_path)
        else:
            result.show(PAGE_SIZE, truncate=80)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
