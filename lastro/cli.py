"""Command-line interface: `python -m lastro COMMAND`, or `spark-submit lastro/__main__.py COMMAND` on a cluster."""

from __future__ import annotations

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date

from lastro.commands import COMMANDS, STREAMS, Command
from lastro.operators.quality import ConstraintViolation
from lastro.plans.star.reports import REPORT_ATTRIBUTES
from lastro.queries import discover_queries, get_query_parameters
from lastro.schemas.feeds import FEEDS_BY_NAME
from lastro.schemas.inputs import STAGED_TABLES
from lastro.schemas.star import ADDRESS_HISTORY
from lastro.session import build_session
from lastro.sinks.table import CSV_OPTIONS
from lastro.warehouse import Warehouse

MAX_DISPLAY_ROWS = 40

ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "load": {"choices": list(STREAMS)},
    "feed": {"choices": list(FEEDS_BY_NAME)},
    "statement": {"help": "the SQL text"},
}

OPTIONS = {
    "data": {"help": "the input tables: a folder, a warehouse or a jdbc: address"},
    "warehouse": {"help": "the root folder of the warehouse"},
    "folder": {"help": "a folder of files, with any subfolders"},
    "base": {
        "help": "the address that the API's services lie under, or a folder of kept replies"
    },
    "feeds": {"nargs": "+", "choices": list(FEEDS_BY_NAME), "help": "default: all"},
    "tables": {
        "nargs": "+",
        "choices": [spec.name for spec in (*STAGED_TABLES, ADDRESS_HISTORY.table)],
        "help": "default: all but the dimension; tables that the warehouse has are kept",
    },
    "as_of": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the days of the registry snapshots to ask for",
    },
    "row_cap": {
        "type": int,
        "help": "the most records to take of one feed and day; default: all",
    },
    "first_day": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "last_day": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "branches": {"action": "store_true", "help": "load branch addresses as well"},
    "full": {
        "action": "store_true",
        "help": "read all of staging, not only the rows from the mark on",
    },
    "label": {"help": "the name of the build, such as its date"},
    "params": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "other values for the parameters listed below",
    },
    "by": {"nargs": "+", "choices": REPORT_ATTRIBUTES},
    "files": {
        "type": int,
        "help": "the most files of each table to take in one batch; default: all that are new",
    },
    "every": {
        "help": "keep running at an interval such as '5 minutes'; default: take what is there and end"
    },
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per registered command."""
    parser = ArgumentParser(
        prog="lastro",
        description="Load, check and query a warehouse of financial institutions.",
    )
    parser.add_argument(
        "--master",
        help="the Spark master; default: that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_parameters(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    _add_query_list_epilog(subparsers.choices["query"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to `--output` or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    output = options.pop("output", None)
    file_format = options.pop("format", None)
    if "warehouse" in options:
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    try:
        result = COMMANDS[options.pop("command")](spark, **options)
    except (ConstraintViolation, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"lastro: {error}") from error
    if output:
        result.write.save(
            output, file_format, **(CSV_OPTIONS if file_format == "csv" else {})
        )
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_query_list_epilog(parser: ArgumentParser) -> None:
    lines = ["queries:"]
    for name, query in sorted(discover_queries().items()):
        defaults = (
            f"[{parameter}={value}]"
            for parameter, value in get_query_parameters(query).items()
        )
        lines += [
            f"  {' '.join([name, *defaults])}",
            f"      {query.__doc__.splitlines()[0]}",
        ]
    parser.formatter_class, parser.epilog = RawDescriptionHelpFormatter, "\n".join(
        lines
    )


def _add_parameters(parser: ArgumentParser, command: Command) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        if name in ARGUMENTS:
            parser.add_argument(name, **ARGUMENTS[name])
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=SUPPRESS,
                **OPTIONS[name],
            )
    if signature.return_annotation == "DataFrame":
        parser.add_argument(
            "--output",
            help="a new folder for the whole result; default: show its first rows",
        )
        parser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
