"""Command-line interface: ``python -m chartwright <query> <data folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from chartwright.plans.end_to_end import chart_from_files, update_from_files
from chartwright.queries.registry import all_queries
from chartwright.session import build_session, local_settings

PARSERS = {date: date.fromisoformat, int: int}


def main(argv: Sequence[str] | None = None) -> None:
    queries = (*all_queries().values(), chart_from_files, update_from_files)
    run_command(
        argparse.ArgumentParser(
            prog="chartwright", description="Run a chart job or report."
        ),
        queries,
        argv,
    )


def run_command(
    parser: argparse.ArgumentParser,
    queries: Iterable[Callable],
    argv: Sequence[str] | None,
) -> None:
    """Register each query as a subcommand, run the selected one, and print or save its result."""
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in queries:
        summary = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                query.__name__, help=summary, description=inspect.getdoc(query)
            ),
            query,
        )

    args = vars(parser.parse_args(argv))
    query, cores, num_rows, output_path = (
        args.pop(name) for name in ("query", "local", "show", "save")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chartwright").setLevel(logging.INFO)
    result_df = query(build_session(local_settings(cores) if cores else None), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _add_arguments(subparser: argparse.ArgumentParser, query: Callable) -> None:
    """Add a CLI argument for each query parameter: positional if it has no default, otherwise an option.

    On the command line, ``today`` defaults to the current date.
    """
    _, *parameters = inspect.signature(query).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = PARSERS.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        elif parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            default = date.today() if parameter.name == "today" else parameter.default
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    subparser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder instead",
    )
    subparser.set_defaults(query=query)
