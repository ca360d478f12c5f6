"""Run one report or job of the library by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerhound.queries import (
    alerting,
    analysis,
    audits,
    behaviour,
    customers,
    estimates,
    graph,
    learning,
    loading,
    network,
    reports,
    streams,
)
from ledgerhound.session import build_session
from ledgerhound.sources.scratch import temporary_scratch

QUERY_MODULES = (
    alerting,
    reports,
    loading,
    customers,
    graph,
    audits,
    analysis,
    behaviour,
    network,
    streams,
    estimates,
    learning,
)

# Argument type and help text for each optional query parameter.
_OPTIONS = {
    "output_dir": (str, "the warehouse to write to, or to carry on from"),
    "run_time": (
        datetime.fromisoformat,
        "the time that new rows are stamped with; by default now",
    ),
    "seed": (int, "the seed of all random draws"),
    "cutoff": (
        datetime.fromisoformat,
        "only what happened before this time is learned from",
    ),
    "first_day": (date.fromisoformat, "the first day to forecast"),
    "batches": (int, "the number of batches in which the feed is applied"),
    "files_per_batch": (int, "the most feed files in one batch"),
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all report and job functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and an option for each query parameter."""
    parser = argparse.ArgumentParser(prog="ledgerhound", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in get_query_registry().items():
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with the input tables, or the output of earlier jobs",
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            arg_type, description = _OPTIONS[parameter.name]
            default = (
                datetime.now() if parameter.name == "run_time" else parameter.default
            )
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.name == "output_dir"
            subparser.add_argument(
                flag,
                type=arg_type,
                default=default,
                required=required,
                help=description,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    query = get_query_registry()[options.pop("query")]
    save_to = options.pop("save_to")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        result_df = query(spark, **options)
        if save_to:
            result_df.write.parquet(save_to)
        else:
            result_df.show(num_rows, truncate=False)
