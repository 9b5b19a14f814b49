"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loanloom import jobs
from loanloom.queries import (
    analytics,
    models,
    other_datasets,
    preparation,
    profiling,
    updates,
)
from loanloom.session import build_session
from loanloom.sources.parquet import save_parquet

QUERY_MODULES = (preparation, analytics, profiling, other_datasets, updates, models)
SHOWN_ROWS = 20


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a data directory, saving the result if an output path is given."""
    result = get_public_functions(*QUERY_MODULES)[name](spark, data_dir)
    return save_parquet(result, output) if output else result


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Prepare and analyse tables."
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit supplies one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in get_public_functions(jobs).values():
        _add_command(subparsers, job)

    queries = get_public_functions(*QUERY_MODULES)
    command = _add_command(subparsers, query, positional="name")
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(query_fn)}"
        for name, query_fn in queries.items()
    )
    return parser


def _add_command(
    subparsers, job: Callable, positional: str | None = None
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=_get_docstring_summary(job),
        description=inspect.getdoc(job),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name not in ("spark", positional):
            _add_option(command, parameter)
    return command


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is inspect.Parameter.empty:
        command.add_argument(option, required=True)
    elif default is None:
        command.add_argument(option)
    elif isinstance(default, bool):
        command.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        command.add_argument(
            option, type=type(default), default=default, help=f"({default})"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    job = options.pop("job")
    master = options.pop("master")
    job(build_session(master), **options).show(SHOWN_ROWS, truncate=40)
