"""Command-line interface: one subcommand per job, with the job's arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import (
    audiences,
    behaviour,
    dashboard,
    estimates,
    growth,
    incremental,
    ingestion,
    learning,
    maintenance,
    monitoring,
    publishing,
    streams,
    tracing,
)
from starloom.plans.building import ChecksFailedError
from starloom.session import build_session
from starloom.sources.scratch import scratch_cleared_afterwards

log = logging.getLogger(__name__)

JOB_MODULES = (
    ingestion,
    publishing,
    dashboard,
    tracing,
    monitoring,
    incremental,
    growth,
    audiences,
    behaviour,
    estimates,
    learning,
    streams,
    maintenance,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser whose subcommands and options mirror the jobs' names and signatures."""
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder instead of showing it",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the selected job and return the exit status."""
    arguments = dict(vars(options))
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    try:
        result = job(spark, **arguments)
    except ChecksFailedError as error:
        log.error("%s", error)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
    return 0


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Parse the command line, run one job in its own Spark session and clean up its scratch data."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    with build_session() as spark, scratch_cleared_afterwards(spark):
        return run(spark, options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type = next(
        (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
        parameter.annotation,
    )
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    converter = date.fromisoformat if option_type is date else option_type
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )
