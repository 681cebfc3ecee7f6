"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gridtally.plans import (
    batch,
    faults,
    grid_load,
    households,
    live,
    load_models,
    loading,
    peak_model,
    quality,
    reports,
    revisions,
    synthetic,
)
from gridtally.session import build_session
from gridtally.sources import workspace

_PLAN_MODULES = (
    batch,
    loading,
    revisions,
    quality,
    reports,
    grid_load,
    faults,
    households,
    peak_model,
    load_models,
    live,
    synthetic,
)


def jobs(
    plans: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` that take ``spark`` first, keyed by name."""
    return {
        name: function
        for module in plans
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help="default: %(default)s"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser(
    plans: Sequence[ModuleType] = _PLAN_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gridtally", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(plans).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, plans: Sequence[ModuleType] = _PLAN_MODULES
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(plans).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show()
    finally:
        workspace.cleanup_scratch(spark)
