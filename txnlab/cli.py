"""Command-line interface: ``txnlab JOB DATA_DIR [options]`` runs one job and shows its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from txnlab.model.settings import FULL_RUN, QUICK_RUN, BoostingSettings
from txnlab.operators.tables import sort_rows
from txnlab.plans import (
    categories,
    distributions,
    enrichment,
    evaluation,
    exploration,
    features,
    fraud_rates,
    ingestion,
    modelling,
    profiling,
    stored_profile,
    validation,
)
from txnlab.session import build_session
from txnlab.streaming import landing

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    enrichment,
    exploration,
    categories,
    fraud_rates,
    distributions,
    profiling,
    stored_profile,
    features,
    validation,
    evaluation,
    modelling,
    landing,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in ``modules``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(function)["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for the job's extra parameters."""
    parser = argparse.ArgumentParser(
        prog="txnlab", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the inputs")
        subparser.add_argument(
            "--show", type=int, default=40, help="number of rows to print"
        )
        subparser.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
        )
        subparser.add_argument(
            "--descending", action="store_true", help="sort from high to low"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter, get_type_hints(job)[parameter.name])
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    flag = _format_flag(parameter.name)
    default = parameter.default
    if type_hint is BoostingSettings:
        group = parser.add_argument_group("model settings")
        group.add_argument(
            "--full-run", action="store_true", help="start from the long schedule"
        )
        for setting in fields(BoostingSettings):
            group.add_argument(_format_flag(setting.name), type=type(setting.default))
    elif type_hint == Sequence[int]:
        parser.add_argument(flag, type=int, nargs="+", default=default)
    else:
        required = default is inspect.Parameter.empty
        parser.add_argument(
            flag,
            type=int if type_hint is int else str,
            default=default,
            required=required,
        )


def get_job_arguments(args: argparse.Namespace) -> dict:
    """Return the keyword arguments for ``args.job``."""
    options = vars(args)
    if "full_run" in options:
        names = [setting.name for setting in fields(BoostingSettings)]
        overrides = {name: options[name] for name in names if options[name] is not None}
        options = {
            **options,
            "settings": replace(FULL_RUN if args.full_run else QUICK_RUN, **overrides),
        }
    return {
        parameter.name: options[parameter.name]
        for parameter in _get_job_options(args.job)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified on the command line."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnlab").setLevel(logging.INFO)
    result = args.job(build_session(), args.data_dir, **get_job_arguments(args))
    if args.order_by:
        result = sort_rows(result, args.order_by, args.descending)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
