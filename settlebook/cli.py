"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from settlebook import streaming
from settlebook.operators.validation import ExpectedHeader
from settlebook.plans import (
    adhoc,
    audits,
    cash,
    control,
    extracts,
    fees,
    insights,
    loading,
    pricing,
    stores,
)
from settlebook.session import build_session

Job = Callable[..., DataFrame]

_PACKAGES = (
    loading,
    extracts,
    control,
    audits,
    fees,
    pricing,
    cash,
    stores,
    insights,
    streaming,
)

JOBS: dict[str, Job] = {
    **{
        name: getattr(package, name)
        for package in _PACKAGES
        for name in package.__all__
    },
    "run_sql": adhoc.run_sql,
}


def _parse_json_argument(text: str) -> object:
    """Parse inline JSON or the JSON file at a path. Floats are read as Decimal to stay exact."""
    if not text.lstrip().startswith("{"):
        try:
            text = Path(text).read_text("utf-8")
        except OSError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
    return json.loads(text, parse_float=Decimal)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's type, or the first member of a union such as `str | None`."""
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = _get_parameter_type(parameter)
    default = parameter.default
    if param_type is ExpectedHeader:
        subparser.add_argument("--layout-version", default=default.layout_version)
        subparser.add_argument("--recipient", default=default.recipient)
        return

    if param_type is bool:
        options = {"action": "store_true"}
    elif param_type is date:
        options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    elif param_type is DataFrame:
        options = {"metavar": "PARQUET_PATH"}
    elif get_origin(param_type) is Mapping:
        options = {"type": _parse_json_argument, "metavar": "JSON_OR_FILE"}
    elif get_origin(param_type) is Sequence:
        options = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        options = {"type": param_type}

    if parameter.kind is parameter.KEYWORD_ONLY:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag, default=default, required=default is parameter.empty, **options
        )
    else:
        subparser.add_argument(parameter.name, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="settlebook", description="Card-acquirer settlement analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        output_group = subparser.add_argument_group("what to do with the result")
        output_group.add_argument(
            "--save", metavar="FOLDER", help="write all of it to a new folder"
        )
        output_group.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        output_group.add_argument(
            "--rows", type=int, default=50, help="rows to show if it is not saved"
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed command-line arguments."""
    job_kwargs = {}
    for parameter in _get_job_parameters(args.job):
        value = getattr(args, parameter.name, None)
        if _get_parameter_type(parameter) is ExpectedHeader:
            value = ExpectedHeader(args.layout_version, args.recipient)
        elif _get_parameter_type(parameter) is DataFrame and value is not None:
            value = spark.read.parquet(value)
        job_kwargs[parameter.name] = value
    return args.job(spark, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("settlebook").setLevel(logging.INFO)
    result = run_job(build_session(), args)
    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(args.rows, truncate=False)
