"""The CLI: ``monthwise JOB SOURCE``, with the job's keyword arguments exposed as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from monthwise.catalog import JOBS, WAREHOUSE_JOBS
from monthwise.errors import MonthwiseError, StoreError
from monthwise.session import build_session
from monthwise.sources.filesystem import exists
from monthwise.sources.warehouse import Warehouse

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, show its result or write it as Parquet, and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("monthwise").setLevel(logging.INFO)

    spark = build_session(options.pop("local"))
    try:
        if (
            "warehouse_dir" in options
            and "warehouse_dir" not in inspect.signature(job).parameters
        ):
            warehouse_dir = options.pop("warehouse_dir")
            if not exists(spark, warehouse_dir):
                raise StoreError(f"there is no warehouse at {warehouse_dir}")
            source = Warehouse(spark, warehouse_dir, seed=source)
        elif job in WAREHOUSE_JOBS:
            raise StoreError("only a warehouse can be maintained: name its folder")
        result_df = job(spark, source, **options)
    except MonthwiseError as error:
        print(f"monthwise: {error}", file=sys.stderr)
        return 1
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)
    return 0


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="monthwise")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "source", help="folder of <table>.parquet files or subfolders"
        )
        subparser.add_argument(
            "--warehouse-dir", help="where upserts are kept, and are read from"
        )
        subparser.add_argument(
            "--output", default=None, help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--local", type=int, default=None, metavar="CORES", help="run locally"
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name != "warehouse_dir"
            ):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer the ``add_argument`` options for a keyword parameter from its type annotation."""
    if parameter.name == "run_date":
        return {"type": date.fromisoformat, "default": None, "help": "default: today"}
    type_args = get_args(parameter.annotation) or (parameter.annotation,)
    if get_origin(parameter.annotation) is Literal:
        return {"choices": type_args}
    if bool in type_args:
        return {"action": "store_true"}
    if DataFrame in type_args:
        return {"nargs": "+", "metavar": "NAME"}
    if Mapping in map(get_origin, type_args):
        return {"type": json.loads, "metavar": "JSON"}
    converters = {date: date.fromisoformat, int: int, float: float}
    if type_args[0] not in converters:
        return {}
    help_text = None if parameter.default is None else f"default: {parameter.default}"
    return {"type": converters[type_args[0]], "help": help_text}
