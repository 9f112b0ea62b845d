"""Command-line interface to list jobs, run a single job, or run the daily job on CSV files."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tardywing import plans
from tardywing.daily.run import DailySettings, run_daily
from tardywing.session import get_session
from tardywing.sources.database import JDBC_URL_KEY, Database
from tardywing.sources.metric_store import MetricStore
from tardywing.sources.workspace import Workspace

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv`` (default: ``sys.argv[1:]``), creating a Spark session if none is given."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tardywing").setLevel(logging.INFO)
    command = options.pop("command")
    spark = spark or get_session(f"tardywing {command}")

    if command == "daily":
        settings = DailySettings(
            **{field.name: options.pop(field.name) for field in fields(DailySettings)}
        )
        workspace = Workspace(spark, options.pop("output_dir"))
        store = MetricStore(spark, workspace.path("metrics"))
        database = Database.from_session(spark) if options.pop("to_database") else None
        print(
            json.dumps(
                run_daily(workspace, settings, store, database=database, **options)
            )
        )
    else:
        run_job(getattr(plans, command), spark, **options)


def add_job_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    job: Callable[..., DataFrame],
) -> None:
    """Register ``job`` as a subcommand, exposing its parameters and those of :func:`run_job` as options."""
    description = inspect.getdoc(job)
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _add_options(subparser, job)
    subparser.add_argument(
        "--result-dir", help="a new folder in which to save the result as Parquet"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        help="result rows to print (default: %(default)s)",
    )


def run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    show: int,
    result_dir: str | None,
    **options,
) -> None:
    """Run ``job``, write the result to ``result_dir`` if set, and print the first ``show`` rows."""
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tardywing", description="Flight punctuality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    daily_parser = subparsers.add_parser(
        "daily", help="Run the daily job on flight and weather CSV files."
    )
    _add_options(daily_parser, DailySettings)
    daily_parser.add_argument(
        "--output-dir",
        required=True,
        help="where tables, reports, model and metrics are kept",
    )
    daily_parser.add_argument(
        "--run-id", help="give the id of a run that stopped to resume it"
    )
    daily_parser.add_argument(
        "--to-database",
        action="store_true",
        help=f"load the fact table into {JDBC_URL_KEY}",
    )
    daily_parser.add_argument(
        "--retry-wait-seconds", type=float, default=300.0, help="default: %(default)s"
    )

    for name in plans.__all__:
        add_job_command(subparsers.add_parser, name, getattr(plans, name))
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option to ``parser`` for each str, int, float or datetime parameter of ``target``."""
    for name, parameter in inspect.signature(target).parameters.items():
        type_args = get_args(parameter.annotation)
        param_type = type_args[0] if type(None) in type_args else parameter.annotation
        if param_type not in _CONVERTERS:
            continue
        flag = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=_CONVERTERS[param_type], required=True)
        else:
            parser.add_argument(
                flag,
                type=_CONVERTERS[param_type],
                default=parameter.default,
                help="default: %(default)s",
            )
