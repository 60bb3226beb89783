"""Command-line interface with one subcommand per job, plus commands to query and inspect a lake."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import Job, discover_jobs
from tillhouse.session import build_session, get_shared_dir
from tillhouse.sources.catalog import register_views
from tillhouse.sources.cloud import configure_storage_auth
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_TABLES, Table


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    for root in filter(None, [arguments.source, vars(arguments).get("target")]):
        configure_storage_auth(spark, root)
    get_shared_dir(spark)
    arguments.command(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job of the retail lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, **defaults: Any
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(**defaults)
        subparser.add_argument(
            "source", help="the root of the lake, or the files, to read"
        )
        return subparser

    for name, job in discover_jobs().items():
        subparser = add_command(name, inspect.getdoc(job), command=_run_job, job=job)
        if "target" in inspect.signature(job).parameters:
            subparser.add_argument(
                "target", help="the root of the lake to write; may be the source"
            )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
        _add_result_options(subparser)

    subparser = add_command("sql", inspect.getdoc(_run_sql), command=_run_sql)
    subparser.add_argument("statement")
    _add_result_options(subparser)

    subparser = add_command(
        "status", inspect.getdoc(_print_status), command=_print_status
    )
    subparser.add_argument("layer")
    subparser.add_argument("table")
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    arg_values = vars(arguments)
    roots = [arg_values[name] for name in ("source", "target") if name in arg_values]
    options = {
        name: _resolve_option_value(name, default, arg_values)
        for name, default in _get_job_options(arguments.job).items()
    }
    _output_result(arguments.job(spark, *roots, **options), arguments)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the gold tables, registered as <table>_view."""
    lake = Lake(spark, arguments.source)
    register_views(lake, filter(lake.has, GOLD_TABLES))
    _output_result(spark.sql(arguments.statement), arguments)


def _print_status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print a table's current paths, latest report and unused folders eligible for cleanup."""
    lake = Lake(spark, arguments.source)
    table = Table(arguments.layer, arguments.table, {})
    status = {
        "paths": lake.paths(table),
        "report": lake.report(table),
        "unused_folders": lake.unused_folders(table),
    }
    print(json.dumps(status, indent=2))


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.parquet:
        df.write.parquet(arguments.parquet)
    elif arguments.csv:
        write_csv(df, arguments.csv)
    elif arguments.show:
        df.show(arguments.show, truncate=40)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N result rows"
    )
    group.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    group.add_argument(
        "--csv", metavar="FOLDER", help="write the result to a new folder"
    )


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return a job's keyword-only defaults, whose types determine how each option is parsed."""
    return job.__kwdefaults__ or {}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
        return
    parse_kwargs = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
        tuple: {"nargs": "+"},
    }.get(type(default), {"type": type(default)})
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **parse_kwargs
    )


def _resolve_option_value(name: str, default: Any, arg_values: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: arg_values[field] for field in dataclasses.asdict(default)}
        )
    return arg_values[name]
