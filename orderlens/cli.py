"""Command-line interface: load a warehouse, run a job, query the views with SQL, or compare two loads."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import Job, discover_jobs, get_job_summary
from orderlens.plans import load
from orderlens.quality.differences import compare_warehouses
from orderlens.session import SLICE_SETTINGS, build_session
from orderlens.sources.schemas import ExportError
from orderlens.warehouse import views
from orderlens.warehouse.slices import Slice
from orderlens.warehouse.store import Warehouse


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one chosen by spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the jobs and what they are for")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to show"
    )
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder instead"
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )

    load_cmd = commands.add_parser(
        "load",
        parents=[output_parser],
        help="build the warehouse from the exports and report on it",
    )
    load_cmd.add_argument("exports", help="folder with the nine exports")
    load_cmd.add_argument("warehouse", help="folder for the six tables")
    load_cmd.add_argument(
        "--database", help="also define the tables and views in this catalog database"
    )
    load_cmd.add_argument(
        "--flat",
        action="store_true",
        help="don't partition the tables; enough for small exports",
    )
    load_cmd.add_argument(
        "--buckets",
        type=int,
        help="parts per month of the facts; by default sized from the exports",
    )

    run_cmd = commands.add_parser("run", parents=[output_parser], help="run one job")
    run_cmd.add_argument("job")
    run_cmd.add_argument("data", help="folder with a stored warehouse or the exports")
    run_cmd.add_argument(
        "--location", help="folder for the tables and checkpoints that the job keeps"
    )
    run_cmd.add_argument(
        "--states", nargs="+", help="only orders of customers in these states"
    )
    run_cmd.add_argument(
        "--half-years", nargs="+", help="only orders of these periods, like 2017-H2"
    )
    run_cmd.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter",
    )

    sql_cmd = commands.add_parser(
        "sql", parents=[output_parser], help="query the tables and views by name"
    )
    sql_cmd.add_argument("warehouse")
    sql_cmd.add_argument("query")

    diff_cmd = commands.add_parser(
        "diff",
        parents=[output_parser],
        help="list the rows in which two warehouses differ",
    )
    diff_cmd.add_argument("old")
    diff_cmd.add_argument("new")
    diff_cmd.add_argument("--location", help="folder for the table of differences")
    return parser


def _build_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    job_params = inspect.signature(job).parameters
    filters = {
        name: getattr(options, name)
        for name in ("states", "half_years")
        if getattr(options, name)
    }
    arguments = (
        {"only": Slice(**filters)} if filters and "only" in job_params else filters
    )
    arguments.update(options.set)
    if options.location:
        arguments["location"] = options.location
    unknown_params = arguments.keys() - job_params.keys()
    if unknown_params:
        raise ValueError(f"{options.job} takes no {', '.join(sorted(unknown_params))}")
    return arguments


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    try:
        warehouse = load.load_all(
            spark, options.exports, options.warehouse, not options.flat, options.buckets
        )
    except ExportError as error:
        raise SystemExit(f"{error}. No table was changed.") from None
    if options.database:
        views.publish(warehouse, options.database)
    return load.run_report(spark, options.exports, options.warehouse).orderBy(
        "table_name", "metric"
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Warehouse(spark, options.warehouse).open()
    return spark.sql(options.query)


def _diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return compare_warehouses(spark, options.old, options.new, options.location)


def _print_jobs() -> None:
    for module, jobs in groupby(discover_jobs().values(), lambda job: job.__module__):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:<31}{get_job_summary(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_jobs()
        return
    if options.command == "run":
        job = discover_jobs().get(options.job)
        if job is None:
            parser.error(f"there is no job {options.job!r}; 'list' shows them all")
        try:
            job_arguments = _build_job_arguments(job, options)
        except ValueError as error:
            parser.error(str(error))
        result = job(
            build_session(options.master, options.states and SLICE_SETTINGS),
            options.data,
            **job_arguments,
        )
    else:
        handler = {"load": _load, "sql": _sql, "diff": _diff}[options.command]
        result = handler(build_session(options.master), options)

    if options.output:
        result.write.format(options.format).options(header=True, escape='"').save(
            options.output
        )
    else:
        result.show(options.rows, truncate=60)
