"""Command-line interface. Each command is a thin wrapper around a library call, so any scheduler can run it."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from tallyhouse.jobs import JOBS
from tallyhouse.models.build import MODEL_DEPENDENCIES, attach_models, attach_raw_table
from tallyhouse.models.enriched import ENRICHED_SCHEMA, ENRICHED_TABLE
from tallyhouse.plans.database_load import (
    export_marts,
    export_models,
    refresh_database_table,
)
from tallyhouse.plans.full_run import STAGES, FullRun, RunSettings
from tallyhouse.plans.verified_loads import LAKE_TARGETS, load_targets
from tallyhouse.reports.dashboard import refresh_dashboard
from tallyhouse.reports.stored import REPORTS, build_report_from_marts
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.schemas import WAREHOUSE_SOURCES
from tallyhouse.storage.catalog import Warehouse
from tallyhouse.storage.parquet import write_table

_SOURCE_NAMES = [table.name for table in WAREHOUSE_SOURCES]
# Read credentials from the environment to keep them out of process lists and scheduler logs.
_CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}
_PARAMETER_TYPES = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    bool: lambda text: bool(["false", "true"].index(text)),
}


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(args: argparse.Namespace) -> int:
    job = JOBS[args.name]
    parameters = dict(_parse_job_parameter(job, text) for text in args.set)
    spark = build_session()
    if "output" in inspect.signature(job).parameters:
        result = job(spark, args.data, output=args.output, **parameters)
    else:
        result = job(spark, args.data, **parameters)
        result = write_table(result, args.output) if args.output else result
    result.show(truncate=40)
    return 0


def _parse_job_parameter(
    job: Callable[..., DataFrame], text: str
) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` into a keyword argument for ``job``, converting the value to its annotated type."""
    converters = {
        name: _PARAMETER_TYPES[parameter_type]
        for name, parameter in inspect.signature(job).parameters.items()
        for parameter_type in get_args(parameter.annotation) or [parameter.annotation]
        if parameter_type in _PARAMETER_TYPES and name not in ("data_dir", "output")
    }
    name, _, value = text.partition("=")
    if name not in converters:
        raise argparse.ArgumentTypeError(
            f"{job.__name__} has no parameter {name}; it has {list(converters) or 'none'}"
        )
    try:
        return name, converters[name](value)
    except ValueError:
        raise argparse.ArgumentTypeError(f"{value!r} is no valid {name}") from None


def _run_batch(args: argparse.Namespace) -> int:
    settings = RunSettings(
        inbox=args.inbox,
        lake=args.lake,
        warehouse=args.warehouse,
        raw_namespace=args.raw_namespace,
        production_namespace=args.production_namespace,
        file_patterns=dict(args.files),
    )
    pipeline = FullRun(build_session(), settings)
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run().show(truncate=False)
    return 1 if args.stage in (None, "check") and pipeline.verdict().errors else 0


def _refresh_dashboard(args: argparse.Namespace) -> int:
    warehouse = _open_warehouse(args)
    refresh_dashboard(
        warehouse.production.spark, attach_models(warehouse), args.output
    ).show(truncate=False)
    return 0


def _show_report(args: argparse.Namespace) -> int:
    report = build_report_from_marts(_open_warehouse(args).production, args.name)
    (write_table(report, args.output) if args.output else report).show(
        50, truncate=False
    )
    return 0


def _load_publication(args: argparse.Namespace) -> int:
    comparison = write_table(
        load_targets(
            args.published, _open_warehouse(args).raw, args.target or list(LAKE_TARGETS)
        )
    )
    comparison.show(truncate=False)
    return 0 if comparison.filter("rows_missing + rows_surplus > 0").isEmpty() else 1


def _load_database(args: argparse.Namespace) -> int:
    enriched = attach_raw_table(_open_warehouse(args)).select(ENRICHED_SCHEMA.names)
    refresh_database_table(
        enriched, _build_database(args), args.table, args.quarantine
    ).show(truncate=False)
    return 0


def _export_models(args: argparse.Namespace) -> int:
    warehouse = _open_warehouse(args)
    schema = args.schema or warehouse.production.name
    if args.model:
        models = attach_models(warehouse)
        export_models(
            {name: models[name] for name in args.model}, _build_database(args), schema
        )
    else:
        export_marts(warehouse.production, _build_database(args), schema).show(
            truncate=False
        )
    return 0


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(
        build_session(), args.warehouse, args.raw_namespace, args.production_namespace
    )


def _build_database(args: argparse.Namespace) -> Database:
    options = {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(args.url, options, args.connections)


def _file_pattern(text: str) -> tuple[str, str]:
    table, _, pattern = text.partition("=")
    if table not in _SOURCE_NAMES or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=GLOB with a table among {', '.join(_SOURCE_NAMES)}"
        )
    return table, pattern


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse tables"
    )
    warehouse_parser.add_argument("--raw-namespace")
    warehouse_parser.add_argument("--production-namespace")

    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--url",
        required=True,
        help=f"JDBC URL; set {' and '.join(_CREDENTIAL_ENV_VARS.values())} to log in",
    )
    database_parser.add_argument(
        "--connections", type=int, default=8, help="most connections open at once"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Marketplace order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "name and describe every job")

    job_parser = add_command("job", _run_job, "run one job on raw Parquet tables")
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    job_parser.add_argument(
        "--output",
        help="folder for what the job stores; without it a few rows are only shown",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    batch_parser = add_command(
        "batch",
        _run_batch,
        "build the warehouse from CSV; exit with 1 if a check fails",
        warehouse_parser,
    )
    batch_parser.add_argument(
        "--inbox", required=True, help="folder that holds <table>/*.csv"
    )
    batch_parser.add_argument(
        "--lake",
        required=True,
        help="folder for the raw and processed zones and the run's progress",
    )
    batch_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage, and record no progress"
    )
    batch_parser.add_argument(
        "--files",
        type=_file_pattern,
        action="append",
        default=[],
        metavar="TABLE=GLOB",
        help="a table's own files",
    )

    load_parser = add_command(
        "load",
        _load_publication,
        "load a publication and verify it; exit with 1 if it differs",
        warehouse_parser,
    )
    load_parser.add_argument(
        "--published", required=True, help="folder of the published enriched rows"
    )
    load_parser.add_argument(
        "--target", action="append", choices=LAKE_TARGETS, help="default: all three"
    )

    report_parser = add_command(
        "report",
        _show_report,
        "answer one report from the stored marts",
        warehouse_parser,
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--output", help="folder for the answer; without it a few rows are only shown"
    )

    dashboard_parser = add_command(
        "dashboard",
        _refresh_dashboard,
        "refresh the chart datasets from the stored marts",
        warehouse_parser,
    )
    dashboard_parser.add_argument(
        "--output", required=True, help="folder for the nine datasets"
    )

    load_db_parser = add_command(
        "load-database",
        _load_database,
        "copy the enriched rows to a database",
        warehouse_parser,
        database_parser,
    )
    load_db_parser.add_argument("--table", default=ENRICHED_TABLE)
    load_db_parser.add_argument(
        "--quarantine",
        required=True,
        help="folder for rows whose text is too long for the table",
    )

    export_parser = add_command(
        "export-models",
        _export_models,
        "copy stored models to a database",
        warehouse_parser,
        database_parser,
    )
    export_parser.add_argument(
        "--schema",
        help="database schema of the tables; default: the production namespace",
    )
    export_parser.add_argument(
        "--model",
        action="append",
        choices=MODEL_DEPENDENCIES,
        metavar="NAME",
        help="default: the four marts",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.action(args)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
