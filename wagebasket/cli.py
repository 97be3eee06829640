"""The command line: run a job, query the stored tables, or follow the feeds."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagebasket.catalog import Job, all_jobs
from wagebasket.plans.publishing.named import NamedStudy
from wagebasket.plans.study.workflow import (
    KEY_METRIC_COLUMNS,
    create_stored_views,
    run_analysis_with_headings,
)
from wagebasket.session import build_session
from wagebasket.sources import CsvExport, Database, SchemaError, Sources, Warehouse
from wagebasket.streaming.jobs import LIVE_RESULTS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (SchemaError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wagebasket", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser(
        "list", help="show every job, what it does and its options"
    )
    list_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="source folder, or catalog:<database>"
    )
    run_parser.add_argument(
        "--warehouse", help="folder in which to keep the job's stored tables"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    _add_output_arguments(run_parser)
    run_parser.set_defaults(command=_run_job)

    ask_parser = subparsers.add_parser(
        "ask", help="answer one analysis from the stored tables alone"
    )
    ask_parser.add_argument("analysis", choices=KEY_METRIC_COLUMNS)
    ask_parser.add_argument("--warehouse", required=True)
    _add_output_arguments(ask_parser)
    ask_parser.set_defaults(command=_ask)

    sql_parser = subparsers.add_parser(
        "sql", help="query the study's stored tables and their analyses"
    )
    sql_parser.add_argument(
        "query", help="such as 'SELECT * FROM wage_trends WHERE year_id = 2020'"
    )
    sql_parser.add_argument("--warehouse", required=True)
    sql_parser.add_argument(
        "--database", help="name the published sources, views and tables in this one"
    )
    _add_output_arguments(sql_parser)
    sql_parser.set_defaults(command=_run_sql)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a live result current as files arrive"
    )
    follow_parser.add_argument("result", choices=LIVE_RESULTS)
    follow_parser.add_argument(
        "--data", required=True, help="source folder, or catalog:<database>"
    )
    follow_parser.add_argument("--warehouse", required=True)
    follow_parser.add_argument(
        "--inbox", help="where the feeds arrive, if not in the source folder"
    )
    follow_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    follow_parser.set_defaults(command=_follow)

    folders_parser = subparsers.add_parser(
        "folders", help="print where a table or export keeps its rows"
    )
    folders_parser.add_argument(
        "table", help="such as primary or exports/growth_vs_gdp"
    )
    folders_parser.add_argument("--warehouse", required=True)
    folders_parser.add_argument(
        "--unused", action="store_true", help="print the superseded ones instead"
    )
    folders_parser.set_defaults(command=_print_folders)
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for all rows; without it, some are printed"
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def _get_default_options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _parse_job_options(job: Job, arguments: argparse.Namespace) -> dict[str, object]:
    """Parse a job's options. String options are used verbatim; all others are parsed as JSON."""
    defaults = _get_default_options(job)
    raw_options = dict(setting.partition("=")[::2] for setting in arguments.set)
    if arguments.warehouse:
        raw_options["warehouse"] = arguments.warehouse
    options = {}
    for name, value in raw_options.items():
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise SystemExit(
                f"{job.__name__} has no option {name}; its options are: {valid_names}"
            )
        try:
            options[name] = (
                value if isinstance(defaults[name], str | None) else json.loads(value)
            )
        except json.JSONDecodeError:
            raise SystemExit(
                f"{name} takes a value like {json.dumps(defaults[name])}"
            ) from None
    return options


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_default_options(job).items()
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    options = _parse_job_options(job, arguments)
    _output_result(job(build_session(), arguments.data, **options), arguments)


def _ask(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    _output_result(run_analysis_with_headings(warehouse, arguments.analysis), arguments)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    create_stored_views(warehouse)
    if arguments.database:
        NamedStudy(Database(warehouse, arguments.database)).attach()
    _output_result(spark.sql(arguments.query), arguments)


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        df.show(truncate=60)
    elif arguments.format == "csv":
        df.write.options(**CsvExport.write_options).csv(arguments.output)
    else:
        df.write.parquet(arguments.output)


def _follow(arguments: argparse.Namespace) -> None:
    spark = build_session()
    result_cls = LIVE_RESULTS[arguments.result]
    result = result_cls(
        Sources(spark, arguments.data), Warehouse(spark, arguments.warehouse)
    )
    if arguments.every:
        result.follow(arguments.every, arguments.inbox).awaitTermination()
    else:
        result.catch_up(arguments.inbox)


def _print_folders(arguments: argparse.Namespace) -> None:
    table = Warehouse(build_session(), arguments.warehouse).result(arguments.table)
    for folder in table.unused_folders() if arguments.unused else table.folders():
        print(folder)
