"""Command-line interface for reporting on raw files, loading data and running jobs on Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tierscope import catalog
from tierscope.functions.prices import MIN_REPORTED_DOLLARS
from tierscope.functions.times import to_utc
from tierscope.plans.quality.validation import validate_log_lines
from tierscope.plans.report.catalog_views import register_views
from tierscope.plans.report.cost_report import REPORT_LOG_COLUMNS, prefix_cost_report
from tierscope.session import build_session
from tierscope.sources.access_logs import read_access_logs
from tierscope.sources.inventory_csv import CsvDialect, read_inventory
from tierscope.sources.loading import load_delivery, load_new_logs
from tierscope.sources.text_files import read_numbered_lines
from tierscope.streaming.log_ingest import ingest_folder

# Results with more columns than this are shown one field per line.
_VERTICAL_DISPLAY_THRESHOLD = 12
# Options of the `run` command that are forwarded to jobs that accept them.
_JOB_OPTIONS = ("output_dir", "max_rules", "moment")


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.format(options.format).option("header", True).save(options.save)
    else:
        df.show(truncate=False, vertical=len(df.columns) > _VERTICAL_DISPLAY_THRESHOLD)


def _get_csv_options(options: Namespace) -> dict:
    return {
        "header": not options.no_header,
        "dialect": CsvDialect(options.separator, options.quote, options.escape),
    }


def _handle_register(spark: SparkSession, options: Namespace) -> None:
    spark.catalog.setCurrentDatabase(options.database)
    register_views(spark, options.inventory, options.logs, **_get_csv_options(options))


def _handle_report(spark: SparkSession, options: Namespace) -> None:
    inventory_df = read_inventory(spark, options.inventory, **_get_csv_options(options))
    log_df = read_access_logs(spark, options.logs, columns=REPORT_LOG_COLUMNS)
    report_df = prefix_cost_report(
        inventory_df,
        log_df,
        options.as_of,
        min_dollars=options.min_dollars,
        strict=options.strict,
    )
    _save_or_show(report_df, options)


def _handle_load_listing(spark: SparkSession, options: Namespace) -> None:
    load_delivery(
        spark,
        options.inventory,
        options.tables,
        options.date,
        **_get_csv_options(options),
    )


def _handle_load_logs(spark: SparkSession, options: Namespace) -> None:
    load_new_logs(spark, options.logs, options.tables)


def _handle_check_logs(spark: SparkSession, options: Namespace) -> None:
    _save_or_show(
        validate_log_lines(
            read_numbered_lines(spark, options.logs), options.quarantine
        ),
        options,
    )


def _handle_ingest(spark: SparkSession, options: Namespace) -> None:
    _save_or_show(ingest_folder(spark, options.logs, options.output_dir), options)


def _handle_run(spark: SparkSession, options: Namespace) -> None:
    candidate_kwargs = {name: getattr(options, name) for name in _JOB_OPTIONS}
    candidate_kwargs["as_of"] = options.as_of or to_utc(
        datetime.now(timezone.utc).date()
    )
    job_kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if value is not None and catalog.has_parameter(options.job, name)
    }
    _save_or_show(
        catalog.JOBS[options.job](spark, options.tables, **job_kwargs), options
    )


def _parse_timestamp(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is no ISO time such as 2025-10-01 or 2025-10-01T12:00"
        ) from None


def _build_parser() -> ArgumentParser:
    inventory_parser, logs_parser, tables_parser, output_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    inventory_parser.add_argument(
        "--inventory", metavar="DIR", required=True, help="folder of listing CSV files"
    )
    inventory_parser.add_argument(
        "--no-header", action="store_true", help="line 1 of each CSV file is data"
    )
    for name, default in vars(CsvDialect()).items():
        inventory_parser.add_argument(
            f"--{name}",
            default=default,
            metavar="CHAR",
            help=f"of the files (default: {default})",
        )
    logs_parser.add_argument(
        "--logs", metavar="DIR", required=True, help="folder of access log files"
    )
    tables_parser.add_argument(
        "--tables",
        metavar="DIR",
        required=True,
        help="folder that holds <table>.parquet",
    )
    output_parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to this new folder instead of showing its head",
    )
    output_parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="format for --save",
    )

    parser = ArgumentParser(
        prog="tierscope", description="Usage and cost analysis of object storage."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that `run` offers")

    def add_command(
        name: str, handler: Callable, description: str, *options: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=options, help=description, description=description
        )
        subparser.add_argument(
            "--master", help="where to run, if spark-submit does not say"
        )
        subparser.set_defaults(action=handler)
        return subparser

    report_parser = add_command(
        "report",
        _handle_report,
        "the prefix cost report, from raw files",
        inventory_parser,
        logs_parser,
        output_parser,
    )
    report_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="ISO time that the windows look back from (default: now)",
    )
    report_parser.add_argument(
        "--min-dollars",
        type=float,
        default=MIN_REPORTED_DOLLARS,
        help="least monthly cost to report",
    )
    report_parser.add_argument(
        "--strict", action="store_true", help="stop at an invalid size or time"
    )

    register_parser = add_command(
        "register",
        _handle_register,
        "lasting SQL views of raw files and of the report",
        inventory_parser,
        logs_parser,
    )
    register_parser.add_argument(
        "--database",
        default="default",
        help="where in the session's catalog to create them",
    )

    run_parser = add_command(
        "run",
        _handle_run,
        "a named job, over a folder of tables",
        tables_parser,
        output_parser,
    )
    run_parser.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="see `tierscope list`"
    )
    run_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="ISO time to look back from (default: the last midnight, UTC)",
    )
    run_parser.add_argument(
        "--output-dir", metavar="DIR", help="where a job that writes keeps its tables"
    )
    run_parser.add_argument(
        "--max-rules", type=int, help="most rules per bucket, for the policy search"
    )
    run_parser.add_argument(
        "--moment",
        type=_parse_timestamp,
        help="ISO time to go back to, for the restore plan",
    )

    load_parser = add_command(
        "load-listing",
        _handle_load_listing,
        "add one listing delivery to a folder of tables",
        inventory_parser,
        tables_parser,
    )
    load_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="day on which the listing was taken",
    )
    add_command(
        "load-logs",
        _handle_load_logs,
        "add new log files to a folder of tables",
        logs_parser,
        tables_parser,
    )

    check_parser = add_command(
        "check-logs",
        _handle_check_logs,
        "account for every raw log line, file by file",
        logs_parser,
        output_parser,
    )
    check_parser.add_argument(
        "--quarantine",
        metavar="DIR",
        required=True,
        help="new folder for the bad lines",
    )

    ingest_parser = add_command(
        "ingest",
        _handle_ingest,
        "sort new log lines into a request table by day and a quarantine",
        logs_parser,
        output_parser,
    )
    ingest_parser.add_argument(
        "--output-dir", metavar="DIR", required=True, help="folder of the stored tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name in catalog.JOBS:
            print(f"{name:30}{catalog.get_job_summary(name)}")
    elif (
        options.command == "run"
        and options.output_dir
        and not catalog.has_parameter(options.job, "output_dir")
    ):
        parser.error(f"{options.job} keeps no tables; use --save to write its result")
    else:
        options.action(build_session(options.master), options)
