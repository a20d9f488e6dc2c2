"""Command-line interface. Each job is a subcommand whose options are derived from its function signature."""

import argparse
import inspect
import os
import sys
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, format_string

from fundtally import files
from fundtally.errors import InputError, JobError
from fundtally.jobs import JOBS, Job
from fundtally.plans.reports.funded import OUTCOME_LABELS
from fundtally.plans.reports.stages import FUND_LABELS
from fundtally.schemas import TABLES
from fundtally.session import build_session
from fundtally.sinks.outputs import publish_table
from fundtally.sinks.sheets import format_summary_lines
from fundtally.sources.http_fetch import HttpFetch
from fundtally.sources.service import LiveService
from fundtally.sources.tables import find_in_folder
from fundtally.streaming.batches import AVAILABLE_NOW, Pace

TOKEN_ENV_VAR = "FUNDTALLY_API_TOKEN"
COLUMN_WIDTH = 40
# Jobs whose result is printed as "label: count" lines instead of as a table.
COUNTER_LABELS = {
    "fund_stats": FUND_LABELS,
    "fetch_fund_stats": FUND_LABELS,
    "fund_stats_funded": OUTCOME_LABELS,
}

# Job parameters that the CLI builds and injects, rather than generating an option for each.
INJECTED_PARAMS = ("spark", "source", "output", "service", "pace")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv``, print a preview of its result and return an exit code."""
    args = build_parser().parse_args(argv)
    try:
        result = run_job(build_session(args.master), args)
    except JobError as error:
        return _report_error(str(error))
    except SparkRuntimeException as error:
        # Errors in file contents are detected and raised on the executors.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        return _report_error(error.getMessageParameters()["errorMessage"])
    _print_summary(result, args.job.__name__, args.show)
    return 0


def _print_summary(result: DataFrame, job_name: str, num_rows: int) -> None:
    if job_name not in COUNTER_LABELS:
        result.show(num_rows, truncate=COLUMN_WIDTH)
        return
    heading = (
        [format_string("Fund %d", "group_id")] if "group_id" in result.columns else []
    )
    for (lines,) in result.select(
        concat_ws("\n", *heading, format_summary_lines(COUNTER_LABELS[job_name]))
    ).take(num_rows):
        print(lines)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fundtally", description="Spark jobs that report on community funds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=description
            ),
            job,
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and write its result to the output folder, unless the job publishes its own output."""
    parameters = inspect.signature(args.job).parameters
    source = _find_table_paths(spark, args.source) | dict(args.table)
    options = {
        name: getattr(args, name) for name in parameters if name not in INJECTED_PARAMS
    }
    if "pace" in parameters:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    if "service" in parameters and args.service_url:
        if TOKEN_ENV_VAR not in os.environ:
            raise JobError(f"Set {TOKEN_ENV_VAR} to the token for {args.service_url}.")
        options["service"] = LiveService(
            HttpFetch(args.service_url, os.environ[TOKEN_ENV_VAR])
        )
    if "output" in parameters:
        return args.job(spark, source, args.output, **options)
    return publish_table(args.job(spark, source, **options), args.output)


def _report_error(message: str) -> int:
    print(f"fundtally: {message}", file=sys.stderr)
    return 1


def _find_table_paths(spark: SparkSession, folder: str | None) -> dict[str, str | None]:
    if folder is None:
        return {}
    if not files.exists(spark, folder):
        raise InputError(f"The source folder {folder} does not exist.")
    return {name: find_in_folder(spark, folder, name) for name in TABLES}


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    add_option = subparser.add_argument
    add_option(
        "--source",
        metavar="FOLDER",
        help="folder that holds the input tables under their names",
    )
    add_option(
        "--table",
        metavar="NAME=PATH",
        type=_table,
        action="append",
        default=[],
        help="location of one input",
    )
    add_option(
        "--output",
        metavar="FOLDER",
        required=True,
        help="folder to which the run adds a version",
    )
    add_option("--master", help="Spark master, if spark-submit does not set it")
    add_option(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows of the result to print",
    )

    parameters = inspect.signature(job).parameters
    if "service" in parameters:
        add_option(
            "--service-url",
            help=f"ask this service, with the token in {TOKEN_ENV_VAR}, and not the request log",
        )
    if "pace" in parameters:
        add_option(
            "--files-per-batch",
            type=int,
            default=AVAILABLE_NOW.files_per_batch,
            help="default: %(default)s",
        )
        add_option(
            "--interval",
            help="keep running and look for new files this often, such as '1 minute'",
        )
    for name, parameter in parameters.items():
        if name not in INJECTED_PARAMS:
            flag = "--" + name.replace("_", "-")
            add_option(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter.annotation),
            )


def _get_argparse_kwargs(annotation: type) -> dict:
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is datetime:
        return {"type": _instant}
    item_type, *_ = get_args(annotation) or (annotation,)
    return {
        "type": item_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _table(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, where NAME is one of {', '.join(TABLES)}"
        )
    return name, path
