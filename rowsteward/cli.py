"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException

from rowsteward.errors import RowstewardError
from rowsteward.plans.catalog import JOBS, Job
from rowsteward.session import build_session

_HELP = {
    "--output-dir": "where to publish, or resume; by default a new folder in spark.checkpoint.dir",
    "--feed-dir": "the folder of the change feed, if it is not the input folder",
    "--as-of": "the date of the run; default: %(default)s",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one of ``jobs``. Each takes a SparkSession, an input directory and optional settings."""
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name, master, save_path, limit = (
        options.pop(key) for key in ("job", "master", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowsteward").setLevel(logging.INFO)
    try:
        result_df = jobs[name](
            build_session(master), options.pop("input_dir"), **options
        )
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(limit, truncate=False)
    except (RowstewardError, AnalysisException) as error:
        parser.exit(1, f"{name}: {error}\n")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowsteward", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "input_dir", help="a folder of input tables, or a job's output"
        )
        for flag, kwargs in _get_job_options(job).items():
            subparser.add_argument(
                flag, help=_HELP.get(flag, "default: %(default)s"), **kwargs
            )
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --save"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
    return parser


def _get_job_options(job: Job) -> dict[str, dict[str, Any]]:
    """Build a CLI option for each optional job parameter, inferring its type from the default."""
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        date: {"type": date.fromisoformat},
    }
    return {
        f"--{name.replace('_', '-')}": {
            "default": p.default,
            **kwargs_by_type.get(type(p.default), {}),
        }
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not p.empty
    }
