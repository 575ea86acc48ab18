"""Run a job from the command line. Job parameters are exposed as subcommand arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import get_args

from bestiary.jobs import JOBS, Job
from bestiary.plans.validation import RejectedRowsError
from bestiary.session import (
    get_cluster_session,
    get_local_session,
    tune_partition_sizes,
)
from bestiary.sources.raw import SourceError
from bestiary.storage.store import ConflictError, MissingTableError
from bestiary.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job, then write or show its result. Exit with status 1 on data errors."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    cores = options.pop("local")
    output, output_format, num_rows = (
        options.pop(name) for name in ("output", "format", "show")
    )
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bestiary").setLevel(logging.INFO)
    spark = get_local_session(cores) if cores else get_cluster_session()
    if folder := options.get("source") or options.get("folder"):
        tune_partition_sizes(spark, folder)
    try:
        result_df = job(spark, **options)
    except (SourceError, RejectedRowsError, MissingTableError, ConflictError) as error:
        raise SystemExit(str(error)) from error
    if output:
        result_df.write.format(output_format).option("header", True).save(output)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of all jobs")
    group.add_argument("--local", type=int, metavar="CORES", help="run on this machine")
    group.add_argument(
        "--output", metavar="FOLDER", help="write the result to a new folder"
    )
    group.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print so many rows"
    )

    parser = argparse.ArgumentParser(prog="bestiary", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if default is parameter.empty:
            parser.add_argument(name, type=param_type)
        elif param_type is TriggerConfig:
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every", help="keep running, and look for files this often"
            )
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif param_type in (str, int, float):
            parser.add_argument(flag, type=param_type, default=default)
        else:
            parser.add_argument(flag, type=json.loads, default=default, metavar="JSON")
