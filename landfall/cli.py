"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from landfall.milestones import MILESTONES
from landfall.plans.catalog import discover_jobs
from landfall.session import build_session
from landfall.sources.csv_files import write_csv
from landfall.sources.schemas import SchemaError
from landfall.sources.tables import write_table

Jobs = Mapping[str, Callable[..., DataFrame]]

_WRITERS = {"parquet": write_table, "csv": write_csv}

# Help text for options shared by several jobs. Other options are documented in each job's docstring.
_SHARED_OPTION_HELP = {
    "output": "where the job stores its results; without it they are discarded at the end",
    "milestone": "the milestone to work on",
    "trees": "number of trees",
    "models": "folder of saved models, as written by a training job",
    "requests": "CSV or Parquet requests to use instead of the data folder's",
    "arrivals": "folder in which new Parquet files land; without it the data folder's table is streamed",
    "batch_files": "the most files in one micro-batch",
    "headers": "CSV or Parquet table of folder, header and field; without it the data folder's header_names",
    "level": "share of the containers that a window aims to hold, between 0 and 1",
    "delivery": "folder of <batch>/<customer>.csv files to use instead of the extract_lines table",
}


def _job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: type
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = parameter.default is parameter.empty
    default_help = (
        " (default: %(default)s)" if not required and parameter.default else ""
    )
    parser.add_argument(
        flag,
        type=(get_args(annotation) or (annotation,))[0],
        nargs="+" if get_origin(annotation) is Sequence else None,
        choices=[m.name for m in MILESTONES] if parameter.name == "milestone" else None,
        required=required,
        default=None if required else parameter.default,
        help=_SHARED_OPTION_HELP.get(parameter.name, "") + default_help,
    )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser whose subcommands, options and help come from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="landfall", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder holding the input tables")
        annotations = get_type_hints(job)
        for parameter in _job_options(job):
            _add_option(subparser, parameter, annotations[parameter.name])
        group = subparser.add_argument_group("what to do with the returned table")
        group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
        group.add_argument(
            "--save", metavar="PATH", help="store it here instead of printing it"
        )
        group.add_argument(
            "--format",
            choices=_WRITERS,
            default="parquet",
            help="file format for --save",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run one of the ``offered`` jobs (the freight jobs by default) and print or save the resulting DataFrame."""
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    job = (offered or discover_jobs())[args.job]
    options = {
        parameter.name: getattr(args, parameter.name) for parameter in _job_options(job)
    }
    try:
        result = job(build_session(), args.data_dir, **options)
    except (FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"landfall: {error}\n")
    if args.save:
        _WRITERS[args.format](result, args.save)
    else:
        result.show(args.show, truncate=40)
