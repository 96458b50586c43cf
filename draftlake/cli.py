"""Run any built-in job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from draftlake.jobs import (
    advice,
    datasets,
    estimates,
    imports,
    matches,
    quality,
    scoring,
    statistics,
    streams,
    training,
)
from draftlake.session import build_session, configure_shuffle_partitions
from draftlake.sources.tables import SCHEMAS

AREAS = (
    matches,
    imports,
    quality,
    datasets,
    statistics,
    advice,
    scoring,
    training,
    streams,
    estimates,
)


def all_jobs(
    areas: Sequence[ModuleType] = AREAS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: job
        for module in areas
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    areas: Sequence[ModuleType] = AREAS,
    tables: Iterable[str] = SCHEMAS,
) -> None:
    """Run the job named in `argv`; `areas` lists the job modules and `tables` their inputs."""
    jobs = all_jobs(areas)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    spark = build_session(f"draftlake {args.job}", args.local)
    configure_shuffle_partitions(spark, args.data_dir, tables)
    result = job(spark, args.data_dir, **options)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show()


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("draftlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        optional_params = list(inspect.signature(job).parameters.values())[2:]
        options_help = ", ".join(
            f"{param.name}={json.dumps(param.default)}" for param in optional_params
        )
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--save-to", metavar="PATH", help="a new Parquet folder for the result"
        )
        job_parser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        job_parser.add_argument(
            "--set",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"job options, as JSON or plain text: {options_help or 'none'}",
        )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
