"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from reelmart.catalog import JOB_GROUPS
from reelmart.loads.database import open_database
from reelmart.session import build_session
from reelmart.sources.jdbc import CONNECTIONS, Database

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}

JobGroups = Mapping[str, Sequence[Callable]]


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job selected by the arguments, then print or save its result."""
    args = vars((parser or build_parser()).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    num_rows = args.pop("show")
    spark = build_session(args.pop("master"), dict(args.pop("conf")))
    connections = args.pop("source_connections")
    if args.get("source", "").startswith("jdbc:"):
        database = Database.from_environment(args["source"], connections=connections)
        args["source"] = open_database(spark, database)
    try:
        result = job(spark, **args)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=40)
    except (AnalysisException, OSError, ValueError) as exc:
        sys.exit(f"{job.__name__}: {exc}")


def build_parser(
    job_groups: JobGroups = JOB_GROUPS,
    program: str = "reelmart",
    description: str = "Run a job of the cinema ticket-sales warehouse.",
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog=program,
        description=description,
        epilog="\n\n".join(_format_group_help(*group) for group in job_groups.items()),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True, help="see below")
    for job in (job for jobs in job_groups.values() for job in jobs):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.set_defaults(job=job)
        _add_job_parameters(subparser, job)
        _add_run_options(subparser)
    return parser


def _format_group_help(group_name: str, jobs: Sequence[Callable]) -> str:
    lines = (f"  {job.__name__:31}{job.__doc__.splitlines()[0]}" for job in jobs)
    return "\n".join([f"{group_name}:", *lines])


def _add_job_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "source":
            subparser.add_argument(
                "source", help="folder of <table>.parquet tables, or a JDBC url"
            )
        elif parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=(
                    None
                    if parameter.default is None
                    else f"default: {parameter.default}"
                ),
                **_get_argument_options(parameter.annotation),
            )


def _add_run_options(subparser: argparse.ArgumentParser) -> None:
    options = subparser.add_argument_group("running")
    options.add_argument("--output", help="save the result to this new Parquet folder")
    options.add_argument("--show", type=int, default=20, help="rows to print otherwise")
    options.add_argument(
        "--source-connections", type=int, default=CONNECTIONS, metavar="N"
    )
    options.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )


def _get_argument_options(annotation) -> dict:
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    base_type = get_origin(annotation) or annotation
    type_args = get_args(annotation)
    if base_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if base_type in (tuple, Sequence):
        return {
            "type": type_args[0],
            "nargs": len(type_args) if base_type is tuple else "*",
        }
    return {"type": _ARG_PARSERS.get(base_type, base_type)}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
