"""Command-line interface: ``python -m loomstat JOB ARGUMENTS``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from loomstat.catalog import discover_jobs
from loomstat.errors import InputError, StepError
from loomstat.session import build_session

# CLI argument converters by type annotation. Apart from boolean flags, other types can only be passed from Python.
_CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="loomstat", description="Run one of the library's jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        _, *parameters = inspect.signature(job).parameters.values()
        if any(
            p.default is p.empty and p.annotation not in _CONVERTERS for p in parameters
        ):
            continue
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
        for parameter in parameters:
            converter = _CONVERTERS.get(parameter.annotation)
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            elif parameter.annotation is bool:
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif converter:
                subparser.add_argument(
                    option, type=converter, default=parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to those in ``loomstat.plans``."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, master, output_path = (
        arguments.pop(name) for name in ("job", "master", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loomstat").setLevel(logging.INFO)
    try:
        result = job(build_session(master), **arguments)
    except (InputError, StepError) as error:
        raise SystemExit(f"loomstat: {error}") from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
