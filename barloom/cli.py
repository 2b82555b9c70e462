"""Command-line interface: ``python -m barloom <job> ...``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from barloom.catalog import Job, get_all_jobs, get_public_functions
from barloom.plans import operations
from barloom.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        hint = hints[parameter.name]
        arg_type = (get_args(hint) or [hint])[0]
        is_list = get_origin(hint) is Sequence
        is_required = parameter.default is parameter.empty
        display_default = ",".join(parameter.default) if is_list else parameter.default
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                (lambda text: text.split(","))
                if is_list
                else _PARSERS.get(arg_type, arg_type)
            ),
            required=is_required,
            default=parameter.default,
            help=None if is_required else f"default: {display_default}",
        )
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, defaulting to all operations and price bar jobs."""
    parser = argparse.ArgumentParser(prog="barloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (
        jobs or get_public_functions(operations) | get_all_jobs()
    ).items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save or print its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_dir, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    result = job(build_session(f"barloom {job.__name__}"), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)
