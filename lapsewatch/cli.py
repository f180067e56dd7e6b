"""Command-line interface: ``python -m lapsewatch JOB --input FOLDER [options]``.

Every public function in :mod:`lapsewatch.queries` is a job, and its keyword-only parameters become
CLI options. The CLI never falls back to dry-run defaults: ``as_of`` defaults to today, and the
output folder and external services must be specified.
"""

import argparse
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args

from lapsewatch.functions.expiry import DAY
from lapsewatch.queries import (
    billing,
    mailing_list,
    operations,
    predictions,
    reminders,
    scoring,
    streams,
    upkeep,
)
from lapsewatch.services import Service
from lapsewatch.session import start_session

_MODULES = (
    reminders,
    mailing_list,
    operations,
    billing,
    upkeep,
    streams,
    predictions,
    scoring,
)


def jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``available`` defaults to :func:`jobs`."""
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (available or jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        options = _get_job_options(job)
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_argument(option)
            )
        if any(_get_option_type(option) is Service for option in options):
            subparser.add_argument(
                "--concurrency", type=int, default=Service.concurrency
            )
            subparser.add_argument(
                "--calls-per-commit", type=int, default=Service.calls_per_commit
            )
            subparser.add_argument(
                "--seconds-per-commit", type=float, default=Service.seconds_per_commit
            )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected on the command line, and print or save its result."""
    available = available or jobs()
    args = build_parser(available).parse_args(argv)
    job = available[args.job]
    job_kwargs = {
        option.name: _get_option_value(option, args) for option in _get_job_options(job)
    }
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    result_df = job(start_session(f"lapsewatch {args.job}"), args.input, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_option_type(option: inspect.Parameter) -> type:
    is_optional = isinstance(option.annotation, UnionType)
    return get_args(option.annotation)[0] if is_optional else option.annotation


def _argument(option: inspect.Parameter) -> dict:
    option_type = _get_option_type(option)
    if option.name == "as_of":
        today = int(time.time()) // DAY * DAY
        return {
            "type": int,
            "default": today,
            "help": "epoch seconds (default: last UTC midnight)",
        }
    if option.name == "output":
        return {"required": True, "help": "warehouse folder; may be the input folder"}
    if option_type is Service:
        return {
            "required": True,
            "type": _import_callable,
            "metavar": "MODULE:FUNCTION",
        }
    if option_type is bool:
        return {"action": "store_true"}
    if option_type == Mapping[str, str]:
        return {
            "nargs": "+",
            "default": [],
            "type": _key_and_value,
            "metavar": "KEY=VALUE",
        }
    kwargs = (
        {"type": int, "nargs": "+"}
        if option_type == Sequence[int]
        else {"type": option_type}
    )
    return {**kwargs, "default": option.default, "help": "default: %(default)s"}


def _get_option_value(option: inspect.Parameter, args: argparse.Namespace) -> object:
    value = getattr(args, option.name)
    if _get_option_type(option) is Service:
        commit_limits = args.calls_per_commit, args.seconds_per_commit
        return Service(value, args.concurrency, *commit_limits)
    return dict(value) if _get_option_type(option) == Mapping[str, str] else value


def _import_callable(name: str) -> Callable:
    try:
        resolved = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {name}: {error}") from error
    if not callable(resolved):
        raise argparse.ArgumentTypeError(f"{name} is not callable")
    return resolved


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
