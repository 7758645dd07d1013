"""Command-line interface: ``python -m navledger JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from navledger import plans, streaming
from navledger.operators.time_spans import today
from navledger.session import build_session

Job = Callable[..., DataFrame]

# Help text for options that have no default value to display.
_OPTION_HELP = {
    "store_dir": "root of the store; default: a new one in the scratch folder",
    "output_dir": "where to write; default: a new folder in the scratch folder",
    "failures_dir": "where to report failures; default: a new folder in the scratch folder",
    "database": "default: a name derived from the location",
    "recordings_dir": "folder of the recorded replies; default: the data folder",
    "service_url": "address of the price service, without the path",
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in a module, keyed by name."""
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and name[0] != "_"
        and _takes_data_dir(func)
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def _takes_data_dir(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]


def day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, or ``today`` as the current UTC date."""
    return today() if text == "today" else date.fromisoformat(text)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    # For both "str | None" and "tuple[int, ...]", the first type argument is the value type.
    value_type = (*get_args(parameter.annotation), parameter.annotation)[0]
    is_required = parameter.default is parameter.empty
    has_default = not is_required and parameter.default is not None
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=day if value_type is date else value_type,
        nargs="+" if get_origin(parameter.annotation) is tuple else None,
        required=is_required,
        default=argparse.SUPPRESS,
        help=(
            f"default: {parameter.default}"
            if has_default
            else _OPTION_HELP.get(parameter.name)
        ),
    )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="navledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.split("\n")[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder of the input tables, or the root of a store"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, jobs: dict[str, Job] | None = None
) -> None:
    """Run the selected job and save or print its result. ``jobs`` defaults to the NAV jobs."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("navledger").setLevel(logging.INFO)
    job = options.pop("job")
    save_dir = options.pop("save")
    num_rows = options.pop("show")
    result_df = job(build_session(f"navledger {job.__name__}"), **options)
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(num_rows, truncate=False)
