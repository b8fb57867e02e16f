"""Command-line interface: ``python -m profilekit JOB DATA_DIR [options]``.

Each job in ``plans`` and ``streaming`` becomes a subcommand, with its keyword arguments as options.
Dataclass arguments, such as the schedule, expand to one option per field.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from importlib import import_module
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from profilekit import plans, streaming
from profilekit.session import build_session

NON_JOB_MODULES = {"inputs", "runner", "settings", "sql"}
OPTION_TYPES = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def _import_job_modules() -> list[ModuleType]:
    return [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name not in NON_JOB_MODULES
    ]


def discover_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return public ``(spark, data_dir, ...)`` functions by name from ``modules`` (default: all job modules)."""
    return {
        name: function
        for module in modules or _import_job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir")
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Register a job parameter as a CLI option, skipping unsupported types such as predictors."""
    flag = f"--{parameter.name.replace('_', '-')}"
    origin = get_origin(parameter.annotation)
    value_type = (
        get_args(parameter.annotation)[0]
        if origin in (UnionType, Sequence)
        else parameter.annotation
    )
    if is_dataclass(value_type):
        for field in _get_job_parameters(value_type):
            _add_option(parser, field)
    elif value_type is bool:
        parser.add_argument(flag, action="store_true", default=argparse.SUPPRESS)
    elif value_type in OPTION_TYPES:
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=OPTION_TYPES[value_type],
            nargs="+" if origin is Sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )


def _build_job_kwargs(
    function: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    """Build the keyword arguments for a job or settings dataclass from parsed CLI options."""
    return {
        parameter.name: (
            parameter.annotation(**_build_job_kwargs(parameter.annotation, options))
            if is_dataclass(parameter.annotation)
            else options[parameter.name]
        )
        for parameter in _get_job_parameters(function)
        if is_dataclass(parameter.annotation) or parameter.name in options
    }


def _build_argument_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="profilekit", description="Run one job and show its first rows."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        job_parser.add_argument(
            "--save", help="a new folder to store the whole result in, as Parquet"
        )
        for parameter in _get_job_parameters(job):
            _add_option(job_parser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_argument_parser(modules).parse_args(argv))
    job, n_rows, output_path = (options.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("profilekit").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, options["data_dir"], **_build_job_kwargs(job, options))
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(n_rows)
