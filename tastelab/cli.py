"""Command-line interface: ``python -m tastelab <job> ...``, with job parameters as options.

Option types and defaults are inferred from the job's signature. Dataclass parameters, such as the
recommender's settings, are expanded into one option per field.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tastelab import plans, streaming
from tastelab.session import build_session
from tastelab.storage import releasing_stored_tables, write_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs exported via ``__all__`` by the modules in ``plans`` and ``streaming``."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, dest: str
) -> None:
    origin = get_origin(parameter.annotation)
    type_args = get_args(parameter.annotation)
    if origin is Literal:
        kwargs = {"choices": type_args}
    else:
        kwargs = {
            "type": type_args[0] if type_args else parameter.annotation,
            "nargs": "+" if origin is tuple else None,
            "metavar": parameter.name.upper(),
        }
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", dest=dest, **kwargs)


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if not is_dataclass(parameter.annotation):
        _add_option(parser, parameter, parameter.name)
        return
    parser.epilog = inspect.getdoc(parameter.annotation)
    for field in inspect.signature(parameter.annotation).parameters.values():
        default = getattr(parameter.default, field.name, field.default)
        # The option for the single required field is named after the parameter, e.g. --arrivals.
        name = parameter.name if default is field.empty else field.name
        option = field.replace(name=name, default=default)
        _add_option(parser, option, f"{parameter.name}.{field.name}")


def _build_argument(parameter: inspect.Parameter, options: Mapping[str, Any]) -> Any:
    param_type = parameter.annotation
    if not is_dataclass(param_type):
        return options[parameter.name]
    return param_type(
        *(options[f"{parameter.name}.{field.name}"] for field in fields(param_type))
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tastelab")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, optionally save and show its result, and release intermediate tables.

    ``jobs`` defaults to all discovered jobs.
    """
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    kwargs = {
        parameter.name: _build_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastelab").setLevel(logging.INFO)
    spark = build_session()
    with releasing_stored_tables(spark):
        result = job(spark, **kwargs)
        if options["save"]:
            result = write_table(result, options["save"])
        if options["show"]:
            result.show(options["show"], truncate=False)
