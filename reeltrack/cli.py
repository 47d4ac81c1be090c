"""Command-line interface: ``python -m reeltrack COMMAND FOLDER [options]``.

Each job and report is exposed as a subcommand of the same name, with arguments derived from its signature.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

from reeltrack.learning import genres, revenue, tomorrow
from reeltrack.model.terms import sort_for_report
from reeltrack.plans import (
    daily,
    incremental,
    landing,
    popularity,
    publish,
    raw,
    recovery,
    staging,
    star_schema,
)
from reeltrack.reports import (
    calendars,
    cards,
    estimates,
    explorer,
    kpis,
    people,
    quality,
    series,
    today,
    trends,
)
from reeltrack.session import build_session, tune_shuffle_partitions
from reeltrack.sources import files
from reeltrack.streaming import snapshots, titles

_MODULES = (
    *(
        daily,
        landing,
        raw,
        staging,
        recovery,
        star_schema,
        incremental,
        popularity,
        publish,
    ),
    *(snapshots, titles),
    *(
        today,
        kpis,
        cards,
        series,
        trends,
        calendars,
        people,
        estimates,
        explorer,
        quality,
    ),
    *(tomorrow, revenue, genres),
)

# argparse options for each parameter type. Parameters of other types are only available to Python callers.
_ARGUMENT_TYPES = {
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence: {"nargs": "*"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _MODULES,
) -> None:
    """Run the requested command from ``modules``, creating a session if ``spark`` is not provided."""
    options = vars(build_parser(modules).parse_args(argv))
    job, cores, order_by, num_rows, output_path = (
        options.pop(name) for name in ("job", "local", "order_by", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reeltrack").setLevel(logging.INFO)
    spark = spark or build_session(cores)
    _, input_param, *_ = inspect.signature(job).parameters
    tune_shuffle_partitions(spark, files.total_bytes(spark, options[input_param]))
    result = job(spark, **options)
    if order_by:
        result = sort_for_report(result, *order_by)
    if output_path:
        result.write.parquet(output_path)
    elif num_rows:
        result.show(num_rows, truncate=60)


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltrack", description="Run a job or a report on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in _discover_jobs(modules):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(command, parameter)
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of a cluster",
        )
        command.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN",
            help="sort the result; COLUMN:desc reverses",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder instead",
        )
    return parser


def _discover_jobs(modules: Sequence[ModuleType]) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in ``modules`` that take ``spark`` and return a DataFrame."""
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    "spark" in signature.parameters
                    and signature.return_annotation is DataFrame
                ):
                    yield function


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    kwargs = _ARGUMENT_TYPES.get(typing.get_origin(param_type) or param_type)
    if kwargs is None:
        return
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **kwargs)
    elif parameter.name == "run_start":
        now = (
            dt.datetime.now(dt.UTC)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )
        command.add_argument(
            "--run-start",
            default=now,
            help="default: now; give a run's own start to resume it",
        )
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        command.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            default=parameter.default,
            help=help_text,
            **kwargs,
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
