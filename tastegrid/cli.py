"""Command-line interface: `python -m tastegrid JOB INPUT [--output FOLDER] [job options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.profiles import HISTORY_ORDER
from tastegrid.operators.recommend import SCORE_DESC_ORDER
from tastegrid.plans import (
    end_to_end,
    evaluation,
    loading,
    preparation,
    serving,
    training,
    updating,
)
from tastegrid.sources.versioned import sort_by_columns, overwrite_table
from tastegrid.streaming import aggregates, ingest, retraining
from tastegrid.streaming import serving as live_serving

_BATCH_MODULES = (
    end_to_end,
    loading,
    preparation,
    training,
    updating,
    evaluation,
    serving,
)
_STREAM_MODULES = (ingest, aggregates, live_serving, retraining)
_MODULES = (*_BATCH_MODULES, *_STREAM_MODULES)

# Sort keys for the reports whose row order is significant.
_OUTPUT_SORT_ORDERS = {
    preparation.user_history: HISTORY_ORDER,
    serving.recommendation_report: SCORE_DESC_ORDER,
    serving.user_report: serving.REPORT_ORDER,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameters are `spark, data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _MODULES,
    program: str = "tastegrid",
    description: str = "Movie recommendations on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per keyword-only parameter."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        subparser.add_argument("input", help="the folder with the job's input")
        subparser.add_argument(
            "--output", help="write the job's tables, or else its `result`, here"
        )
        _add_options(subparser, job.__kwdefaults__ or {}, get_type_hints(job))
    return parser


def _add_options(
    parser: argparse.ArgumentParser, defaults: dict, type_hints: dict
) -> None:
    """Add a flag for each parameter, expanding dataclass parameters into one flag per field."""
    for name, default in defaults.items():
        if is_dataclass(default):
            _add_options(parser, asdict(default), get_type_hints(type_hints[name]))
            continue
        kwargs = {"type": next(iter(get_args(type_hints[name])), type_hints[name])}
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs["nargs"] = "+"
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _resolve_job_kwargs(defaults: dict, args: dict) -> dict:
    """Convert the parsed `_add_options` flags to job keyword arguments, rebuilding dataclasses."""
    return {
        name: (
            replace(default, **_resolve_job_kwargs(asdict(default), args))
            if is_dataclass(default)
            else args[name]
        )
        for name, default in defaults.items()
    }


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job and show the first rows of its result."""
    args = (parser or build_parser()).parse_args(argv)
    job = args.function
    job_kwargs = _resolve_job_kwargs(job.__kwdefaults__ or {}, vars(args))
    writes_tables = "output_dir" in inspect.signature(job).parameters
    if writes_tables:
        job_kwargs["output_dir"] = args.output

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tastegrid {args.job}").getOrCreate()
    result = job(spark, args.input, **job_kwargs)
    sort_order = _OUTPUT_SORT_ORDERS.get(job, ())
    if args.output and not writes_tables:
        result = overwrite_table(result, f"{args.output}/result", sort_order)
    sort_by_columns(result, sort_order).show(truncate=60)
