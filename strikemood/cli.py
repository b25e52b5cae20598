"""Command-line interface with one subcommand per job, exposing the job's keyword parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from strikemood.models.budget import Budget, parse_budget
from strikemood.plans import (
    ablation,
    features,
    full_study,
    incremental,
    learners,
    linear,
    news,
    preparation,
    pricing,
    quotes,
    snapshots,
)
from strikemood.session import build_session
from strikemood.sources.outputs import WRITE_OPTIONS, Table
from strikemood.streaming import news as news_streams
from strikemood.streaming import quotes as quote_streams

JOB_MODULES = (
    snapshots,
    quotes,
    features,
    news,
    pricing,
    preparation,
    linear,
    learners,
    ablation,
    full_study,
    incremental,
    quote_streams,
    news_streams,
)

# Option parsers for types that cannot be constructed directly from a string.
PARSERS = {date: date.fromisoformat, Budget: parse_budget}

# Help text for shared options. Job-specific options are documented in the job's description.
OPTION_HELP = {
    "output_dir": "where the job's tables go; by default a new folder under spark.checkpoint.dir",
    "tickers": "only these tickers",
    "sides": "only these of call and put",
    "splits_dir": "a preprocessing job's output folder, or one of train and test CSV files, instead of landed samples",
    "snapshots_dir": "the output folder of collect_option_snapshots, to use instead of the landed snapshots",
    "scores_dir": "the output folder of pivot_news_scores, whose sheet replaces the landed news scores",
    "input_root": "a folder tree of raw snapshot files, to use instead of the landed ones",
    "sheets_root": "a folder of signal sheets, to use instead of the landed ones",
    "budget": "study, tuning or screening, with any changes: screening,n_trials=5 (default: %(default)s)",
    "pace_files_per_batch": "the most files in one micro-batch; by default all that have landed",
    "pace_poll_seconds": "keep running and look for new files this often; by default end when all are consumed",
    "window_closes_before": "use closes before this date; by default the window's end",
}

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _is_settings_dataclass(default: Any) -> bool:
    return dataclasses.is_dataclass(default) and type(default) not in PARSERS


def _field_option_name(parameter: str, field: str) -> str:
    return field if parameter == "settings" else f"{parameter}_{field}"


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    """Add an option for a parameter, or one option per field for a settings dataclass."""
    if _is_settings_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                parser,
                _field_option_name(name, field.name),
                field.type,
                getattr(default, field.name),
            )
        return
    if isinstance(arg_type, types.UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {types.NoneType}
    kwargs: dict[str, Any] = {
        "default": default,
        "help": OPTION_HELP.get(name, "default: %(default)s"),
    }
    if typing.get_origin(arg_type) is Sequence:
        (arg_type,) = typing.get_args(arg_type)
        kwargs["nargs"] = "+"
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs.update(
            type=PARSERS.get(arg_type, arg_type), metavar=arg_type.__name__.upper()
        )
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _option_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if not _is_settings_dataclass(default):
        return getattr(args, name)
    fields = (field.name for field in dataclasses.fields(default))
    return type(default)(
        **{field: getattr(args, _field_option_name(name, field)) for field in fields}
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from the job signatures, so that adding a job requires no changes here."""
    parser = argparse.ArgumentParser(
        prog="strikemood",
        description="Option pricing with sentiment signals, on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--result",
            metavar="PATH",
            help="write the result as a table here instead of showing it",
        )
        command.add_argument(
            "--result-format", choices=list(WRITE_OPTIONS), default="parquet"
        )
        for parameter, default in (job.__kwdefaults__ or {}).items():
            _add_option(command, parameter, job.__annotations__[parameter], default)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and show or write its result."""
    args = build_parser().parse_args(argv)
    defaults = args.job.__kwdefaults__ or {}
    job_kwargs = {
        name: _option_value(args, name, default) for name, default in defaults.items()
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strikemood").setLevel(logging.INFO)

    spark = spark or build_session(f"strikemood {args.job.__name__}")
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.result:
        Table(spark, args.result, file_format=args.result_format).write(result_df)
    else:
        result_df.show(truncate=40)
