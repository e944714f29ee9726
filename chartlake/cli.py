"""Command-line interface: ``python -m chartlake GROUP JOB [options]``.

Each group maps to a module. Its jobs are the public functions that return a DataFrame and have a
CLI option for every parameter. Jobs are discovered automatically and need no registration here.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.gold import TABLES
from chartlake.operators.quality import Thresholds
from chartlake.plans import (
    bronze,
    catalog,
    categories,
    dated,
    estimates,
    gate,
    gold,
    incremental,
    inspection,
    maintenance,
    medallion,
    rankings,
    running,
    silver,
    trends,
    validation,
)
from chartlake.session import build_session
from chartlake.sources.lake import Lake
from chartlake.sources.raw_files import DELIVERY_FOLDERS
from chartlake.streaming import ingest, totals
from chartlake.streaming.feed import Feed

Job = Callable[..., DataFrame]

GROUPS = {
    "medallion": medallion,
    "bronze": bronze,
    "incremental": incremental,
    "categories": categories,
    "silver": silver,
    "dated": dated,
    "maintenance": maintenance,
    "gate": gate,
    "gold": gold,
    "running": running,
    "catalog": catalog,
    "validation": validation,
    "inspection": inspection,
    "rankings": rankings,
    "trends": trends,
    "estimates": estimates,
    "stream-rows": ingest,
    "stream-totals": totals,
}
GATE_FAILED_EXIT_CODE = 3

_GOLD_TABLES = {table.name: table for table in TABLES}

# CLI option for each job parameter. Required unless the job defines a default.
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables, each as NAME.parquet"},
    "raw_dir": {"help": "root folder of the delivered CSV and JSON files"},
    "folders": {
        "help": "a dataset's delivery folders, as in csv=charts,archive",
        "nargs": "+",
    },
    "days_dir": {"help": "existing Parquet in year=/month=/day= folders"},
    "lake": {"help": "root folder of the lake; a new one must be empty"},
    "feed": {"help": "folder that Parquet files keep arriving in"},
    "table": {"help": "name of a table or view in the lake's database"},
    "gold_table": {"help": "which Gold table", "choices": list(_GOLD_TABLES)},
    "alerts_folder": {
        "help": "folder of the alert table in the lake; empty for no alert"
    },
    "load_id": {"help": "name of this load; a retry must use the same one"},
    "regions": {"help": "regions, spelled exactly as in Silver", "nargs": "+"},
    "limit": {"help": "length of the ranking", "type": int},
    "first_day": {"help": "first chart day to include", "type": date.fromisoformat},
    "last_day": {"help": "last chart day to include", "type": date.fromisoformat},
    "learn_before": {
        "help": "first chart day not to learn from",
        "type": date.fromisoformat,
    },
    "first_open_day": {
        "help": "first chart day still being loaded",
        "type": date.fromisoformat,
    },
    "target_file_bytes": {
        "help": "size that merged files should come near",
        "type": int,
    },
    "statement": {"help": "one Spark SQL statement"},
}
# Optional settings associated with a parameter, as (type, default, help text).
_SETTINGS = {
    "spark": {"master": (str, None, "Spark master, if spark-submit does not give it")},
    "lake": {
        "database": (str, None, "catalog database; by default named after the lake")
    },
    "thresholds": {
        "min_rows": (int, Thresholds.min_rows, "fewest rows that pass"),
        "max_null_percent": (
            float,
            Thresholds.max_null_percent,
            "most nulls that pass",
        ),
    },
    "feed": {
        "files_per_batch": (int, Feed.files_per_batch, "most files in one batch"),
        "interval": (
            str,
            None,
            "keep polling, as in '1 minute', instead of ending when idle",
        ),
    },
}
# Predicates on each gated job's result that check whether the quality gate passed.
_PASS_CHECKS: dict[Job, Callable[[DataFrame], bool]] = {
    gate.gate_verdict: lambda verdict_df: verdict_df.first().quality_passed,
    gate.strict_gate: lambda verdict_df: not verdict_df.first().errors,
    gold.gated_refresh: lambda verdict_df: verdict_df.first().quality_passed,
    medallion.bronze_to_gold: lambda totals_df: not totals_df.isEmpty(),
    medallion.files_to_gold: lambda totals_df: not totals_df.isEmpty(),
}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs, keyed by CLI command name."""
    return {
        name.replace("_", "-"): function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
        and set(inspect.signature(function).parameters) <= {*_OPTIONS, *_SETTINGS}
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand per group and a nested subcommand per job."""
    parser = argparse.ArgumentParser(
        "chartlake", description="Run a job of the video-chart lake."
    )
    groups = parser.add_subparsers(required=True, metavar="GROUP")
    for group, module in GROUPS.items():
        group_parser = groups.add_parser(
            group, help=_get_doc_summary(module), description=module.__doc__
        )
        jobs = group_parser.add_subparsers(required=True, metavar="JOB")
        for name, job in discover_jobs(module).items():
            _add_options(
                jobs.add_parser(
                    name, help=_get_doc_summary(job), description=job.__doc__
                ),
                job,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return ``GATE_FAILED_EXIT_CODE`` if a quality gate fails, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark, job = build_session(args.master), args.job
    kwargs = {
        name: _resolve_argument(name, spark, args)
        for name in inspect.signature(job).parameters
    }
    result_df = job(
        **{name: value for name, value in kwargs.items() if value is not None}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return (
        GATE_FAILED_EXIT_CODE
        if job in _PASS_CHECKS and not _PASS_CHECKS[job](result_df)
        else 0
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name in _OPTIONS:
            required = parameter.default is parameter.empty
            parser.add_argument(_format_flag(name), required=required, **_OPTIONS[name])
    for name in dict.fromkeys([*parameters, "spark"]):
        for setting, (arg_type, default, help_text) in _SETTINGS.get(name, {}).items():
            parser.add_argument(
                _format_flag(setting), type=arg_type, default=default, help=help_text
            )
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    parser.set_defaults(job=job)


def _resolve_argument(
    name: str, spark: SparkSession, args: argparse.Namespace
) -> object:
    """Return the value for a job parameter, or ``None`` to use its default."""
    match name:
        case "spark":
            return spark
        case "lake":
            return args.lake and Lake.open(spark, args.lake, args.database)
        case "feed":
            return Feed(args.feed, args.files_per_batch, args.interval)
        case "thresholds":
            return Thresholds(args.min_rows, args.max_null_percent)
        case "folders":
            overrides = (entry.partition("=") for entry in args.folders or [])
            return DELIVERY_FOLDERS | {
                dataset: names.split(",") for dataset, _, names in overrides
            }
        case "gold_table":
            return _GOLD_TABLES.get(args.gold_table)
        case _:
            return getattr(args, name)
