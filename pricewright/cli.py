"""Command-line interface: ``python -m pricewright <command> ...``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pricewright import plans, streaming
from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.settings import Settings
from pricewright.operators.encoding import MAX_INDICATORS
from pricewright.operators.selection import N_SELECTED
from pricewright.operators.splitting import DEFAULT_SEED
from pricewright.plans.catalogue import run_upsert_job
from pricewright.plans.end_to_end import run_end_to_end_job
from pricewright.plans.features import run_feature_job, run_mixed_layout_feature_job
from pricewright.plans.profile import run_profile_job
from pricewright.plans.refresh import run_model_refresh_job
from pricewright.plans.scoring import run_scoring_job
from pricewright.plans.selection import run_selection_job
from pricewright.plans.training import (
    BASELINE_SETTINGS,
    TUNED_SETTINGS,
    run_training_job,
)
from pricewright.plans.tuning import FULL_GRID, QUICK_GRID, run_grid_search_job
from pricewright.session import build_session
from pricewright.sources.tables import write_table
from pricewright.streaming.ingest import ingest_report, start_ingest

_MODELS = {"baseline": BASELINE_SETTINGS, "tuned": TUNED_SETTINGS}
_GRIDS = {"quick": QUICK_GRID, "full": FULL_GRID}


def find_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _report(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a report on a folder of Parquet tables."""
    report_df = find_reports()[name](spark, data_dir)
    return write_table(report_df, f"{output}/{name}") if output else report_df


def _upsert(spark: SparkSession, offers: str, feed: str, output_dir: str) -> DataFrame:
    """Merge a Parquet table of events into the stored catalogue."""
    return run_upsert_job(
        spark, spark.read.parquet(offers), spark.read.parquet(feed), output_dir
    )


def _ingest(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None
) -> DataFrame:
    """Append the CSV files that land in a folder to a table, each file once."""
    start_ingest(spark, input_dir, output_dir, interval=interval).awaitTermination()
    return ingest_report(spark, output_dir)


def _settings(text: str) -> Settings:
    return _MODELS.get(text) or Settings.from_values(json.loads(text))


def _grid(text: str) -> dict:
    return _GRIDS.get(text) or json.loads(text)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "input_dir": {"help": "a raw CSV file, or a folder of them"},
        "clean_csv": {"help": "the clean table that the features command wrote"},
        "table_csv": {
            "help": "a numeric CSV table, such as one that features or select wrote"
        },
        "model_dir": {
            "help": "a model that the train, search or refresh command saved"
        },
        "offers": {"help": "the Parquet table that the catalogue starts from"},
        "feed": {"help": "a Parquet table of events"},
        "saved_trees": {"help": "a Parquet table with the nodes of delivered models"},
        "name": {
            "choices": sorted(find_reports()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "data_dir": {"help": "the folder with the tables, as <table>.parquet"},
        "output_dir": {"help": "the folder for the job's tables"},
        "--output": {"help": "a folder in which to store the report, under its name"},
        "--strict": {
            "action": "store_true",
            "help": "fail if any specification is unreadable",
        },
        "--log-price": {
            "action": "store_true",
            "help": "fit the logarithm of the price",
        },
        "--settings": {
            "type": _settings,
            "default": argparse.SUPPRESS,
            "help": "baseline, tuned, or a JSON object of settings",
        },
        "--grid": {
            "type": _grid,
            "default": "quick",
            "help": "quick, full, or a JSON object of lists",
        },
        "--seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "the seed of the split and of sampling",
        },
        "--label": {
            "default": argparse.SUPPRESS,
            "help": "the column with the price, if not Price_euros",
        },
        "--key": {"help": "the column that identifies a row, if not laptop_id"},
        "--max-bins": {
            "type": int,
            "default": DEFAULT_MAX_BINS,
            "help": "bins per feature, up to 255",
        },
        "--max-indicators": {
            "type": int,
            "default": MAX_INDICATORS,
            "help": "the most indicator columns",
        },
        "--interval": {
            "help": "keep watching, and look this often, such as '1 minute'"
        },
        "-k": {
            "type": int,
            "default": N_SELECTED,
            "help": "how many features to choose",
        },
    }
    commands = {
        "profile": (run_profile_job, "input_dir output_dir --max-indicators"),
        "features": (run_feature_job, "input_dir output_dir --strict --max-indicators"),
        "features-by-name": (
            run_mixed_layout_feature_job,
            "input_dir output_dir --strict --max-indicators",
        ),
        "select": (run_selection_job, "clean_csv output_dir -k"),
        "train": (
            run_training_job,
            "table_csv output_dir --label --key --settings --log-price --seed --max-bins",
        ),
        "search": (
            run_grid_search_job,
            "table_csv output_dir --label --key --grid --seed --max-bins",
        ),
        "score": (run_scoring_job, "input_dir model_dir output_dir"),
        "end-to-end": (
            run_end_to_end_job,
            "input_dir output_dir --settings --seed --max-bins --max-indicators",
        ),
        "refresh": (
            run_model_refresh_job,
            "offers feed saved_trees output_dir --settings --seed --max-bins",
        ),
        "upsert": (_upsert, "offers feed output_dir"),
        "ingest": (_ingest, "input_dir output_dir --interval"),
        "report": (_report, "name data_dir --output"),
    }
    parser = argparse.ArgumentParser(
        prog="pricewright", description="Laptop price modelling."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in commands.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = options.pop("job")
    master = options.pop("master")
    job(SparkSession.getActiveSession() or build_session(master), **options).show()
