"""The command line: one subcommand per job."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayline.features.new_period import DEFAULT_EXPIRY_LIMIT, DEFAULT_WINDOW
from stayline.models.preparation import (
    STANDARD_SPEC,
    DEFAULT_CORRELATION_LIMIT,
    CALENDAR_SPEC,
)
from stayline.models.search import Search
from stayline.operators.calendar import DateWindow
from stayline.operators.drift import METRICS
from stayline.plans import (
    data_job,
    explanations,
    loading,
    monitoring,
    scoring,
    training,
)
from stayline.plans.control import Warehouse
from stayline.plans.refresh import run_refresh
from stayline.plans.settings import LOAD_MODES, Settings, Sources
from stayline.queries import (
    cleaning,
    deliveries,
    drift,
    evaluation,
    exploration,
    features,
    modelling,
    preparation,
)
from stayline.runtime import build_session

_ANALYSES = (
    cleaning,
    deliveries,
    drift,
    evaluation,
    exploration,
    features,
    modelling,
    preparation,
)
_ROWS_SHOWN = 40


def load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the four CSV sources into the store and account for their rows."""
    return loading.build_load_summary(
        loading.run_load(
            spark, _build_sources(options), options.store, _build_settings(options)
        ).features
    )


def data(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the feature tables and the training matrix."""
    return data_job.build_run_summary(
        data_job.run_data_job(
            spark, _build_sources(options), options.store, _build_settings(options)
        )
    )


def model(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the features, then tune, test and register a model."""
    trained = training.run_model_job(
        spark, _build_sources(options), options.store, _build_settings(options)
    )
    return trained.run.tables.read(training.TRIALS_TABLE).orderBy("trial")


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the features, then train, test and register a model with the default settings."""
    trained = training.run_model_job(
        spark,
        _build_sources(options),
        options.store,
        _build_settings(options),
        tune=False,
    )
    logged = (
        Warehouse(spark, options.store)
        .models.runs()
        .filter(f"model_version = {trained.model.version}")
    )
    return logged.select("model_version", "kind", "name", "value")


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a delivery of logs and transactions, and bring the features and the matrix up to date."""
    warehouse = run_refresh(
        spark,
        _build_sources(options),
        options.store,
        _build_settings(options),
        options.run_date,
    )
    return data_job.build_run_summary(warehouse)


def monitor(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure the drift of the new period and rerun what it calls for."""
    return monitoring.run_drift_job(
        spark,
        _build_sources(options),
        options.store,
        options.metric,
        _build_settings(options),
    )


def infer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the new period's members with a registered model."""
    return scoring.run_inference_job(
        spark,
        _build_sources(options),
        options.store,
        options.version,
        _build_settings(options),
    )


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score uploaded CSV files of member summaries and append them to the prediction table."""
    table = scoring.score_uploads(
        spark, options.uploads, options.store, options.version, options.multiline
    )
    return scoring.build_predictions_view(table)


def reasons(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the stored reasons for one member's score."""
    return explanations.read_member_reasons(
        Warehouse(spark, options.store), options.member
    )


def analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made analysis, such as exploration.missing_shares, on a folder of Parquet tables."""
    if (
        options.store
        and "location" not in inspect.signature(options.analysis).parameters
    ):
        raise SystemExit(
            f"{options.analysis.__name__} stores nothing, so it takes no --store"
        )
    result = options.analysis(
        spark, options.tables, **({"location": options.store} if options.store else {})
    )
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, and show the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayline").setLevel(logging.INFO)
    options.command(build_session(), options).show(_ROWS_SHOWN, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayline", description="Churn jobs for a subscription service."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for command in (
        load,
        data,
        refresh,
        train,
        model,
        monitor,
        infer,
        score,
        reasons,
        analyse,
    ):
        parsers[command] = subcommands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def option(commands: Sequence[Callable], name: str, **details) -> None:
        for command in commands:
            parsers[command].add_argument(name, **details)

    jobs = (load, data, refresh, train, model, monitor, infer)
    day = dt.date.fromisoformat
    option(
        [*jobs, score, reasons],
        "--store",
        required=True,
        help="folder of the stores and the model registry",
    )
    option(
        [*jobs, score],
        "--multiline",
        action="store_true",
        help="allow line breaks in quoted CSV values",
    )
    option(jobs, "--history", help="folder of the history's CSV sources")
    option(jobs, "--new", help="folder of the new period's CSV sources")
    option(
        jobs,
        "--mode",
        choices=LOAD_MODES,
        default="history",
        help="which sources to load",
    )
    option(
        jobs,
        "--start",
        type=day,
        default=DEFAULT_WINDOW.start,
        help="first day of the new period",
    )
    option(
        jobs,
        "--end",
        type=day,
        default=DEFAULT_WINDOW.end,
        help="last day of the new period",
    )
    option(
        jobs,
        "--expiry-limit",
        type=day,
        default=DEFAULT_EXPIRY_LIMIT,
        help="first implausible expiry",
    )
    option(
        jobs,
        "--calendar",
        action=argparse.BooleanOptionalAction,
        default=False,
        help="add calendar features",
    )
    option(
        jobs,
        "--drop-correlated",
        action="store_true",
        help="leave out features that repeat an earlier one",
    )
    option(
        jobs,
        "--correlation-limit",
        type=float,
        default=DEFAULT_CORRELATION_LIMIT,
        help="what counts as repeating",
    )
    option(
        jobs,
        "--training-partitions",
        type=int,
        help="how to divide the examples; by their number by default",
    )
    option(
        jobs,
        "--trials",
        type=int,
        default=Search().trials,
        help="settings to try when tuning",
    )
    option(
        jobs,
        "--adaptive",
        action="store_true",
        help="choose trials by the results of earlier ones",
    )
    option(
        jobs,
        "--rebuild",
        action="store_true",
        help="write tables anew even if finished ones exist",
    )
    option(jobs, "--strict-dates", action="store_true", help="stop at invalid dates")
    option(
        [refresh],
        "--run-date",
        type=day,
        help="the day to record the delivery under; today by default",
    )
    option([reasons], "member", help="the member's key")
    option(
        [monitor],
        "--metric",
        choices=METRICS,
        default="std",
        help="the statistic to compare",
    )
    option(
        [infer, score],
        "--version",
        type=int,
        help="model version; the latest by default",
    )
    option([score], "uploads", nargs="+", help="CSV files, or folders of them")
    option(
        [analyse],
        "analysis",
        type=_analysis,
        help="<module>.<function> of stayline.queries",
    )
    option([analyse], "tables", help="folder of <table>.parquet")
    option([analyse], "--store", help="lasting folder for what the analysis stores")
    option([analyse], "--output", help="new folder for the result, as Parquet")
    parsers[monitor].set_defaults(calendar=True)
    return parser


def _analysis(name: str) -> Callable[[SparkSession, str], DataFrame]:
    topic, _, function = name.partition(".")
    for module in _ANALYSES:
        if module.__name__.endswith(f".{topic}") and hasattr(module, function):
            return getattr(module, function)
    raise argparse.ArgumentTypeError(f"there is no analysis {name}")


def _build_sources(options: argparse.Namespace) -> Sources:
    return Sources(options.history, options.new, options.multiline)


def _build_settings(options: argparse.Namespace) -> Settings:
    limit = options.correlation_limit if options.drop_correlated else None
    return Settings(
        mode=options.mode,
        window=DateWindow(options.start, options.end),
        expiry_limit=options.expiry_limit,
        recipe=replace(
            CALENDAR_SPEC if options.calendar else STANDARD_SPEC,
            correlation_limit=limit,
        ),
        search=Search(trials=options.trials, adaptive=options.adaptive),
        rebuild=options.rebuild,
        strict_dates=options.strict_dates,
        training_partitions=options.training_partitions,
    )
