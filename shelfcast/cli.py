"""Command-line interface with one subcommand per job or stream and one option per parameter."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError, ShelfcastError
from shelfcast.jobs import (
    features,
    forecasting,
    history,
    ingest,
    startup,
    tables,
    training,
)
from shelfcast.plans.catalog import get_queries_by_name
from shelfcast.session import build_session
from shelfcast.sources.table import Table
from shelfcast.streaming import accuracy as accuracy_streams
from shelfcast.streaming import history as history_streams
from shelfcast.streaming import live_orders
from shelfcast.streaming import requests as request_streams
from shelfcast.streaming.runner import Pace


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a named query on a directory of tables and write the result to `output`, if given."""
    queries = get_queries_by_name()
    if name not in queries:
        raise InputError(f"Unknown query {name}. Choose from: {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return Table(spark, output).replace(result) if output else result


COMMANDS = [
    startup.start_up,
    ingest.ingest_uploads,
    ingest.ingest_requests,
    history.build_daily_history,
    history.merge_corrections,
    history.complete_history,
    history.check_readiness,
    history.list_violations,
    history.show_history,
    features.build_features,
    features.refresh_features,
    features.features_from_uploads,
    features.write_training_sets,
    features.assign_date_folds,
    training.train_model,
    training.search_settings,
    training.challenge_model,
    training.import_models,
    training.model_health,
    training.fit_demand_multipliers,
    forecasting.check_requests,
    forecasting.forecast_requests,
    forecasting.answer_requests,
    forecasting.try_promotion,
    forecasting.export_forecasts,
    forecasting.plan_orders,
    history_streams.follow_reports,
    history_streams.follow_uploads,
    history_streams.follow_corrections,
    history_streams.follow_serving_features,
    request_streams.follow_requests,
    live_orders.follow_requests_and_reports,
    request_streams.follow_request_traffic,
    accuracy_streams.follow_forecast_errors,
    tables.show_table,
    tables.export_table,
    tables.compact_table,
    query,
]

# Help text for each option, shared across commands.
OPTION_HELP = {
    "archive": "forecasts that were once issued",
    "bodies": "undecoded forecast calls: a table, or files such as 'calls/*.json'",
    "corrections": "feed of restated, added and deleted days",
    "cv_trees": "trees in each cross-validation fold",
    "data_dir": "folder that holds each input table as NAME.parquet",
    "features": "feature table",
    "forecasts": "stored daily forecasts",
    "fresh_history": "read the history anew for every batch of requests",
    "history": "sales history: CSV, Parquet or a stored table",
    "learner": "'sharded' or 'spark_ml'",
    "max_trees": "largest number of trees to try",
    "metadata": "JSON file with the feature_cols and test_mape of your own regressor",
    "model": "model store, folder of supplied models, or your own regressor",
    "output": "where to store the results",
    "reports": "sales rows as they were delivered",
    "requests": "forecast requests: a table, or files such as 'calls/*.json'",
    "stock": "stock counts",
    "store": "model store",
    "supplied": "folder with supplied_models.parquet and model_trees.parquet",
    "table": "table that another command stored",
    "uploads": "uploaded sales: a table of lines, or files such as 'uploads/*.csv'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    try:
        result = command(build_session(), **options)
        if isinstance(result, DataFrame):
            result.show()
        else:
            result.awaitTermination()
    except ShelfcastError as exc:
        print(f"shelfcast: {exc}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Demand forecasts and orders."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_command_options(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc),
            command,
        )
    return parser


def _add_command_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        add_option = partial(
            parser.add_argument, option, help=OPTION_HELP.get(parameter.name)
        )
        if parameter.annotation is Pace:
            parser.add_argument(
                "--interval", help='keep running, with a batch every "1 minute"'
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="largest size of a batch"
            )
        elif parameter.annotation is bool:
            add_option(action="store_true")
        elif parameter.default is parameter.empty:
            add_option(required=True)
        else:
            add_option(type=parameter.annotation, default=parameter.default)
