"""Jobs that build, correct, gap-fill and validate the daily sales history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.loading import load_daily_history, load_reports
from shelfcast.operators import quality
from shelfcast.operators.corrections import (
    CHANGE_ORDER,
    get_latest_changes,
    with_change_actions,
)
from shelfcast.operators.history import fill_missing_days, daily_history, has_day_key
from shelfcast.session import run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import export_csv
from shelfcast.sources.inputs import read_input
from shelfcast.sources.table import TOMBSTONE_COLUMN, Table


def build_daily_history(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Merge raw sales reports into the `days` table and export it to `csv`.

    Rows with a missing key are written to `quarantine`.
    """
    raw_df = load_reports(spark, reports)
    missing_key_df = raw_df.filter(~has_day_key()).distinct()
    daily_df, _ = run_concurrently(
        spark,
        [
            partial(Table(spark, f"{output}/days").replace, daily_history(raw_df)),
            partial(Table(spark, f"{output}/quarantine").replace, missing_key_df),
        ],
    )
    export_csv(daily_df.select(*schemas.DAY_COLUMNS), f"{output}/csv")
    return daily_df


def upsert_changes(
    table: Table, changes: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert deduplicated changes into a history table without rewriting unaffected days."""
    updates = changes.withColumnRenamed("is_delete", TOMBSTONE_COLUMN)
    table.upsert(updates, schemas.DAY_KEY, CHANGE_ORDER, batch_id)


def merge_corrections(
    spark: SparkSession, history: str, corrections: str, output: str
) -> DataFrame:
    """Apply a change feed to the `days` table, routing changes with no key to `rejected_changes`.

    The table is initialized from `history` on the first run. The `action` column of the result
    records how each day changed relative to `history`.
    """
    change_feed = read_input(spark, corrections, schemas.CORRECTIONS)
    original_df = load_daily_history(spark, history)
    table = Table(spark, f"{output}/days")
    if not table.exists():
        original_df = table.replace(original_df)
    Table(spark, f"{output}/rejected_changes").replace(
        change_feed.filter(~has_day_key()).distinct()
    )
    upsert_changes(
        table, with_change_actions(get_latest_changes(change_feed), original_df)
    )
    return table.read().fillna("kept", ["action"])


def complete_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write the history with missing dates filled in between each SKU's first and last date."""
    return Table(spark, output).replace(
        fill_missing_days(load_daily_history(spark, history))
    )


def check_readiness(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Write a data quality report on whether the sales reports are ready for training."""
    raw_df = load_reports(spark, reports)
    return Table(spark, output).replace(quality.readiness_report(raw_df))


def list_violations(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Write the sales reports that fail validation, one row per report and violated rule."""
    raw_df = load_reports(spark, reports)
    return Table(spark, output).replace(quality.find_value_violations(raw_df))


def show_history(spark: SparkSession, history: str, sku: str) -> DataFrame:
    """Return one SKU's daily history ordered by date, reading only the data needed."""
    return load_daily_history(spark, history, F.col("sku") == sku).orderBy("date")
