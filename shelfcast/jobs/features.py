"""Jobs that write the feature table and the training sets derived from it."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.jobs.ingest import ingest_uploads, filter_new_uploads
from shelfcast.jobs.loading import load_day_keys, load_daily_history
from shelfcast.operators import splits
from shelfcast.operators.corrections import (
    recompute_affected_features,
    apply_changes_to_history,
    earliest_change_dates,
    get_latest_changes,
)
from shelfcast.operators.features import add_features
from shelfcast.operators.history import latest_date, get_latest_per_day
from shelfcast.operators.uploads import UPLOAD_ORDER
from shelfcast.session import materialize_as_parquet, materialize, run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.inputs import read_input
from shelfcast.sources.schemas import DAY_KEY
from shelfcast.sources.table import TOMBSTONE_COLUMN, Table


def build_features(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Compute features for every SKU and day, overwriting any existing feature table."""
    return Table(spark, output).replace(
        add_features(load_daily_history(spark, history))
    )


def refresh_features(
    spark: SparkSession, history: str, corrections: str, features: str
) -> DataFrame:
    """Incrementally refresh an existing feature table, writing only the affected rows.

    Applies the corrections and adds any days in the history that are missing from the table.
    `history` may or may not include these corrections, but must include all earlier ones. Days
    already in the table are updated only through corrections.
    """
    table = Table(spark, features)
    if not table.exists():
        raise InputError(f"There is no feature table to refresh at {features}")
    changes = materialize(
        get_latest_changes(read_input(spark, corrections, schemas.CORRECTIONS))
    )
    new_keys = load_day_keys(spark, history).join(table.read(), DAY_KEY, "left_anti")
    start_dates = materialize_as_parquet(
        earliest_change_dates(new_keys.unionByName(changes.select(*DAY_KEY)))
    )
    updates = recompute_affected_features(
        apply_changes_to_history(
            load_daily_history(spark, history, skus=start_dates), changes
        ),
        start_dates,
    )
    tombstones = changes.filter("is_delete").select(
        *DAY_KEY, F.col("is_delete").alias(TOMBSTONE_COLUMN)
    )
    table.upsert(updates.unionByName(tombstones, allowMissingColumns=True), DAY_KEY)
    return table.read()


def features_from_uploads(
    spark: SparkSession, uploads: str, history: str, features: str
) -> DataFrame:
    """Ingest new CSV uploads and update the feature table.

    `history` is the directory for the `ingest_uploads` tables, `days` (the latest record per SKU
    and day) and `applied`. An upload is recorded in `applied` only after its features are written,
    so the next run recovers from an interrupted one.
    """
    ingest_uploads(spark, uploads, history)
    days_table = Table(spark, f"{history}/days", lookup_by=["sku"])
    applied_table = Table(spark, f"{history}/applied")
    feature_table = Table(spark, features)
    pending = materialize_as_parquet(
        filter_new_uploads(Table(spark, f"{history}/history").read(), applied_table)
    )
    days_table.upsert(get_latest_per_day(pending, UPLOAD_ORDER), DAY_KEY, UPLOAD_ORDER)
    if feature_table.exists():
        feature_table.upsert(
            recompute_affected_features(
                days_table.lookup(pending), earliest_change_dates(pending)
            ),
            DAY_KEY,
        )
    else:
        feature_table.replace(
            add_features(days_table.read().select(*schemas.DAY_COLUMNS))
        )
    applied_table.append(pending.select("upload_id").distinct())
    return feature_table.read()


def load_feature_matrix(
    spark: SparkSession, features: str
) -> tuple[DataFrame, DataFrame]:
    """Load a feature table and return its model matrix and SKU codes.

    The matrix is materialized so the codes are joined once rather than on every training pass.
    """
    features_df = read_input(spark, features, schemas.FEATURES)
    sku_codes, last_day = _get_sku_codes_and_last_day(features_df)
    return (
        materialize_as_parquet(
            splits.build_model_matrix(features_df, sku_codes, last_day)
        ),
        sku_codes,
    )


def build_feature_matrix(
    spark: SparkSession, history: str
) -> tuple[DataFrame, DataFrame]:
    """Build the model matrix (not materialized) and SKU codes directly from the sales history."""
    features_df, (sku_codes, last_day) = run_concurrently(
        spark,
        [
            lambda: add_features(load_daily_history(spark, history)),
            lambda: _get_sku_codes_and_last_day(load_day_keys(spark, history)),
        ],
    )
    return splits.build_model_matrix(features_df, sku_codes, last_day), sku_codes


def _get_sku_codes_and_last_day(
    df: DataFrame,
) -> tuple[DataFrame, datetime.date | None]:
    last_day = latest_date(df)
    return materialize_as_parquet(splits.build_train_sku_codes(df, last_day)), last_day


def write_training_sets(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write the `sku_codes` and `matrix` tables, with `matrix` partitioned by train/test split."""
    matrix, sku_codes = build_feature_matrix(spark, history)
    Table(spark, f"{output}/sku_codes").replace(sku_codes)
    return Table(spark, f"{output}/matrix").replace(matrix, partition_by=["split"])


def assign_date_folds(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write each training row's date-based cross-validation fold and return a fold summary."""
    train_df, _ = splits.split_by_time(load_day_keys(spark, history))
    return splits.describe_folds(
        Table(spark, output).replace(splits.assign_folds_by_date(train_df))
    )
