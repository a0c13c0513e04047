"""Loaders for the inputs shared by most jobs, covering every supported input format."""

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.models.base import Model
from shelfcast.models.foreign import load_foreign
from shelfcast.models.store import ModelStore
from shelfcast.models.supplied import load_active_model
from shelfcast.operators.history import (
    daily_history,
    has_day_key,
    latest_date,
    aggregate_by_day,
    get_latest_per_day,
)
from shelfcast.operators.request_json import decode_requests
from shelfcast.operators.requests import to_request_log, get_requested_skus
from shelfcast.operators.skew import prefilter_by_keys
from shelfcast.operators.splits import build_train_sku_codes
from shelfcast.operators.uploads import UPLOAD_ORDER
from shelfcast.session import materialize, run_concurrently
from shelfcast.sources import files, raw_files, schemas
from shelfcast.sources.inputs import open_input, read_input
from shelfcast.sources.table import Table


def load_reports(spark: SparkSession, location: str) -> DataFrame:
    """Load raw sales reports, generating a `record_id` per row if the column is missing.

    An uploaded line supersedes earlier ones for the same SKU and day, so ingested uploads are
    deduplicated to the latest line.
    """
    df = _load_history_rows(spark, location)
    if "record_id" in df.columns:
        return df
    if set(UPLOAD_ORDER) <= set(df.columns):
        return get_latest_per_day(df, UPLOAD_ORDER).withColumn(
            "record_id", F.xxhash64(*UPLOAD_ORDER)
        )
    return df.withColumn("record_id", F.monotonically_increasing_id())


def load_daily_history(
    spark: SparkSession,
    location: str,
    predicate: Column | None = None,
    skus: DataFrame | None = None,
) -> DataFrame:
    """Load the daily history from raw reports, ingested uploads, a history table or plain rows.

    Plain rows have the six history columns and are aggregated by SKU and date. `predicate` is a
    filter on `sku` and `date` that is applied before any rows are merged. `skus` is a best-effort
    prefilter, so the result may still include other SKUs.
    """
    df = _load_history_rows(spark, location).filter(has_day_key())
    if predicate is not None:
        df = df.filter(predicate)
    if skus is not None:
        df = prefilter_by_keys(df, skus, "sku")
    if "record_id" in df.columns:
        df = daily_history(df)
    elif set(UPLOAD_ORDER) <= set(df.columns):
        df = get_latest_per_day(df, UPLOAD_ORDER)
    elif not Table(spark, location).exists():
        df = aggregate_by_day(df)
    return df.select(*schemas.DAY_COLUMNS)


def load_day_keys(spark: SparkSession, location: str) -> DataFrame:
    """Load the distinct (`sku`, `date`) keys of `load_daily_history` without merging values."""
    return (
        _load_history_rows(spark, location)
        .filter(has_day_key())
        .select(*schemas.DAY_KEY)
        .distinct()
    )


def _load_history_rows(spark: SparkSession, location: str) -> DataFrame:
    df = open_input(spark, location, schemas.DAYS)
    schemas.require_columns(df, schemas.DAYS, location)
    return df


def load_upload_lines(spark: SparkSession, location: str) -> DataFrame:
    """Load upload lines from a table or from files such as `uploads/*.csv`."""
    if not files.has_suffix(location, ".csv"):
        return read_input(spark, location, schemas.UPLOAD_LINES)
    files.require_exists(spark, location)
    return raw_files.number_lines(raw_files.scan_lines(spark.read, location))


def load_request_bodies(spark: SparkSession, location: str) -> DataFrame:
    """Load raw forecast request bodies from a table or from files such as `calls/*.json`."""
    if not files.has_suffix(location, ".json"):
        return read_input(spark, location, schemas.REQUEST_BODIES)
    files.require_exists(spark, location)
    return raw_files.scan_bodies(spark.read, location)


def load_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Load forecast requests from a request log, ingested JSON or files such as `calls/*.json`."""
    if files.has_suffix(location, ".json"):
        return materialize(
            to_request_log(decode_requests(load_request_bodies(spark, location)))
        )
    df = open_input(spark, location, schemas.REQUEST_LOG)
    if "promo_start:date" in dict(df.dtypes).get("items", ""):
        df = to_request_log(df)
    return schemas.require_columns(df, schemas.REQUEST_LOG, location)


def load_pretrained_models(
    spark: SparkSession, model_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the metadata and trees of the pretrained models in `model_dir`."""
    metadata_df = read_input(
        spark, f"{model_dir}/supplied_models.parquet", schemas.SUPPLIED_MODELS
    )
    # Trees are validated node by node on load, so schema inference is unnecessary.
    trees_path = f"{model_dir}/model_trees.parquet"
    files.require_exists(spark, trees_path)
    return metadata_df, spark.read.schema(schemas.MODEL_TREES).parquet(trees_path)


def load_model(spark: SparkSession, location: str, metadata: str = "") -> Model:
    """Load the model used to serve requests.

    `location` is a directory of pretrained models, a model store, or a user-provided regressor.
    Only a regressor accepts a `metadata` file, which defaults to a `.json` sidecar file with the
    same base name, if one exists.
    """
    location = location.rstrip("/")
    if not files.exists(spark, location):
        raise ModelError(f"Model not found: {location}")
    is_spark_ml = files.exists(spark, f"{location}/metadata")
    if is_spark_ml or files.is_file(spark, location):
        sidecar_path = f"{posixpath.splitext(location)[0]}.json"
        if not metadata and files.exists(spark, sidecar_path):
            metadata = sidecar_path
        return load_foreign(spark, location, metadata)
    if metadata:
        raise ModelError(
            f"The models in {location} have their own metadata and take no other"
        )
    if files.exists(spark, f"{location}/supplied_models.parquet"):
        return load_active_model(*load_pretrained_models(spark, location))
    return ModelStore(spark, location).load()


def load_for_serving(
    spark: SparkSession, requests: str, history: str, model: str, metadata: str = ""
) -> tuple[DataFrame, DataFrame, Model]:
    """Load the request log, the daily history of the requested SKUs, and the model."""

    def load_log_and_history() -> tuple[DataFrame, DataFrame]:
        request_log = load_request_log(spark, requests)
        return request_log, load_daily_history(
            spark, history, skus=get_requested_skus(request_log)
        )

    loaders = [partial(load_model, spark, model, metadata), load_log_and_history]
    regressor, (request_log, daily_df) = run_concurrently(spark, loaders)
    return request_log, daily_df, regressor


def load_sku_codes(spark: SparkSession, model: str, history: str) -> DataFrame:
    """Load the SKU codes a model was trained with, or derive them from `history` as a fallback."""
    store = ModelStore(spark, model)
    stored_codes = store.sku_codes() if store.in_service() else None
    if stored_codes is not None:
        return stored_codes
    keys = load_day_keys(spark, history)
    return build_train_sku_codes(keys, latest_date(keys))
