"""Access to a shop's input tables and the base DataFrames shared across queries."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.features import build_features, build_feature_matrix
from shelfcast.jobs.loading import (
    load_day_keys,
    load_daily_history,
    load_pretrained_models,
)
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.supplied import load_active_model
from shelfcast.operators.features import add_features
from shelfcast.operators.history import latest_date
from shelfcast.operators.requests import get_requested_skus, get_valid_requests
from shelfcast.operators.serving import build_sku_profiles
from shelfcast.operators.splits import build_train_sku_codes
from shelfcast.session import new_work_dir, run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.inputs import read_input

TABLES = {
    "sales_history": schemas.SALES_REPORTS,
    "upload_lines": schemas.UPLOAD_LINES,
    "sales_corrections": schemas.CORRECTIONS,
    "stock_counts": schemas.STOCK_COUNTS,
    "forecast_requests": schemas.REQUEST_LOG,
    "request_bodies": schemas.REQUEST_BODIES,
    "forecast_archive": schemas.FORECAST_ARCHIVE,
    "supplied_models": schemas.SUPPLIED_MODELS,
    "model_trees": schemas.MODEL_TREES,
    "model_files": schemas.MODEL_FILES,
}


class Shop:
    """Data access layer for the `TABLES` stored under `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def location(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table and validate it against its schema."""
        return read_input(self.spark, self.location(table), TABLES[table])

    def gather(self, *loaders: Callable[["Shop"], object]) -> list:
        """Run loader methods, such as `Shop.model`, concurrently and return their results."""
        return run_concurrently(
            self.spark, [partial(loader, self) for loader in loaders]
        )

    def days(self) -> DataFrame:
        """Load the daily sales history."""
        return load_daily_history(self.spark, self.location("sales_history"))

    def requested_days(self) -> DataFrame:
        """Load the daily history for the requested SKUs; other SKUs may be included."""
        skus = get_requested_skus(self.read("forecast_requests"))
        return load_daily_history(self.spark, self.location("sales_history"), skus=skus)

    def day_keys(self) -> DataFrame:
        """Load the (sku, date) keys of the daily history."""
        return load_day_keys(self.spark, self.location("sales_history"))

    def last_day(self) -> datetime.date | None:
        """Return the latest date in the history."""
        return latest_date(self.day_keys())

    def sku_codes(self) -> DataFrame:
        """Build the label encoding for SKUs in the training set."""
        return build_train_sku_codes(self.day_keys(), self.last_day())

    def archive_and_days(self) -> tuple[DataFrame, DataFrame]:
        """Load the forecast archive and the daily history filtered to its date range."""
        archive_df = self.read("forecast_archive")
        in_range = F.col("date").between(
            *archive_df.agg(F.min("date"), F.max("date")).first()
        )
        return archive_df, load_daily_history(
            self.spark, self.location("sales_history"), in_range
        )

    def profiles(self) -> DataFrame:
        """Build each SKU's sales time series and serving features."""
        return build_sku_profiles(self.days())

    def requested_profiles(self) -> DataFrame:
        """Build profiles for the requested SKUs; other SKUs may be included."""
        return build_sku_profiles(self.requested_days())

    def features(self) -> DataFrame:
        """Compute features for each SKU and date."""
        return add_features(self.days())

    def store_features(self) -> str:
        """Write the feature table to the shared directory and return its path."""
        output_path = new_work_dir(self.spark)
        build_features(self.spark, self.location("sales_history"), output_path)
        return output_path

    def matrix(self) -> DataFrame:
        """Build the feature matrix with the label and train/test split for each SKU and date."""
        return build_feature_matrix(self.spark, self.location("sales_history"))[0]

    def requests(self) -> DataFrame:
        """Load the valid forecast requests."""
        return get_valid_requests(self.read("forecast_requests"))

    def model(self) -> TreeEnsemble:
        """Load the active pretrained model."""
        return load_active_model(*load_pretrained_models(self.spark, self.data_dir))

    def serving_inputs(self) -> dict[str, str]:
        """Return the input paths for the serving jobs, keyed by parameter name."""
        return {
            "requests": self.location("forecast_requests"),
            "history": self.location("sales_history"),
            "model": self.data_dir,
        }
