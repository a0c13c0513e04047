"""Queries that evaluate pretrained models and previously issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.loading import load_pretrained_models
from shelfcast.jobs.training import import_models
from shelfcast.models import supplied
from shelfcast.models.health import check_model_files
from shelfcast.operators import accuracy, holdout
from shelfcast.operators.splits import split_train_test
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir


def supplied_model_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pretrained models and report whether each can be served."""
    return import_models(spark, data_dir, new_work_dir(spark)).drop("held_back")


def model_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model file loads and scores with its metadata; include its reported error."""
    return check_model_files(Shop(spark, data_dir).read("model_files"))


def supplied_model_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pretrained model's features by split count importance."""
    return supplied.split_counts(*load_pretrained_models(spark, data_dir))


def supplied_model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pretrained models' errors on the latest 61 days with supplier-reported errors."""
    metadata, trees = load_pretrained_models(spark, data_dir)
    models = {
        row.model_id: supplied.load(row, trees)
        for row in supplied.get_valid_models(metadata, trees)
    }
    _, test_df = split_train_test(Shop(spark, data_dir).matrix())
    return holdout.model_scores(test_df, models)


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare issued forecasts with actual sales by model, lead time and promotion status."""
    return accuracy.accuracy_by_lead(*Shop(spark, data_dir).archive_and_days())


def best_model_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model whose issued forecasts had the lowest MAPE for each SKU."""
    return accuracy.best_model_per_sku(*Shop(spark, data_dir).archive_and_days())


def worst_forecast_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten SKUs with the largest total absolute forecast error in each month."""
    return accuracy.worst_skus(*Shop(spark, data_dir).archive_and_days())


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error percentiles of issued forecasts, for sizing safety stock."""
    return accuracy.error_percentiles(*Shop(spark, data_dir).archive_and_days())
