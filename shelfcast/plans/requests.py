"""Queries on forecast requests and their serving features."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.forecasting import check_requests
from shelfcast.operators import continuation, orders, requests, serving
from shelfcast.operators.features import MODEL_INPUTS
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir


def request_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request is valid and within the planning form's bounds."""
    requests_path = Shop(spark, data_dir).location("forecast_requests")
    return check_requests(spark, requests_path, new_work_dir(spark))


def promo_schedule_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each request's promotions by SKU and compute their date coverage."""
    return requests.with_schedule_coverage(
        requests.build_promo_schedules(Shop(spark, data_dir).requests())
    )


def forecast_horizon_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item and forecast date with the active promotion, if any."""
    horizon_df = requests.explode_horizon_days(
        requests.build_promo_schedules(Shop(spark, data_dir).requests())
    )
    return requests.expand_to_items(horizon_df, "is_promo", "discount", "promo_item_ix")


def promo_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping promotions per request and SKU, where the earlier item takes precedence."""
    return requests.find_overlapping_promos(Shop(spark, data_dir).requests())


def approx_top_requested_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with at least 0.5% of requested items, as candidates for precomputed forecasts."""
    return requests.get_top_requested_skus(Shop(spark, data_dir).requests())


def serving_features_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest lag and rolling features used to forecast each SKU."""
    return serving.compute_latest_features(Shop(spark, data_dir).days())


def stock_before_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sales value before each requested promotion as a proxy for stock."""
    inputs = Shop(spark, data_dir).gather(Shop.requests, Shop.requested_profiles)
    return orders.stock_before_promo(*inputs)


def point_in_time_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features as of request time to avoid data leakage in replays."""
    shop = Shop(spark, data_dir)
    request_skus_df = requests.build_promo_schedules(shop.requests()).select(
        "request_id", "sku", "received_at"
    )
    return serving.with_point_in_time_features(
        request_skus_df, shop.read("sales_history")
    ).drop("received_at")


def consistent_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each item and forecast date using the same logic as training."""
    inputs = Shop(spark, data_dir).gather(
        Shop.requests, Shop.requested_days, Shop.sku_codes
    )
    return requests.expand_to_items(
        continuation.consistent_inputs(*inputs), *MODEL_INPUTS
    )


def train_serve_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between serving features and features built with the training logic."""
    inputs = Shop(spark, data_dir).gather(
        Shop.requests, Shop.requested_days, Shop.sku_codes
    )
    return continuation.serving_skew(*inputs)
