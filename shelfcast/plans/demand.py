"""Queries that measure promotion and calendar effects on demand."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.training import fit_demand_multipliers
from shelfcast.models import per_sku
from shelfcast.operators import promotions, sales
from shelfcast.operators.requests import explode_request_items
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir


def promo_episode_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past promotion's lift over baseline sales and its post-promotion dip."""
    return promotions.episode_uplift(Shop(spark, data_dir).days())


def promo_lift_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed lift per discount band with the rule of 2% lift per 1% of discount."""
    return promotions.lift_by_discount(Shop(spark, data_dir).days())


def promo_calendar_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's promotion days with the fortnightly promotion calendar."""
    return promotions.calendar_adherence(Shop(spark, data_dir).days())


def promo_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar days since the last promotion and until the next, per SKU and date."""
    return promotions.promo_recency(Shop(spark, data_dir).days())


def planned_vs_actual_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested promotion ran, along with its actual sales."""
    requests_df, history_df = Shop(spark, data_dir).gather(
        Shop.requests, Shop.requested_days
    )
    return promotions.planned_vs_actual(explode_request_items(requests_df), history_df)


def calendar_demand_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month, weekday and holiday demand indices per SKU from non-promotional sales."""
    return sales.compute_calendar_indices(Shop(spark, data_dir).days())


def sales_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total units, promotional units and revenue per SKU by week and month."""
    return sales.compute_period_totals(Shop(spark, data_dir).days())


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily sales quantiles across all SKUs, by month and promotion flag."""
    return sales.estimate_sales_quantiles(Shop(spark, data_dir).days())


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sold and promoted SKUs over a trailing four-week window."""
    return sales.estimate_active_skus(Shop(spark, data_dir).read("sales_history"))


def sku_promo_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-SKU regression to estimate extra units sold per percentage point of discount."""
    return per_sku.fit_promo_response(Shop(spark, data_dir).days())


def smoothing_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each SKU's current baseline demand by exponential smoothing, as a fallback forecast."""
    return per_sku.fit_smoothing_baseline(Shop(spark, data_dir).days())


def demand_multiplier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit month, weekend and promotion multipliers jointly to avoid confounding their effects."""
    history_path = Shop(spark, data_dir).location("sales_history")
    return fit_demand_multipliers(spark, history_path, new_work_dir(spark))
