"""Queries that forecast sales and plan orders with the active pretrained model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import forecasting as jobs
from shelfcast.jobs.ingest import ingest_requests
from shelfcast.models import recursive
from shelfcast.operators import forecasts, orders
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir


def request_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily forecasts for every item in each valid request."""
    paths = Shop(spark, data_dir).serving_inputs()
    return jobs.forecast_requests(spark, **paths, output=new_work_dir(spark))


def request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each valid request's forecasts, total, stock and order quantity."""
    paths = Shop(spark, data_dir).serving_inputs()
    return jobs.answer_requests(spark, **paths, output=new_work_dir(spark))


def pooled_stock_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's order using the total stock of all its SKUs, not just the last."""
    paths = Shop(spark, data_dir).serving_inputs()
    responses_df = jobs.answer_requests(
        spark, **paths, output=new_work_dir(spark), pool_stock=True
    )
    return responses_df.select(
        "request_id", "total_forecast", "actual_stock", "order_quantity"
    )


def request_body_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON requests, then write and return a JSON response for each one that parses."""
    shop = Shop(spark, data_dir)
    work_dir = new_work_dir(spark)
    ingest_requests(spark, shop.location("request_bodies"), work_dir)
    paths = shop.serving_inputs() | {"requests": f"{work_dir}/requests"}
    return jobs.answer_requests(spark, **paths, output=work_dir)


def consistent_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate daily forecasts using the same feature logic as training."""
    paths = Shop(spark, data_dir).serving_inputs()
    work_dir = new_work_dir(spark)
    return jobs.forecast_requests(
        spark, **paths, output=work_dir, consistent_features=True
    )


def point_in_time_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate daily forecasts from the history available when each request was received."""
    shop = Shop(spark, data_dir)
    return forecasts.replayed_forecasts(
        shop.requests(), shop.read("sales_history"), shop.model()
    )


def forecast_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily forecasts to CSV and read them back."""
    work_dir = new_work_dir(spark)
    jobs.forecast_requests(
        spark, **Shop(spark, data_dir).serving_inputs(), output=work_dir
    )
    return jobs.export_forecasts(spark, f"{work_dir}/forecasts", f"{work_dir}/export")


def forecast_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's planning KPIs as numeric values and formatted labels."""
    inputs = Shop(spark, data_dir).gather(
        Shop.requests, Shop.requested_profiles, Shop.model
    )
    return orders.kpi_cards(*inputs)


def order_plan_from_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return order quantities per request and SKU, based on actual stock counts."""
    shop = Shop(spark, data_dir)
    paths = shop.serving_inputs() | {"stock": shop.location("stock_counts")}
    return jobs.plan_orders(spark, **paths, output=new_work_dir(spark))


def order_outcome_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether stock plus each recommended order would have covered actual sales."""
    inputs = Shop(spark, data_dir).gather(
        Shop.requests, Shop.requested_profiles, Shop.model
    )
    return orders.review_outcomes(*inputs)


def rule_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rule-based forecasts from recent sales and fixed multipliers."""
    inputs = Shop(spark, data_dir).gather(Shop.requests, Shop.requested_profiles)
    return forecasts.rule_based_forecasts(*inputs)


def discount_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales and order quantities for a two-week promotion, per SKU and discount."""
    inputs = Shop(spark, data_dir).gather(Shop.profiles, Shop.model, Shop.last_day)
    return orders.discount_scenarios(*inputs)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks per SKU, feeding each prediction into the next day's lag features."""
    inputs = Shop(spark, data_dir).gather(Shop.days, Shop.model, Shop.last_day)
    return recursive.recursive_forecast(*inputs)
