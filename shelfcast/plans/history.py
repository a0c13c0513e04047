"""Queries that build, correct and validate the daily sales history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import history as jobs
from shelfcast.operators import anomalies, quality
from shelfcast.operators.history import history_view
from shelfcast.operators.requests import explode_request_items
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir
from shelfcast.sources.schemas import DAY_COLUMNS


def daily_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw sales reports to one row per SKU and date, and write the result."""
    reports_path = Shop(spark, data_dir).location("sales_history")
    return jobs.build_daily_history(spark, reports_path, new_work_dir(spark))


def history_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates, inserts and deletes into the daily history, and write the result."""
    shop = Shop(spark, data_dir)
    history_path = shop.location("sales_history")
    changes_path = shop.location("sales_corrections")
    merged_df = jobs.merge_corrections(
        spark, history_path, changes_path, new_work_dir(spark)
    )
    return merged_df.select(*DAY_COLUMNS, "change_id", "action")


def history_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates in the history between each SKU's first and last date."""
    history_path = Shop(spark, data_dir).location("sales_history")
    return jobs.complete_history(spark, history_path, new_work_dir(spark))


def sku_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested SKU's history, sorted by date for charting."""
    requests_df, history_df = Shop(spark, data_dir).gather(
        Shop.requests, Shop.requested_days
    )
    return history_view(history_df, explode_request_items(requests_df))


def history_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight data quality checks to assess whether the history is ready for training."""
    reports_path = Shop(spark, data_dir).location("sales_history")
    return jobs.check_readiness(spark, reports_path, new_work_dir(spark))


def history_coverage_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the length, completeness and freshness of each SKU's history for forecasting."""
    inputs = Shop(spark, data_dir).gather(Shop.days, Shop.last_day)
    return quality.coverage_by_sku(*inputs)


def history_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in each SKU's history that need backfilling."""
    return quality.find_date_gaps(Shop(spark, data_dir).day_keys())


def history_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sales report and failed validation rule."""
    reports_path = Shop(spark, data_dir).location("sales_history")
    violations_df = jobs.list_violations(spark, reports_path, new_work_dir(spark))
    return violations_df.select("record_id", "rule", "sku", "date")


def history_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (sku, date) keys and flag those with conflicting reports."""
    return quality.find_duplicate_days(Shop(spark, data_dir).read("sales_history"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion delay per sales date to assess the reliability of recent lag features."""
    return quality.late_arrival_profile(Shop(spark, data_dir).read("sales_history"))


def promo_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each promotion day's price against the regular price less the stated discount."""
    return anomalies.check_promo_prices(Shop(spark, data_dir).days())


def sales_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with an absolute z-score above 3 relative to the SKU's previous seven records."""
    return anomalies.detect_sales_spikes(Shop(spark, data_dir).days())


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive zero-sales days (possible stockouts) and estimate lost sales."""
    return anomalies.find_zero_sales_runs(Shop(spark, data_dir).days())
