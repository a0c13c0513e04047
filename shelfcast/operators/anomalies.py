"""Detect anomalies that can bias a model: promotion price errors, spikes and likely stock-outs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.demand import discounted_price
from shelfcast.operators.features import with_lagged_sales
from shelfcast.operators.history import (
    sku_date_window,
    with_run_ids,
    on_promo,
    over_calendar_days,
)


def check_promo_prices(daily_sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Validate each promotion day's price against the last regular price minus the discount.

    `tolerance` is a fraction of the regular price.
    """
    price = F.col("price")
    base = F.col("base_price")
    expected = F.col("expected_price")
    regular_price = F.when((F.col("is_promo") == 0) & (price > 0), price)
    status = (
        F.when(price.isNull() | expected.isNull(), "unknown")
        .when(F.round(F.abs(price - expected), 6) <= F.round(base * tolerance, 6), "ok")
        .when(price > expected, "too_high")
        .otherwise("too_low")
    )
    return (
        daily_sales.withColumn(
            "base_price",
            F.last(regular_price, ignorenulls=True).over(sku_date_window()),
        )
        .filter(on_promo())
        .select("sku", "date", "price", "discount", "base_price")
        .withColumn("expected_price", discounted_price(base, F.col("discount")))
        .withColumn("status", status)
    )


def detect_sales_spikes(daily_sales: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return days whose absolute z-score against the SKU's previous seven exceeds `z_threshold`."""
    z_score = F.try_divide(
        F.col("sales") - F.col("rolling_mean_7"), F.col("rolling_std_7")
    )
    return (
        with_lagged_sales(daily_sales)
        .withColumns({"z_score": z_score, "on_promo": on_promo()})
        .filter(F.round(F.abs("z_score"), 6) > z_threshold)
        .select(
            "sku",
            "date",
            "sales",
            "rolling_mean_7",
            "rolling_std_7",
            "z_score",
            "on_promo",
        )
    )


def find_zero_sales_runs(daily_sales: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Find runs of consecutive zero-sales days and estimate lost sales from the prior mean."""
    prior_mean = over_calendar_days("avg(sales)", -lookback_days, -1)
    zero_sales_days = daily_sales.withColumn("prior_mean", prior_mean).filter(
        "sales = 0"
    )
    return (
        with_run_ids(zero_sales_days)
        .groupBy("sku", "run")
        .agg(
            F.min("date").alias("run_start"),
            F.max("date").alias("run_end"),
            F.count("*").cast("int").alias("run_days"),
            F.count_if(on_promo()).cast("int").alias("promo_days"),
            F.min_by("prior_mean", "date").alias("prior_mean"),
        )
        .drop("run")
        .withColumn("lost_sales", F.col("prior_mean") * F.col("run_days"))
    )
