"""Sales aggregations by period, by calendar feature and across all SKUs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.history import has_day_key, on_promo

# 2^14 HyperLogLog registers give a standard error below 1% in a sketch of at most 16 KB.
_SKETCH_PRECISION = 14


def compute_period_totals(daily_df: DataFrame) -> DataFrame:
    """Aggregate units and revenue per SKU by week and month, with the previous period's units."""
    periods_df = daily_df.withColumns(
        {grain: F.trunc("date", grain) for grain in ("week", "month")}
    )
    totals_df = (
        periods_df.unpivot(
            ["sku", "sales", "is_promo", "price"],
            ["week", "month"],
            "grain",
            "period_start",
        )
        .groupBy("sku", "grain", "period_start")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.count_if(on_promo()).cast("int").alias("promo_days"),
            F.sum("sales").alias("units"),
            F.sum(F.when(on_promo(), F.col("sales"))).alias("promo_units"),
            F.round(F.sum(F.col("sales") * F.col("price")), 2).alias("revenue"),
        )
        .fillna(0)
    )
    window = Window.partitionBy("sku", "grain").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(window) == F.expr(
        "trunc(period_start - 1, grain)"
    )
    return totals_df.withColumn(
        "previous_units", F.when(is_consecutive, F.lag("units").over(window))
    )


def compute_calendar_indices(daily_df: DataFrame) -> DataFrame:
    """Compute each SKU's non-promo sales by month, weekday and holiday, relative to its mean."""
    levels_df = (
        daily_df.filter("is_promo = 0 AND sales IS NOT NULL")
        .withColumns(calendar_features("date"))
        .unpivot(
            ["sku", "sales"], ["month", "day_of_week", "is_holiday"], "factor", "level"
        )
        .groupBy("sku", "factor", "level")
        .agg(F.count("*").alias("days"), F.sum("sales").alias("units"))
    )
    factor_window = Window.partitionBy("sku", "factor")
    overall_mean = F.sum("units").over(factor_window) / F.sum("days").over(
        factor_window
    )
    return (
        levels_df.withColumn("mean_sales", F.col("units") / F.col("days"))
        .withColumn(
            "demand_index", F.when(overall_mean > 0, F.col("mean_sales") / overall_mean)
        )
        .drop("units")
    )


def estimate_sales_quantiles(daily_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily sales by month and promotion status."""
    return (
        daily_df.filter("sales IS NOT NULL")
        .groupBy(
            F.trunc("date", "month").alias("month_start"), on_promo().alias("on_promo")
        )
        .agg(
            F.count("*").alias("days"),
            F.percentile_approx("sales", [0.5, 0.9, 0.99]).alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def estimate_active_skus(reports_df: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct counts of sold and promoted SKUs over a trailing window for each date.

    Reports are scanned once into daily HLL sketches, and only those are replicated across windows.
    """
    conditions = {"selling_skus": F.col("sales") > 0, "promoted_skus": on_promo()}

    def build_sketch(condition: Column) -> Column:
        # Sketches ignore empty strings, so hash first to count the empty SKU too.
        return F.hll_sketch_agg(F.when(condition, F.xxhash64("sku")), _SKETCH_PRECISION)

    return (
        reports_df.filter(has_day_key())
        .groupBy("date")
        .agg(
            *[
                build_sketch(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("date", "ahead").alias("date"))
        .agg(
            F.min("ahead").alias("ahead"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in conditions
            ],
        )
        .filter("ahead = 0")
        .drop("ahead")
    )
