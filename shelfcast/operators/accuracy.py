"""Accuracy metrics comparing archived forecasts with actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import (
    SMALLEST_DIVISOR,
    TARGET_MAPE,
    absolute_error,
    error_measures,
)
from shelfcast.operators.skew import lookup_join
from shelfcast.session import materialize
from shelfcast.sources.schemas import DAY_KEY

WEEK_KEY = ["model_tag", "week_start"]

# Additive aggregates that, with the `scored` count, determine the weekly error metrics.
ERROR_SUMS = ["units", "error", "relative_error", "zero_day_error", "zero_day_misses"]

_TIE_TOLERANCE = 1e-9


def with_actuals(
    archive: DataFrame, daily_sales: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate forecasts, join them to actual `sales` and add `lead_days`.

    Forecasts without actuals are kept only if `how` is "left".
    """
    actuals = daily_sales.filter("sales IS NOT NULL").select(*DAY_KEY, "sales")
    scored = lookup_join(
        archive.distinct(), actuals, DAY_KEY, "forecast_id", how, census=archive
    )
    return scored.withColumn("lead_days", F.datediff("date", F.to_date("issued_at")))


def accuracy_by_lead(archive: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute error metrics by model, lead time and promotion flag."""
    return (
        with_actuals(archive, daily_sales, "left")
        .groupBy("model_tag", "lead_days", "is_promo")
        .agg(
            F.count("*").alias("forecasts"),
            F.count("sales").alias("scored"),
            *error_measures()
        )
    )


def best_model_per_sku(archive: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Select the model with the lowest MAPE for each SKU, breaking ties by `model_tag`."""
    sku_window = Window.partitionBy("sku")
    return (
        with_actuals(archive, daily_sales)
        .groupBy("sku", "model_tag")
        .agg(F.count("*").alias("scored"), *error_measures())
        .withColumn("candidates", F.count("*").over(sku_window).cast("int"))
        .withColumn("lowest", F.min("mape").over(sku_window))
        .filter(F.col("mape") <= F.col("lowest") * (1 + _TIE_TOLERANCE))
        .withColumn("place", F.row_number().over(sku_window.orderBy("model_tag")))
        .filter("place = 1")
        .select("sku", "model_tag", "scored", "mape", "mae", "candidates")
    )


def worst_skus(
    archive: DataFrame, daily_sales: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` SKUs by total absolute error, with their share of its total.

    Monthly totals use a separate aggregation rather than a window function, so Spark can apply
    the top-N limit within each task before the final ranking.
    """
    errors = materialize(
        with_actuals(archive, daily_sales)
        .groupBy(F.trunc("date", "month").alias("month_start"), "sku")
        .agg(
            F.count("*").alias("scored"),
            F.round(F.sum(absolute_error()), 2).alias("abs_error"),
        )
    )
    monthly_totals = errors.groupBy("month_start").agg(
        F.sum("abs_error").alias("month_error")
    )
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("abs_error"), "sku")
    return (
        errors.withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= top_n)
        .join(monthly_totals, "month_start")
        .withColumn("error_share", F.try_divide("abs_error", "month_error"))
        .select(
            "month_start", "sku", "error_rank", "scored", "abs_error", "error_share"
        )
    )


def error_percentiles(archive: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute the approximate p5, p50 and p95 of actual minus forecast, to size safety stock."""
    error = F.round(F.col("sales") - F.col("predicted_sales"), 2)
    lead_week = F.floor(F.col("lead_days") / 7).cast("int")
    return (
        with_actuals(archive, daily_sales)
        .groupBy("model_tag", lead_week.alias("lead_week"), "is_promo")
        .agg(
            F.count("*").alias("scored"),
            F.percentile_approx(error, [0.05, 0.5, 0.95]).alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def error_terms(scored: DataFrame) -> DataFrame:
    """Compute each scored forecast's contribution to the weekly sums; a `sign` of -1 retracts it.

    Percentage errors on zero-sales days are so large that retracting one would cause catastrophic
    cancellation in the sum, so those errors are tracked in a separate sum and count.
    """
    error, units = absolute_error(), F.abs("sales")
    terms = {
        "scored": F.lit(1),
        "units": units,
        "error": error,
        "relative_error": F.zeroifnull(F.try_divide(error, units)),
        "zero_day_error": F.when(units == 0, error).otherwise(0),
        "zero_day_misses": ((units == 0) & (error > 0)).cast("int"),
    }
    week_start = F.trunc("date", "week").alias("week_start")
    signed_terms = [
        (F.col("sign") * terms[name]).alias(name) for name in ["scored", *ERROR_SUMS]
    ]
    return scored.select("model_tag", week_start, *signed_terms)


def weekly_errors(terms: DataFrame) -> DataFrame:
    """Compute error metrics by model and week, with an `on_target` flag and the underlying sums.

    `terms` can hold rows from `error_terms` or previous results of this function.
    """
    sums = [F.sum(name).alias(name) for name in ["scored", *ERROR_SUMS]]
    zero_day_term = F.when(
        F.col("zero_day_misses") > 0, F.col("zero_day_error") / SMALLEST_DIVISOR
    )
    mape = 100 * F.try_divide(
        F.col("relative_error") + F.zeroifnull(zero_day_term), "scored"
    )
    metrics = {
        "mae": F.try_divide("error", "scored"),
        "mape": mape,
        "wape": 100 * F.try_divide("error", "units"),
        "on_target": F.round(mape, 6) <= TARGET_MAPE,
    }
    return terms.groupBy(*WEEK_KEY).agg(*sums).withColumns(metrics)
