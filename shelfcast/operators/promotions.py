"""Measure the sales uplift and schedule adherence of past promotions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_scheduled_promo
from shelfcast.functions.demand import discount_lift
from shelfcast.functions.series import (
    array_sum,
    count_less_than,
    count_equal,
    count_at_most,
    array_slice,
)
from shelfcast.operators.history import (
    sku_date_window,
    with_run_ids,
    on_promo,
    over_calendar_days,
    sku_series,
)
from shelfcast.operators.quality import MAX_DISCOUNT
from shelfcast.operators.skew import lookup_join

DISCOUNT_BAND_WIDTH = 5


def is_valid_promo() -> Column:
    """True for promotion days whose discount is non-null and within range."""
    return on_promo() & F.col("discount").between(0, MAX_DISCOUNT)


def episode_uplift(
    daily_df: DataFrame, days_before: int = 28, days_after: int = 7
) -> DataFrame:
    """Compute the uplift for each run of consecutive promotion days.

    Mean sales during the promotion and mean regular sales after it are each divided by the
    baseline, the mean regular sales before it.
    """
    regular_mean = "avg(if(is_promo = 0, sales, NULL))"
    window_means = {
        "before": over_calendar_days(regular_mean, -days_before, -1),
        "after": over_calendar_days(regular_mean, 1, days_after),
    }
    baseline = F.min_by("before", "date")
    return (
        with_run_ids(daily_df.withColumns(window_means).filter(on_promo()))
        .groupBy("sku", "run")
        .agg(
            F.min("date").alias("promo_start"),
            F.max("date").alias("promo_end"),
            F.count("*").cast("int").alias("promo_days"),
            F.sum("sales").alias("promo_sales"),
            F.avg("discount").alias("mean_discount"),
            baseline.alias("baseline"),
            F.when(baseline > 0, F.avg("sales") / baseline).alias("lift"),
            F.when(baseline > 0, F.max_by("after", "date") / baseline).alias(
                "after_ratio"
            ),
        )
        .drop("run")
    )


def lift_by_discount(daily_df: DataFrame) -> DataFrame:
    """Compare observed lift with the rule-based estimate for each discount band.

    The baseline for a promotion day is its SKU's mean regular sales on the same weekday.
    """
    band = F.floor(F.col("discount") / DISCOUNT_BAND_WIDTH) * DISCOUNT_BAND_WIDTH
    aggregated_df = (
        daily_df.filter(
            F.isnotnull("sales") & ((F.col("is_promo") == 0) | is_valid_promo())
        )
        .groupBy(
            "sku",
            F.weekday("date").alias("weekday"),
            F.when(on_promo(), band.cast("int")).alias("discount_band"),
        )
        .agg(
            F.count("*").alias("days"),
            F.sum("sales").alias("units"),
            F.sum(discount_lift(F.col("discount"))).alias("rule_days"),
        )
    )
    regular_mean = F.when(F.isnull("discount_band"), F.col("units") / F.col("days"))
    baseline_sales = F.sum(F.col("baseline") * F.col("days"))
    return (
        aggregated_df.withColumn(
            "baseline", F.max(regular_mean).over(Window.partitionBy("sku", "weekday"))
        )
        .filter("discount_band IS NOT NULL AND baseline > 0")
        .groupBy("discount_band")
        .agg(
            F.sum("days").alias("promo_days"),
            F.count_distinct("sku").alias("skus"),
            F.sum("units").alias("promo_sales"),
            baseline_sales.alias("baseline_sales"),
            (F.sum("units") / baseline_sales).alias("lift"),
            (F.sum(F.col("baseline") * F.col("rule_days")) / baseline_sales).alias(
                "rule_lift"
            ),
        )
    )


def calendar_adherence(daily_df: DataFrame) -> DataFrame:
    """Measure each SKU's adherence to the two-week promotion calendar."""
    is_scheduled = is_scheduled_promo("date")
    is_promo = on_promo()
    return daily_df.groupBy("sku").agg(
        F.count_if(is_scheduled & is_promo).alias("kept_days"),
        F.count_if(is_scheduled & ~is_promo).alias("skipped_days"),
        F.count_if(~is_scheduled & is_promo).alias("extra_days"),
        F.count_if(~is_scheduled & ~is_promo).alias("regular_days"),
        F.try_divide(
            F.count_if(is_scheduled & is_promo), F.count_if(is_scheduled | is_promo)
        ).alias("adherence"),
    )


def promo_recency(daily_df: DataFrame) -> DataFrame:
    """Compute calendar days since the last promotion and until the next, per SKU and date."""
    asc_window = sku_date_window()
    desc_window = Window.partitionBy("sku").orderBy(F.desc("date"))
    promo_date = F.when(on_promo(), F.col("date"))
    prev_day_is_promo = (
        F.lag(promo_date).over(asc_window).eqNullSafe(F.date_sub("date", 1))
    )
    with_starts_df = daily_df.withColumn(
        "opening", F.when(~prev_day_is_promo, promo_date)
    )
    promo_day_no = F.datediff(promo_date, F.max("opening").over(asc_window)) + 1
    recent_promo_days = over_calendar_days("count_if(is_promo = 1)", -28, -1)
    return with_starts_df.select(
        "sku",
        "date",
        F.datediff("date", F.max(promo_date).over(asc_window)).alias(
            "days_since_last_promo"
        ),
        F.datediff(F.min(promo_date).over(desc_window), "date").alias(
            "days_to_next_promo"
        ),
        F.zeroifnull(promo_day_no).alias("promo_day_no"),
        recent_promo_days.cast("int").alias("promo_days_28"),
    )


def planned_vs_actual(items_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Report whether each requested promotion ran on its planned dates, and those dates' sales."""
    value_cols = ["sales", "is_promo", "promo_discount"]
    promo_discount = F.when(on_promo(), F.col("discount"))
    series_df = sku_series(
        daily_df.withColumn("promo_discount", promo_discount), value_cols
    )
    bounds = {
        "start": count_less_than("series.date", F.col("promo_start")),
        "end": count_at_most("series.date", F.col("promo_end")),
    }
    outcome = (
        F.when(F.col("recorded_days") == 0, "no_data")
        .when(F.col("promo_days") == 0, "not_run")
        .when(F.col("promo_days") == F.col("planned_days"), "run")
        .otherwise("partly_run")
    )
    return (
        lookup_join(items_df, series_df, ["sku"], "request_id")
        .withColumns(bounds)
        .withColumns(
            {
                name: array_slice(f"series.{name}", *map(F.col, bounds))
                for name in value_cols
            }
        )
        .select(
            "request_id",
            "item_ix",
            "sku",
            F.greatest(F.datediff("promo_end", "promo_start") + 1, F.lit(0)).alias(
                "planned_days"
            ),
            F.size("sales").alias("recorded_days"),
            count_equal("is_promo", 1).alias("promo_days"),
            count_equal("promo_discount", F.col("discount")).alias(
                "same_discount_days"
            ),
            array_sum(F.col("sales")).alias("actual_sales"),
        )
        .withColumn("outcome", outcome)
    )
