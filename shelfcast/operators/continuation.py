"""Compute future-date features with the training logic and measure training-serving skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.functions.series import count_less_than, count_equal, array_slice
from shelfcast.models.base import Model
from shelfcast.operators.features import (
    LOOKBACK_ROWS,
    MODEL_INPUTS,
    PROMO_CYCLE,
    SALES_FEATURES,
    SALES_LAG_OFFSETS,
    with_sales_features,
)
from shelfcast.operators.forecasts import (
    INPUTS_SERVED_AS_ZERO,
    item_forecasts,
    predict_rounded,
    join_schedules_to_profiles,
)
from shelfcast.operators.history import sku_series
from shelfcast.operators.requests import explode_horizon_days, expand_to_items
from shelfcast.operators.serving import with_serving_features
from shelfcast.operators.splits import UNSEEN_SKU

_SKEW_TOLERANCE = 1e-6


def summarize_history(df: DataFrame, past_days: Column) -> DataFrame:
    """Replace `series` with a summary of its first `past_days`, used to compute future features.

    `recent_sales` and `recent_flags` are ordered from newest to oldest.
    """
    end = F.col("past_days")
    summary = {
        "recent_sales": F.reverse(
            array_slice("series.sales", end - LOOKBACK_ROWS, end)
        ),
        "recent_flags": F.reverse(
            array_slice("series.is_promo", end - LOOKBACK_ROWS, end)
        ),
        "regular_days": count_equal(array_slice("series.is_promo", F.lit(0), end), 0),
    }
    return (
        df.withColumn("past_days", past_days)
        .withColumns(summary)
        .drop("series", "past_days")
    )


def with_future_promo_features(
    future_df: DataFrame, series_key: list[str]
) -> DataFrame:
    """Add calendar and promotion features to the consecutive days after a summarized history.

    Each row needs the `summarize_history` columns, a `date`, the `first_day` of its series and
    `is_promo` as 0 or 1.
    """
    rows_needed = F.greatest(LOOKBACK_ROWS - F.datediff("date", "first_day"), F.lit(0))
    # Null unless every historical flag in the lookback window is present and non-null.
    past_promo_count = F.when(
        F.size("recent_flags") >= rows_needed,
        F.aggregate(
            F.slice("recent_flags", 1, rows_needed), F.lit(0.0), lambda acc, x: acc + x
        ),
    )
    window = Window.partitionBy(*series_key).orderBy("date")
    regular_days = F.col("regular_days") + F.count_if(F.col("is_promo") == 0).over(
        window
    )
    future_promo_count = F.zeroifnull(
        F.sum("is_promo").over(window.rowsBetween(-LOOKBACK_ROWS, -1))
    )
    promo_features = {
        "days_since_promo": (regular_days % PROMO_CYCLE).cast("int"),
        "promo_freq_28": F.zeroifnull(
            (F.col("past_flags") + future_promo_count) / LOOKBACK_ROWS
        ),
    }
    return (
        future_df.withColumn("past_flags", past_promo_count)
        .withColumns(promo_features | calendar_features("date"))
        .drop("past_flags", "recent_flags", "regular_days")
    )


def consistent_inputs(
    requests_df: DataFrame, daily_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Build model inputs for each request, SKU and forecast day using the training logic.

    Forecast days are treated as rows with unknown sales appended to the SKU's history before the
    first forecast day. `served` holds the sales features that standard forecasts use instead.
    """
    series_df = (
        with_serving_features(sku_series(daily_df, ["sales", "is_promo"]))
        .select("sku", "series", F.struct(*SALES_FEATURES).alias("served"))
        .join(codes_df, "sku", "left")
    )
    past_days = count_less_than("series.date", F.col("first_day"))
    schedules_df = summarize_history(
        join_schedules_to_profiles(requests_df, series_df), past_days
    )
    future_df = explode_horizon_days(schedules_df).withColumn(
        "is_promo", F.col("is_promo").cast("int")
    )
    sales_by_lag = {
        lag: F.expr(f"get(recent_sales, {lag - 1} - datediff(date, first_day))")
        for lag in SALES_LAG_OFFSETS
    }
    sales_features_df = with_sales_features(future_df, sales_by_lag).drop(
        "recent_sales"
    )
    inputs_df = with_future_promo_features(sales_features_df, ["request_id", "sku"])
    return inputs_df.fillna(0, SALES_FEATURES).fillna(UNSEEN_SKU, ["sku_encoded"])


def consistent_forecasts(
    requests_df: DataFrame, daily_df: DataFrame, codes_df: DataFrame, model: Model
) -> DataFrame:
    """Forecast daily sales for every item from `consistent_inputs`."""
    return item_forecasts(
        predict_rounded(consistent_inputs(requests_df, daily_df, codes_df), model)
    )


def serving_skew(
    requests_df: DataFrame, daily_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Measure training-serving skew for each input that is computed differently at serving time."""
    served = {name: F.zeroifnull(f"served.{name}") for name in SALES_FEATURES}
    served |= {name: F.lit(0.0) for name in INPUTS_SERVED_AS_ZERO}

    def build_skew_metrics(name: str) -> Column:
        abs_diff = F.abs(served[name] - F.col(name))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("compared_rows"),
            F.count_if(abs_diff > _SKEW_TOLERANCE).alias("differing_rows"),
            F.avg(served[name]).alias("served_mean"),
            F.avg(name).alias("consistent_mean"),
            F.avg(abs_diff).alias("mean_abs_diff"),
        )

    metrics = F.array(
        *[build_skew_metrics(name) for name in MODEL_INPUTS if name in served]
    )
    inputs_df = expand_to_items(
        consistent_inputs(requests_df, daily_df, codes_df), "served", *served
    )
    return inputs_df.agg(metrics.alias("lines")).select(F.inline("lines"))
