"""Daily sales forecasts for promotion requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.functions.demand import (
    discount_lift,
    clip_at_zero,
    season_factor,
    weekend_factor,
)
from shelfcast.models.base import Model
from shelfcast.operators.requests import (
    explode_horizon_days,
    expand_to_items,
    build_promo_schedules,
)
from shelfcast.operators.serving import with_point_in_time_features
from shelfcast.operators.skew import lookup_join

# Inputs that standard forecasts set to zero. The `continuation` module computes them.
INPUTS_SERVED_AS_ZERO = [
    "is_holiday",
    "days_since_promo",
    "promo_freq_28",
    "sku_encoded",
]


def predict_rounded(inputs_df: DataFrame, model: Model) -> DataFrame:
    """Add `predicted_sales`, rounded half-even to two decimals as reported to planners."""
    return model.predict(inputs_df).withColumn(
        "predicted_sales", F.bround("predicted_sales", 2)
    )


def predict_served(future_df: DataFrame, model: Model) -> DataFrame:
    """Predict sales for rows with a date, promotion columns and their SKU's serving features."""
    zero_inputs = {name: F.lit(0) for name in INPUTS_SERVED_AS_ZERO}
    return predict_rounded(
        future_df.withColumns(calendar_features("date") | zero_inputs), model
    )


def join_schedules_to_profiles(
    requests_df: DataFrame, profiles_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per request and SKU, with the SKU's profile if it has one.

    Joining before the forecast days are exploded shuffles each SKU of a request once instead of
    once per day.
    """
    return lookup_join(
        build_promo_schedules(requests_df, keep_empty),
        profiles_df,
        ["sku"],
        "request_id",
    )


def item_forecasts(predictions_df: DataFrame) -> DataFrame:
    """Expand daily predictions to items. A SKU listed twice is scored once and reported twice."""
    typed_df = predictions_df.withColumn("is_promo", F.col("is_promo").cast("boolean"))
    return expand_to_items(typed_df, "predicted_sales", "is_promo", "discount")


def daily_forecasts(
    requests_df: DataFrame, profiles_df: DataFrame, model: Model
) -> DataFrame:
    """Forecast sales for every request, item and day in the horizon."""
    future_df = explode_horizon_days(
        join_schedules_to_profiles(requests_df, profiles_df)
    )
    return item_forecasts(predict_served(future_df, model))


def replayed_forecasts(
    requests_df: DataFrame, reports_df: DataFrame, model: Model
) -> DataFrame:
    """Compute point-in-time daily forecasts from the sales known when each request arrived."""
    schedules_df = with_point_in_time_features(
        build_promo_schedules(requests_df), reports_df
    )
    return item_forecasts(predict_served(explode_horizon_days(schedules_df), model))


def rule_based_forecasts(requests_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Forecast without a model by scaling lag-7 sales by season, weekend and discount factors."""
    base_sales_df = profiles_df.selectExpr(
        "sku", "try_element_at(series.sales, -7) AS base_sales"
    )
    lift = discount_lift(F.col("discount"))
    expected = (
        F.col("base_sales") * season_factor("date") * weekend_factor("date") * lift
    )
    future_df = (
        explode_horizon_days(
            join_schedules_to_profiles(requests_df, base_sales_df).fillna(
                0, ["base_sales"]
            )
        )
        .withColumn("expected_sales", F.round(clip_at_zero(expected), 6))
        .withColumn("units", F.floor("expected_sales"))
    )
    return expand_to_items(
        future_df, "is_promo", "discount", "base_sales", "expected_sales", "units"
    )
