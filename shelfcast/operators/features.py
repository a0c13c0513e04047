"""Calendar, lag, rolling and promotion features for training the demand model."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.history import sku_date_window

LAGS = [1, 7, 14, 28]
LOOKBACK_ROWS = 28
PROMO_CYCLE = 14

# Row offsets required by the lag and rolling sales features.
SALES_LAG_OFFSETS = [*range(1, 15), 28]

SALES_FEATURES = [
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "rolling_mean_7",
    "rolling_mean_14",
    "rolling_std_7",
]

# Model input columns, in the order used for training.
MODEL_INPUTS = [
    "is_promo",
    "discount",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    *SALES_FEATURES,
    "days_since_promo",
    "promo_freq_28",
    "sku_encoded",
]


def with_sales_features(df: DataFrame, sales_by_lag: dict[int, Column]) -> DataFrame:
    """Add `SALES_FEATURES`, given the lagged sales for each offset in `SALES_LAG_OFFSETS`.

    Rolling statistics sum the lag columns directly. This is cheaper than sliding window frames,
    and intentionally returns null if any value is missing.
    """
    lag_cols = {lag: f"_back_{lag}" for lag in SALES_LAG_OFFSETS}
    last_7_cols = [lag_cols[lag] for lag in range(1, 8)]
    last_14_cols = [lag_cols[lag] for lag in range(1, 15)]
    sum_of_squares = " + ".join(
        f"pow({name} - rolling_mean_7, 2)" for name in last_7_cols
    )
    return (
        df.withColumns(
            {lag_cols[lag]: sales.cast("double") for lag, sales in sales_by_lag.items()}
        )
        .selectExpr(
            "*",
            *[f"{lag_cols[lag]} AS lag_{lag}" for lag in LAGS],
            f"({' + '.join(last_7_cols)}) / 7 AS rolling_mean_7",
            f"({' + '.join(last_14_cols)}) / 14 AS rolling_mean_14",
        )
        .withColumn("rolling_std_7", F.expr(f"sqrt(({sum_of_squares}) / 6)"))
        .drop(*lag_cols.values())
    )


def with_lagged_sales(daily_df: DataFrame) -> DataFrame:
    """Add `SALES_FEATURES` from each SKU's preceding rows, null where history is insufficient."""
    window = sku_date_window()
    sales_by_lag = {lag: F.lag("sales", lag).over(window) for lag in SALES_LAG_OFFSETS}
    return with_sales_features(daily_df, sales_by_lag)


def add_features(daily_df: DataFrame) -> DataFrame:
    """Add all 15 features to the daily history, with one shuffle and one sort.

    Lags and windows count rows, not calendar days; run `fill_missing_days` first to align the two.
    `days_since_promo` is the running count of non-promotion days modulo `PROMO_CYCLE`, and a
    promotion does not reset it. Remaining nulls are filled with 0.
    """

    def window_up_to(offset: int) -> WindowSpec:
        return sku_date_window().rowsBetween(Window.unboundedPreceding, offset)

    def over_lookback(agg: Column) -> Column:
        # Spark evaluates expanding frames incrementally but recomputes sliding frames for each row.
        return agg.over(window_up_to(-1)) - F.zeroifnull(
            agg.over(window_up_to(-1 - LOOKBACK_ROWS))
        )

    regular_days = F.count_if(F.col("is_promo") == 0).over(
        window_up_to(Window.currentRow)
    )
    has_all_flags = over_lookback(F.count("is_promo")) == LOOKBACK_ROWS
    promo_features = {
        "days_since_promo": (regular_days % PROMO_CYCLE).cast("int"),
        "promo_freq_28": F.when(
            has_all_flags, over_lookback(F.sum("is_promo")) / LOOKBACK_ROWS
        ),
    }
    calendar_cols = calendar_features("date")
    return (
        with_lagged_sales(daily_df.withColumns(promo_features))
        .withColumns(calendar_cols)
        .select(*daily_df.columns, *calendar_cols, *SALES_FEATURES, *promo_features)
        .fillna(0)
    )
