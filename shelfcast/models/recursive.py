"""Recursive multi-step forecasting, where each prediction feeds the next day's lag features."""

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_scheduled_promo
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.trees import sum_leaf_values
from shelfcast.operators.continuation import (
    with_future_promo_features,
    summarize_history,
)
from shelfcast.operators.features import (
    LAGS,
    LOOKBACK_ROWS,
    MODEL_INPUTS,
    SALES_FEATURES,
)
from shelfcast.operators.history import sku_series
from shelfcast.operators.requests import DEFAULT_FORECAST_DAYS


def recursive_forecast(
    daily_sales: DataFrame,
    model: TreeEnsemble,
    last_day: datetime.date,
    steps: int = DEFAULT_FORECAST_DAYS,
    promo_discount: float = 20.0,
) -> DataFrame:
    """Forecast every SKU for `steps` days after `last_day`, using the promotion calendar.

    Spark computes all features that don't depend on predictions. The recursion is then vectorized
    over batches of SKUs, so the history is read once rather than once per step.
    """
    future = (
        summarize_history(
            sku_series(daily_sales, ["sales", "is_promo"]), F.size("series.date")
        )
        .withColumn("first_day", F.date_add(F.lit(last_day), 1))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .withColumn("date", F.date_add("first_day", F.col("step") - 1))
        .withColumn("is_promo", is_scheduled_promo("date").cast("int"))
        .withColumns(
            {"discount": F.col("is_promo") * promo_discount, "sku_encoded": F.lit(0)}
        )
    )
    exog_cols = [name for name in MODEL_INPUTS if name not in SALES_FEATURES]
    padded_sales = F.array(
        *[F.get("recent_sales", offset) for offset in range(LOOKBACK_ROWS)]
    )
    predict = _make_stepwise_predictor(model, exog_cols, steps)
    return (
        with_future_promo_features(future, ["sku"])
        .groupBy("sku", "recent_sales")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "date", *exog_cols))).alias(
                "day"
            )
        )
        .withColumn(
            "predicted_sales", predict(padded_sales.cast("array<double>"), "day")
        )
        .select("sku", F.inline(F.arrays_zip("day", "predicted_sales")))
        .select(
            "sku",
            "day.step",
            "day.date",
            "day.is_promo",
            "day.discount",
            "predicted_sales",
        )
    )


def _make_stepwise_predictor(model: TreeEnsemble, exog_cols: list[str], steps: int):
    trees = model.trees
    feature_cols = model.feature_cols

    @F.arrow_udf("array<double>")
    def predict_stepwise(recent_sales: pa.Array, future_by_sku: pa.Array) -> pa.Array:
        n_skus = len(future_by_sku)
        future = future_by_sku.flatten()
        exog = {
            name: future.field(name).to_numpy().reshape(n_skus, steps)
            for name in exog_cols
        }
        # One row per day, latest first. Missing sales are NaN and propagate to derived features.
        sales = (
            recent_sales.flatten().to_numpy(zero_copy_only=False).reshape(n_skus, -1).T
        )
        for step in range(steps):
            features = {name: values[:, step] for name, values in exog.items()}
            features |= {f"lag_{lag}": sales[lag - 1] for lag in LAGS}
            features["rolling_mean_7"] = sales[:7].mean(axis=0)
            features["rolling_mean_14"] = sales[:14].mean(axis=0)
            features["rolling_std_7"] = sales[:7].std(axis=0, ddof=1)
            inputs = [
                np.nan_to_num(features[name].astype(float)) for name in feature_cols
            ]
            sales = np.vstack(
                [sum_leaf_values(trees, inputs or [sales[0]]).clip(min=0), sales]
            )
        offsets = np.arange(n_skus + 1, dtype=np.int32) * steps
        return pa.ListArray.from_arrays(offsets, sales[steps - 1 :: -1].T.ravel())

    return predict_stepwise
