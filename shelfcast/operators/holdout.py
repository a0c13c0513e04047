"""Evaluate naive baselines, pretrained models and feature drift on the holdout window."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.demand import clip_at_zero
from shelfcast.functions.metrics import error_measures
from shelfcast.models.base import Model
from shelfcast.operators.features import MODEL_INPUTS
from shelfcast.operators.history import on_promo
from shelfcast.operators.ordering import range_partition_blocks, with_running_totals
from shelfcast.operators.splits import is_held_out

NAIVE_PREDICTORS = [
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "rolling_mean_7",
    "rolling_mean_14",
]
DRIFT_FEATURES = ["sales", *(name for name in MODEL_INPUTS if name != "sku_encoded")]


def naive_scores(features_df: DataFrame, last_day: datetime.date) -> DataFrame:
    """Compute per-SKU error metrics for single-feature predictors, as a baseline for models."""
    return (
        features_df.filter(is_held_out(last_day))
        .unpivot(["sku", "sales"], NAIVE_PREDICTORS, "predictor", "value")
        .withColumn("predicted_sales", clip_at_zero(F.col("value")))
        .groupBy("sku", "predictor")
        .agg(F.count("*").alias("test_rows"), *error_measures())
    )


def model_scores(test_df: DataFrame, models: dict[int, Model]) -> DataFrame:
    """Compute each model's error metrics for all, promotion and regular rows in a single pass."""
    predictions = []
    for index, (model_id, model) in enumerate(models.items()):
        test_df = model.predict(test_df).withColumnRenamed(
            "predicted_sales", f"prediction_{index}"
        )
        predictions.append(
            F.struct(F.lit(model_id), model.stated_mape(), f"prediction_{index}")
        )
    schema = "struct<model_id bigint, stated_mape double, predicted_sales double>"
    prediction_array = F.array(*[pred.cast(schema) for pred in predictions]).cast(
        f"array<{schema}>"
    )
    segments = F.array(F.lit("all"), F.when(on_promo(), "promo").otherwise("regular"))
    return (
        test_df.select("sales", "is_promo", F.inline(prediction_array))
        .withColumn("segment", F.explode(segments))
        .groupBy("model_id", "segment")
        .agg(
            F.count("*").alias("test_rows"),
            *error_measures(),
            F.max("stated_mape").alias("stated_mape"),
        )
    )


def feature_drift(features_df: DataFrame, last_day: datetime.date) -> DataFrame:
    """Compare each feature's train and test distributions.

    Means, standard deviations and the exact Kolmogorov-Smirnov distance are derived from value
    counts. Cardinality can approach the row count, so running totals are computed over
    range-partitioned blocks instead of a single window per feature.
    """
    values = F.array(*[F.col(name).cast("double") for name in DRIFT_FEATURES])
    zero_counts_df = features_df.sparkSession.range(len(DRIFT_FEATURES)).selectExpr(
        "CAST(id AS INT) AS feature_ix", "0D AS value", "0L AS train", "0L AS test"
    )
    counts_df = range_partition_blocks(
        features_df.withColumn("is_test", is_held_out(last_day))
        .select("is_test", F.posexplode(values).alias("feature_ix", "value"))
        .groupBy("feature_ix", "value")
        .agg(
            F.count_if(~F.col("is_test")).alias("train"),
            F.count_if("is_test").alias("test"),
        )
        .unionByName(zero_counts_df)
        .withColumn("rounded", F.round("value", 6)),
        ["feature_ix", "rounded"],
    )
    splits = ["train", "test"]
    totals_df = counts_df.groupBy("feature_ix").agg(
        *[F.sum(split).alias(f"{split}_rows") for split in splits],
        *[
            F.expr(f"try_divide(sum({s} * value), sum({s})) AS {s}_mean")
            for s in splits
        ],
    )

    def compute_stddev(split: str) -> Column:
        sum_of_squares = F.sum(
            F.col(split) * (F.col("value") - F.col(f"{split}_mean")) ** 2
        )
        return F.sqrt(F.try_divide(sum_of_squares, F.sum(split) - 1))

    train_cdf, test_cdf = (F.try_divide(f"{s}_so_far", f"{s}_rows") for s in splits)
    return (
        with_running_totals(
            counts_df, ["rounded"], {f"{s}_so_far": s for s in splits}, ["feature_ix"]
        )
        .join(F.broadcast(totals_df), "feature_ix")
        .groupBy(F.get(F.lit(DRIFT_FEATURES), "feature_ix").alias("feature"))
        .agg(
            *[F.max(f"{split}_mean").alias(f"{split}_mean") for split in splits],
            *[compute_stddev(split).alias(f"{split}_std") for split in splits],
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )
