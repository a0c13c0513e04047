"""Split the feature table for training, testing and cross-validation."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.features import MODEL_INPUTS
from shelfcast.operators.history import sku_date_window, latest_date
from shelfcast.operators.ordering import with_cumulative_offsets
from shelfcast.sources.schemas import DAY_KEY

# The holdout window covers the latest date and this many days before it.
HOLDOUT_DAYS_BACK = 60
NUM_FOLDS = 3
UNSEEN_SKU = -1


def is_held_out(last_day: datetime.date) -> Column:
    """Check whether `date` has reached the 61-day holdout window that ends on `last_day`."""
    return F.col("date") >= F.date_sub(F.lit(last_day), HOLDOUT_DAYS_BACK)


def split_by_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` chronologically into training and holdout sets."""
    in_holdout = is_held_out(latest_date(df))
    return df.filter(~in_holdout), df.filter(in_holdout)


def sku_codes(df: DataFrame) -> DataFrame:
    """Label-encode the distinct SKUs from 0 in code point order, avoiding a single-task sort."""
    offsets_df, _ = with_cumulative_offsets(
        df.select("sku").distinct(), "sku", F.lit(1)
    )
    return offsets_df.selectExpr("sku", "CAST(offset AS INT) AS sku_encoded")


def encode_skus(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add `sku_encoded` to daily rows, using `UNSEEN_SKU` for SKUs missing from `codes_df`."""
    return df.join(codes_df, "sku", "left").fillna(UNSEEN_SKU, ["sku_encoded"])


def build_train_sku_codes(df: DataFrame, last_day: datetime.date) -> DataFrame:
    """Label-encode the SKUs that have rows before the holdout window."""
    return sku_codes(df.filter(~is_held_out(last_day)))


def build_model_matrix(
    features_df: DataFrame, codes_df: DataFrame, last_day: datetime.date
) -> DataFrame:
    """Return each row's label, model inputs and `split` ('train' or 'test')."""
    split = F.when(is_held_out(last_day), "test").otherwise("train")
    encoded_df = encode_skus(features_df.withColumn("split", split), codes_df)
    return encoded_df.select("sku", "date", "split", "sales", *MODEL_INPUTS)


def split_train_test(matrix_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `build_model_matrix` into train and test sets."""
    return matrix_df.filter("split = 'train'"), matrix_df.filter("split = 'test'")


def _compute_fold_starts(length: int) -> list[int]:
    """Return start indices of equal validation folds ending at `length`; empty if too short."""
    fold_size = length // (NUM_FOLDS + 1)
    return (
        [length - remaining * fold_size for remaining in range(NUM_FOLDS, 0, -1)]
        if fold_size
        else []
    )


def _assign_fold(sort_key: Column, starts: list) -> Column:
    """Return the fold number. Fold k trains on all lower folds; fold 0 is training-only."""
    return sum(((sort_key >= start).cast("int") for start in starts), F.lit(0))


def _compute_sku_offsets(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return each SKU's row count (`days`) and global start `offset`, plus the fold starts."""
    counts_df = df.groupBy("sku").agg(F.count("*").alias("days"))
    offsets_df, total_rows = with_cumulative_offsets(counts_df, "sku", F.col("days"))
    return offsets_df, _compute_fold_starts(total_rows)


def _with_positions(df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    indexed_df = df.withColumn("position", F.row_number().over(sku_date_window()) - 1)
    joined_df = indexed_df.join(offsets_df, "sku", "left")
    return joined_df.selectExpr(*df.columns, "offset + position AS position")


def with_positions_and_folds(df: DataFrame) -> DataFrame:
    """Add each row's global `position` in SKU and date order, and its `validation_fold`.

    The position is the row count of all preceding SKUs plus the row's index within its SKU, so
    only the distinct SKUs need a global sort.
    """
    offsets_df, starts = _compute_sku_offsets(df)
    fold = _assign_fold(F.col("position"), starts)
    return _with_positions(df, offsets_df).withColumn("validation_fold", fold)


def assign_folds_by_position(df: DataFrame) -> DataFrame:
    """Add the same `validation_fold` as `with_positions_and_folds` without shuffling the rows.

    Only SKUs containing a fold boundary are indexed. Rows are then compared with the boundary keys.
    """
    offsets_df, starts = _compute_sku_offsets(df)
    has_boundary = _assign_fold(F.expr("offset + days - 1"), starts) > _assign_fold(
        F.expr("offset - 1"), starts
    )
    boundary_skus = [row.sku for row in offsets_df.filter(has_boundary).collect()]
    indexed_df = _with_positions(
        df.filter(F.col("sku").isin(boundary_skus)).select(*DAY_KEY), offsets_df
    )
    boundary_keys = [
        F.struct(F.lit(row.sku).alias("sku"), F.lit(row.date).alias("date"))
        for row in indexed_df.filter(F.col("position").isin(starts)).collect()
    ]
    return df.withColumn(
        "validation_fold", _assign_fold(F.struct(*DAY_KEY), boundary_keys)
    )


def assign_folds_by_date(df: DataFrame) -> DataFrame:
    """Add `validation_fold` by splitting on distinct dates, so no fold trains on future data."""
    dates = df.agg(F.sort_array(F.collect_set("date"))).first()[0]
    starts = [dates[index] for index in _compute_fold_starts(len(dates))]
    return df.withColumn("validation_fold", _assign_fold(F.col("date"), starts))


def describe_folds(folds_df: DataFrame) -> DataFrame:
    """Summarize each fold's validation date range, row counts and SKUs unseen in training."""
    is_validation = F.col("validation_fold") == F.col("fold")
    validation_date = F.when(is_validation, F.col("date"))
    first_fold = F.greatest("validation_fold", F.lit(1))
    return (
        folds_df.withColumn("fold", F.explode(F.sequence(first_fold, F.lit(NUM_FOLDS))))
        .groupBy("fold", "sku")
        .agg(
            F.min(validation_date).alias("first"),
            F.max(validation_date).alias("last"),
            F.count_if(~is_validation).alias("fitted"),
            F.count_if(is_validation).alias("validated"),
        )
        .groupBy("fold")
        .agg(
            F.min("first").alias("valid_start"),
            F.max("last").alias("valid_end"),
            F.sum("fitted").alias("train_rows"),
            F.sum("validated").alias("valid_rows"),
            F.count_if(F.col("fitted") == 0).alias("unseen_skus"),
        )
        .filter("valid_rows > 0")
    )
