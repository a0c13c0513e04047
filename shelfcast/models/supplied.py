"""Pretrained tree models supplied by users as a metadata table and a table of trees."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.reports import TOP_FEATURES
from shelfcast.operators.features import MODEL_INPUTS


def validate_models(models: DataFrame, trees: DataFrame) -> DataFrame:
    """Return each model's `status` ('ok', 'no_model' or 'bad_features'); mark the latest active."""
    tree_stats = trees.groupBy("model_id").agg(
        F.count("*").alias("trees"),
        F.min(F.array_min("nodes.feature_ix")).alias("lowest_ix"),
        F.max(F.array_max("nodes.feature_ix")).alias("highest_ix"),
    )
    unknown_cols = F.filter(
        "feature_cols", lambda name: name.isNull() | ~name.isin(MODEL_INPUTS)
    )
    out_of_range = F.expr("lowest_ix < 0 OR highest_ix >= size(feature_cols)")
    status = (
        F.when(F.isnull("trees"), "no_model")
        .when((F.size(unknown_cols) > 0) | out_of_range, "bad_features")
        .otherwise("ok")
    )
    return models.join(tree_stats, "model_id", "left").select(
        "model_id",
        F.zeroifnull("trees").alias("trees"),
        unknown_cols.alias("unknown_features"),
        status.alias("status"),
        F.when(status == "ok", F.col("test_mape")).alias("model_mape"),
        (F.col("model_id") == models.select(F.max("model_id")).scalar()).alias(
            "is_active"
        ),
    )


def split_counts(models: DataFrame, trees: DataFrame) -> DataFrame:
    """Rank each model's features by split count."""
    splits = (
        trees.select("model_id", F.explode("nodes.feature_ix").alias("feature_ix"))
        .groupBy("model_id", "feature_ix")
        .agg(F.count("*").alias("importance"))
    )
    rank_window = Window.partitionBy("model_id").orderBy(
        F.desc("importance"), "feature_ix"
    )
    return (
        models.select(
            "model_id", F.posexplode("feature_cols").alias("feature_ix", "feature")
        )
        .join(splits, ["model_id", "feature_ix"], "left")
        .fillna(0, ["importance"])
        .withColumn("importance_rank", F.row_number().over(rank_window))
        .withColumn("in_top_10", F.col("importance_rank") <= TOP_FEATURES)
    )


def load_active_model(models: DataFrame, trees: DataFrame) -> TreeEnsemble:
    """Load the model with the highest ID, with no fallback to older models if it is invalid."""
    latest_row = models.orderBy(F.desc("model_id")).first()
    if latest_row is None:
        raise ModelError("No model has been supplied")
    return load(latest_row, trees)


def get_valid_models(models: DataFrame, trees: DataFrame) -> list[Row]:
    """Return the metadata rows, including `is_active`, of models with status 'ok'."""
    valid = (
        validate_models(models, trees)
        .filter("status = 'ok'")
        .select("model_id", "is_active")
    )
    return sorted(models.join(valid, "model_id").collect())


def to_metadata_dict(model_row: Row) -> dict:
    """Convert a metadata row to its persisted dict format."""
    fields = {
        key: model_row[key]
        for key in ("model_id", "feature_cols", "test_mape", "test_mae")
    }
    return fields | {"supplied_at": model_row.supplied_at.isoformat()}


def get_model_trees(model_row: Row, trees: DataFrame) -> DataFrame:
    """Return the trees matching the metadata row's `model_id`."""
    return trees.filter(F.col("model_id") == model_row.model_id)


def load(model_row: Row, trees: DataFrame) -> TreeEnsemble:
    """Load the model described by a metadata row."""
    try:
        return TreeEnsemble.from_rows(
            get_model_trees(model_row, trees), to_metadata_dict(model_row)
        )
    except ModelError as exc:
        raise ModelError(
            f"Supplied model {model_row.model_id} cannot serve. {exc}"
        ) from exc
