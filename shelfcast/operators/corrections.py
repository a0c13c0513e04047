"""Apply corrections that update, insert or delete a SKU's entire daily record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.features import add_features
from shelfcast.operators.history import has_day_key, get_latest_per_day
from shelfcast.sources.schemas import DAY_COLUMNS, DAY_KEY

# Sort order for changes to the same SKU and date; the latest takes precedence.
CHANGE_ORDER = ["changed_at", "change_id"]


def get_latest_changes(corrections_df: DataFrame) -> DataFrame:
    """Return the latest change for each SKU and date."""
    return get_latest_per_day(corrections_df.filter(has_day_key()), CHANGE_ORDER)


def with_change_actions(changes_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add each deduplicated change's `action` on `daily_df`: 'updated', 'inserted' or 'deleted'."""
    existing_df = daily_df.select(*DAY_KEY, F.lit(True).alias("existed"))
    action = F.when(F.col("is_delete"), "deleted").when(F.col("existed"), "updated")
    return changes_df.join(existing_df, DAY_KEY, "left").select(
        *changes_df.columns, action.otherwise("inserted").alias("action")
    )


def apply_changes_to_history(daily_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply deduplicated upserts and deletes to the daily history."""
    change_count = F.count("is_delete").over(Window.partitionBy(*DAY_KEY))
    return (
        daily_df.unionByName(
            changes_df.select(*DAY_COLUMNS, "is_delete"), allowMissingColumns=True
        )
        .repartition("sku")
        .withColumn("stands", F.coalesce(~F.col("is_delete"), change_count == 0))
        .filter("stands")
        .select(*DAY_COLUMNS)
    )


def earliest_change_dates(changed_days_df: DataFrame) -> DataFrame:
    """Return the earliest changed date for each SKU as `since`."""
    return changed_days_df.groupBy("sku").agg(F.min("date").alias("since"))


def recompute_affected_features(
    daily_df: DataFrame, change_dates_df: DataFrame
) -> DataFrame:
    """Recompute each SKU's features starting from its date in `earliest_change_dates`.

    `daily_df` only needs to cover the changed SKUs. Features are backward-looking, so rows before
    a SKU's earliest change are unaffected.
    """
    affected_df = daily_df.join(change_dates_df, "sku").select(*DAY_COLUMNS, "since")
    return add_features(affected_df).filter("date >= since").drop("since")
