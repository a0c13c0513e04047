"""Aggregate raw sales reports into the daily history and build views of it."""

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.skew import build_hot_key_condition, lookup_join
from shelfcast.sources.schemas import DAY_KEY, DAY_VALUES

# A single task sorts this many reports quickly, so a SKU with fewer is never treated as a hot key.
HOT_SKU_REPORTS = 100_000

# Default `agg_funcs`: the aggregate for each non-sales column over a day's rows, including duplicates.
MAX_AGGREGATIONS = {"is_promo": F.max, "discount": F.max, "price": F.max}


def has_day_key() -> Column:
    """True for rows where both `sku` and `date` are non-null."""
    return F.expr("sku IS NOT NULL AND date IS NOT NULL")


def on_promo() -> Column:
    """True only where `is_promo` is 1; null and invalid flags evaluate to false."""
    return F.expr("is_promo <=> 1")


def sku_date_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by date."""
    return Window.partitionBy("sku").orderBy("date")


def over_calendar_days(agg_sql: str, start: int, end: int) -> Column:
    """Evaluate a SQL aggregate per SKU over the calendar-day offsets from `start` to `end`.

    `rangeBetween` does not support dates, and ordering by a day number would add a second sort.
    """
    frame = f"RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING"
    return F.expr(f"{agg_sql} OVER (PARTITION BY sku ORDER BY date {frame})")


def latest_date(df: DataFrame) -> datetime.date | None:
    """Return the latest date across all SKUs, or None if `df` is empty."""
    return df.agg(F.max("date")).first()[0]


def deduplicate_reports(
    reports_df: DataFrame, agg_funcs: Mapping[str, Callable]
) -> DataFrame:
    """Return one row per report, with its sales and `agg_funcs` applied across its duplicates.

    Duplicates are combined map-side and the shuffle key includes `record_id`, so neither a hot
    SKU nor a heavily duplicated report causes partition skew.
    """
    agg_exprs = [
        func(name).alias(name) for name, func in {"sales": F.max, **agg_funcs}.items()
    ]
    return reports_df.groupBy("record_id", *DAY_KEY).agg(*agg_exprs)


def filter_reports_by_days(
    reports_df: DataFrame, days_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the reports, including duplicates, whose SKU and date appear in `days_df`.

    `days_df` is read more than once, so it should be materialized.
    """
    in_range_df = reports_df.filter(
        F.col("date").between(*days_df.agg(F.min("date"), F.max("date")).first())
    )
    # Salt by record ID to spread hot days, and by partition ID to spread duplicates of one report.
    salted_df = in_range_df.withColumn(
        "_delivery", F.xxhash64("record_id", F.spark_partition_id())
    )
    keys_df = days_df.select(*DAY_KEY).distinct()
    matched_df = lookup_join(
        salted_df,
        keys_df,
        DAY_KEY,
        "_delivery",
        "left_semi",
        in_range_df,
        num_partitions,
    )
    return matched_df.drop("_delivery")


def daily_aggregations(
    agg_funcs: Mapping[str, Callable] = MAX_AGGREGATIONS,
) -> list[Column]:
    """Return expressions that sum a day's sales, apply `agg_funcs` and count its reports."""
    return [
        F.sum("sales").alias("sales"),
        *[func(name).alias(name) for name, func in agg_funcs.items()],
        F.count("*").alias("reports"),
    ]


def aggregate_by_day(
    df: DataFrame, agg_funcs: Mapping[str, Callable] = MAX_AGGREGATIONS
) -> DataFrame:
    """Aggregate deduplicated rows by SKU and date, dropping rows where either is null."""
    return (
        df.filter(has_day_key())
        .groupBy("date", "sku")
        .agg(*daily_aggregations(agg_funcs))
    )


def daily_history(
    reports_df: DataFrame,
    agg_funcs: Mapping[str, Callable] = MAX_AGGREGATIONS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the daily history from raw reports, which may be out of order, late or duplicated.

    One shuffle by SKU and one sort cover both deduplication and daily aggregation, and downstream
    per-SKU windows and aggregates reuse them. To avoid skew, hot SKUs are pre-aggregated across
    partitions and enter that shuffle with one row per day. Spark chooses the partition count
    unless `num_partitions` is given.
    """
    keyed_df = reports_df.filter(has_day_key()).select(
        "record_id", *DAY_KEY, "sales", *agg_funcs
    )
    is_hot = build_hot_key_condition(keyed_df, ["sku"], HOT_SKU_REPORTS)
    hot_daily_df = aggregate_by_day(
        deduplicate_reports(keyed_df.filter(is_hot), agg_funcs), agg_funcs
    )
    day_window = Window.partitionBy(*DAY_KEY)
    is_new_record = F.expr("(previous_id = record_id) IS NOT TRUE")
    combined_df = (
        keyed_df.filter(~is_hot)
        .withColumn("reports", F.lit(1))
        .unionByName(hot_daily_df, allowMissingColumns=True)
    )
    return (
        (
            combined_df.repartition(num_partitions, "sku")
            if num_partitions
            else combined_df.repartition("sku")
        )
        .withColumn(
            "previous_id", F.lag("record_id").over(day_window.orderBy("record_id"))
        )
        .withColumns(
            {
                name: F.sum(F.when(is_new_record, F.col(name))).over(day_window)
                for name in ("sales", "reports")
            }
            | {name: func(name).over(day_window) for name, func in agg_funcs.items()}
        )
        .filter("previous_id IS NULL")
        .select("date", "sku", "sales", *agg_funcs, "reports")
    )


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Add the dates missing between each SKU's first and last day, marked `is_filled`.

    Filled rows have zero sales, no promotion and the last regular price carried forward.
    """
    regular_price = F.when(F.col("is_promo") == 0, F.col("price"))
    spans_df = daily_df.withColumns(
        {
            "span_end": F.coalesce(
                F.date_sub(F.lead("date").over(sku_date_window()), 1), "date"
            ),
            "regular_price": F.last(regular_price, ignorenulls=True).over(
                sku_date_window()
            ),
        }
    )
    is_filled = F.col("day") > F.col("date")
    fill_values = {
        "sales": 0,
        "is_promo": 0,
        "discount": 0.0,
        "price": F.col("regular_price"),
    }
    return spans_df.withColumn("day", F.explode(F.sequence("date", "span_end"))).select(
        F.col("day").alias("date"),
        "sku",
        *[
            F.when(is_filled, fill).otherwise(F.col(n)).alias(n)
            for n, fill in fill_values.items()
        ],
        is_filled.alias("is_filled"),
    )


def collect_sorted_days(value_cols: list[str]) -> Column:
    """Collect `date` and `value_cols` into an array of structs, oldest first."""
    return F.sort_array(F.collect_list(F.struct("date", *value_cols)))


def sku_series(daily_df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Return one row per SKU, with a `series` struct of arrays for `date` and `value_cols`.

    Joining this row and searching its arrays avoids as-of and range joins, which would pair every
    request for a SKU with every day of that SKU.
    """
    arrays = [F.col(f"listed.{name}").alias(name) for name in ["date", *value_cols]]
    collected_df = daily_df.groupBy("sku").agg(
        collect_sorted_days(value_cols).alias("listed")
    )
    return collected_df.select("sku", F.struct(*arrays).alias("series"))


def history_view(daily_df: DataFrame, skus_df: DataFrame) -> DataFrame:
    """Return the full sorted history of each SKU in `skus_df`, or an empty array if it has none."""
    history = F.coalesce("listed", F.array())
    return (
        skus_df.select("sku")
        .distinct()
        .join(
            daily_df.groupBy("sku").agg(
                collect_sorted_days(DAY_VALUES).alias("listed")
            ),
            "sku",
            "left",
        )
        .select(
            "sku", F.size(history).cast("long").alias("days"), history.alias("history")
        )
    )


def with_run_ids(daily_df: DataFrame) -> DataFrame:
    """Add a `run` ID shared by each SKU's consecutive dates (gaps and islands)."""
    return daily_df.withColumn(
        "run", F.date_sub("date", F.row_number().over(sku_date_window()))
    )


def get_latest_per_day(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Return the row with the greatest `order_by` values for each SKU and date."""
    value_cols = [name for name in df.columns if name not in DAY_KEY]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*DAY_KEY)
        .agg(latest.alias("newest"))
        .select("date", "sku", "newest.*")
    )
