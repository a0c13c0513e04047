"""Data quality checks that validate the sales history for training and forecasting."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.history import (
    MAX_AGGREGATIONS,
    sku_date_window,
    daily_history,
    deduplicate_reports,
    has_day_key,
    on_promo,
)
from shelfcast.sources.schemas import DAY_KEY

# Thresholds: minimum months per SKU, minimum SKU count and maximum plausible discount in percent.
MIN_HISTORY_MONTHS = 6
MIN_SKUS = 3
MAX_DISCOUNT = 50


def value_rules() -> dict[str, Column]:
    """Map each validation rule to the condition under which a row violates it."""
    return {
        "missing_sku": F.isnull("sku"),
        "missing_date": F.isnull("date"),
        "missing_sales": F.isnull("sales"),
        "missing_price": F.isnull("price"),
        "negative_sales": F.col("sales") < 0,
        "bad_flag": F.isnull("is_promo") | ~F.col("is_promo").isin(0, 1),
        "bad_discount": F.isnull("discount")
        | ~F.col("discount").between(0, MAX_DISCOUNT),
        "unmarked_promo": (F.col("discount") > 0) & ~on_promo(),
    }


def find_value_violations(reports_df: DataFrame) -> DataFrame:
    """Return one row per distinct report and violated `rule`. Valid reports are never shuffled."""
    violations = [F.when(condition, rule) for rule, condition in value_rules().items()]
    invalid_df = reports_df.filter(F.coalesce(*violations).isNotNull())
    return invalid_df.withColumn(
        "rule", F.explode(F.array_compact(F.array(*violations)))
    ).distinct()


def _has_min_history() -> Column:
    return F.col("last_date") >= F.add_months("first_date", MIN_HISTORY_MONTHS)


def _missing_day_count() -> Column:
    return F.datediff("last_date", "first_date") + 1 - F.col("days")


def _date_range_aggregations() -> list[Column]:
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def readiness_report(reports_df: DataFrame) -> DataFrame:
    """Run eight checks on the full history and return the checked and failed counts for each.

    One pass rolls reports up to days, days to SKUs and SKUs to a single row.
    """
    rules = value_rules()
    day_checks = {
        "repeated_day": F.col("deliveries") > 1,
        "promo_flag": rules["bad_flag"],
        "discount_range": rules["bad_discount"],
        "unmarked_promo": rules["unmarked_promo"],
    }
    deliveries_df = reports_df.withColumn("deliveries", F.lit(1))
    sku_stats_df = (
        daily_history(deliveries_df, MAX_AGGREGATIONS | {"deliveries": F.sum})
        .groupBy("sku")
        .agg(
            *_date_range_aggregations(),
            F.count("*").alias("days"),
            F.sum("reports").alias("reports"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in day_checks.items()
            ],
        )
    )
    null_key_count = (
        reports_df.filter(~has_day_key()).select("record_id").distinct().count()
    )
    checks = {
        "missing_key": (
            F.zeroifnull(F.sum("reports")) + null_key_count,
            F.lit(null_key_count),
        ),
        **{name: (F.sum("days"), F.sum(name)) for name in day_checks},
        "short_history": (F.count("*"), F.count_if(~_has_min_history())),
        "gaps": (F.count("*"), F.count_if(_missing_day_count() > 0)),
        "few_skus": (F.lit(1), (F.count("*") < MIN_SKUS).cast("long")),
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            checked.alias("checked"),
            failed.alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    results_df = (
        sku_stats_df.agg(F.array(*results).alias("lines"))
        .select(F.inline("lines"))
        .fillna(0)
    )
    return results_df.withColumn("passed", F.col("failed") == 0)


def coverage_by_sku(daily_df: DataFrame, last_day: datetime.date) -> DataFrame:
    """Summarize each SKU's history length, completeness and staleness relative to `last_day`."""
    return (
        daily_df.groupBy("sku")
        .agg(
            *_date_range_aggregations(),
            F.count("*").alias("days"),
            F.count_if(F.isnull("sales")).alias("null_sales_days"),
            F.count_if(F.col("sales") == 0).alias("zero_sales_days"),
        )
        .withColumns(
            {
                "missing_days": _missing_day_count(),
                "stale_days": F.datediff(F.lit(last_day), "last_date"),
                "has_six_months": _has_min_history(),
                "is_ready": _has_min_history() & (_missing_day_count() == 0),
            }
        )
    )


def find_date_gaps(daily_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between each SKU's first and last day."""
    return (
        daily_df.select(
            "sku",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub(F.lead("date").over(sku_date_window()), 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )


def find_duplicate_days(reports_df: DataFrame) -> DataFrame:
    """Find SKU-date pairs with multiple rows, distinguishing redeliveries from partial reports."""
    min_cols = {f"lowest_{name}": F.col(name) for name in MAX_AGGREGATIONS}
    raw_cols = {"raw_rows": F.lit(1), "raw_sales": F.col("sales")}
    agg_funcs = (
        MAX_AGGREGATIONS
        | dict.fromkeys(min_cols, F.min)
        | dict.fromkeys(raw_cols, F.sum)
    )
    conflict_conditions = [
        F.col(min_name) < max_value for min_name, max_value in min_cols.items()
    ]
    return (
        daily_history(reports_df.withColumns(min_cols | raw_cols), agg_funcs)
        .filter("raw_rows > 1")
        .withColumnRenamed("sales", "merged_sales")
        .withColumn("has_conflict", F.greatest(*conflict_conditions, F.lit(False)))
        .select(
            *DAY_KEY, "raw_rows", "reports", "raw_sales", "merged_sales", "has_conflict"
        )
    )


def late_arrival_profile(reports_df: DataFrame) -> DataFrame:
    """Summarize each date's report delays and the sales reported within one and seven days."""
    delay = F.datediff(F.to_date("loaded_at"), "date")
    return (
        deduplicate_reports(reports_df.filter(has_day_key()), {"loaded_at": F.min})
        .groupBy("date")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(delay > 1).alias("late_reports"),
            F.max(delay).alias("max_delay"),
            F.sum("sales").alias("final_sales"),
            F.sum(F.when(delay <= 1, F.col("sales"))).alias("sales_by_day_1"),
            F.sum(F.when(delay <= 7, F.col("sales"))).alias("sales_by_day_7"),
            F.count_distinct(F.when(delay > 1, F.col("sku"))).alias("late_skus"),
        )
        .fillna(0)
    )
