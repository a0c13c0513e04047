"""Compute the serving features for forecasts from each SKU's sales history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.series import (
    array_mean,
    array_std,
    count_less_than,
    count_at_most,
    array_slice,
)
from shelfcast.operators.features import LAGS, LOOKBACK_ROWS, SALES_FEATURES
from shelfcast.operators.history import (
    sku_date_window,
    daily_history,
    deduplicate_reports,
    has_day_key,
    filter_reports_by_days,
    sku_series,
)
from shelfcast.operators.ordering import range_partition_blocks, with_running_totals
from shelfcast.operators.skew import prefilter_by_keys, lookup_join, compute_num_tasks
from shelfcast.session import materialize
from shelfcast.sources.schemas import DAY_KEY


def with_serving_features(df: DataFrame) -> DataFrame:
    """Add `last_date` and the serving-time `SALES_FEATURES`, computed from the sales `series`.

    With the latest day as day 1, lag k is day k. Unlike in training, the rolling statistics cover
    days 22 to 28 and 15 to 28, ignore null sales, and require 28 days. Null features default to 0.
    """
    has_full_lookback = F.array_size("recent") >= LOOKBACK_ROWS
    sales_7d = F.when(has_full_lookback, F.slice("recent", 22, 7))
    sales_14d = F.when(has_full_lookback, F.slice("recent", 15, 14))
    return (
        df.withColumn("recent", F.reverse("series.sales"))
        .withColumns(
            {
                "last_date": F.try_element_at("series.date", F.lit(-1)),
                **{
                    f"lag_{lag}": F.get("recent", lag - 1).cast("double")
                    for lag in LAGS
                },
                "rolling_mean_7": array_mean(sales_7d),
                "rolling_mean_14": array_mean(sales_14d),
            }
        )
        .withColumn("rolling_std_7", array_std(sales_7d, F.col("rolling_mean_7")))
        .drop("recent")
        .fillna(0, SALES_FEATURES)
    )


def build_sku_profiles(daily_df: DataFrame) -> DataFrame:
    """Return one row per SKU with the sales `series` and features needed to serve forecasts."""
    history_days = F.size("series.date").cast("long")
    return with_serving_features(
        sku_series(daily_df, ["sales"]).withColumn("history_days", history_days)
    )


def compute_latest_features(daily_df: DataFrame) -> DataFrame:
    """Compute `build_sku_profiles` without the series, collecting only each SKU's last 28 days.

    The days are selected in date order, which reuses the sort that built the daily history.
    """
    window_cols = {
        "day_number": F.row_number().over(sku_date_window()).cast("long"),
        "is_recent": F.lead("date", LOOKBACK_ROWS).over(sku_date_window()).isNull(),
    }
    recent_df = sku_series(
        daily_df.withColumns(window_cols).filter("is_recent"), ["sales", "day_number"]
    )
    history_df = recent_df.withColumn("history_days", F.array_max("series.day_number"))
    return with_serving_features(history_df).drop("series")


def with_point_in_time_features(
    requests_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Add the serving features for each row's `sku` as of its `received_at`."""
    return with_point_in_time_profiles(requests_df, reports_df, F.lit(None)).select(
        *requests_df.columns,
        "history_days",
        "last_date",
        F.datediff(F.to_date("received_at"), "last_date").alias("stale_days"),
        *SALES_FEATURES,
    )


def with_point_in_time_profiles(
    requests_df: DataFrame, reports_df: DataFrame, anchor_date: Column
) -> DataFrame:
    """Add the profile of each row's `sku` as of its `received_at`.

    The `series` holds the latest 28 days known at that time, plus the last before `anchor_date`.
    Most days were fully reported by then, so their totals come from the SKU's full series. Only
    partially reported days are re-aggregated from their reports.

    The task count for sorts and joins scales with the number of reports and of lookback days for
    `requests_df`, which keeps memory per task constant.
    """
    requests_df = materialize(requests_df)
    tasks = compute_num_tasks(
        requests_df.sparkSession,
        max(reports_df.count(), requests_df.count() * LOOKBACK_ROWS),
    )
    reports_df = prefilter_by_keys(reports_df.filter(has_day_key()), requests_df, "sku")
    snapshots_df = materialize(
        _with_point_in_time_history(requests_df, reports_df, anchor_date, tasks)
    )
    received_at = F.col("received_at")
    partial_days = F.filter("latest", lambda day: day.closed_at > received_at)
    partial_days_df = snapshots_df.select(
        "sku", "received_at", F.explode(partial_days.date).alias("date")
    )
    partial_sales_df = (
        _get_sales_as_of(materialize(partial_days_df), reports_df, tasks)
        .groupBy("sku", "received_at")
        .agg(F.collect_list(F.struct("date", "sales")).alias("partial"))
    )
    complete_days = F.transform(
        F.filter("latest", lambda day: day.closed_at <= received_at),
        lambda day: F.struct(day.date, day.sales),
    )
    series = F.sort_array(F.concat(complete_days, F.coalesce("partial", F.array())))
    joined_df = lookup_join(
        snapshots_df,
        partial_sales_df,
        ["sku", "received_at"],
        "request_id",
        census=snapshots_df,
        tasks=tasks,
    )
    series_struct = F.struct(
        *[F.col(f"series.{name}").alias(name) for name in ("date", "sales")]
    )
    profiles_df = with_serving_features(joined_df.withColumn("series", series))
    series_or_null = F.when(F.col("history_days") > 0, series_struct)
    return profiles_df.withColumn("series", series_or_null).drop("latest", "partial")


def _with_point_in_time_history(
    requests_df: DataFrame, reports_df: DataFrame, anchor_date: Column, tasks: int
) -> DataFrame:
    """Add `history_days`, the count of days reported by `received_at`, and the `latest` 28 of them.

    `latest` also includes the last such day before `anchor_date`. Each entry holds the day's final
    sales and the load times of its first and last reports.
    """
    load_time_aggs = {"opened_at": F.min, "closed_at": F.max}
    timestamped_df = reports_df.withColumns(
        dict.fromkeys(load_time_aggs, F.col("loaded_at"))
    )
    daily_df = daily_history(timestamped_df, load_time_aggs, tasks)
    first_load_times = F.sort_array("series.opened_at")
    history_df = sku_series(daily_df, ["sales", *load_time_aggs]).withColumn(
        "openings", first_load_times
    )
    # With n days reported, the latest 28 cannot be among the first n - 28 entries of the series.
    # Likewise, finding the last reported day before a date skips at most all unreported days.
    num_unreported = F.size("series.date") - F.col("history_days")
    search_start = F.when(
        anchor_date.isNotNull(),
        count_less_than("series.date", anchor_date) - num_unreported - 1,
    )
    slice_bounds = F.col("tail_start"), F.size("series.date")
    candidates = F.arrays_zip(
        *[
            array_slice(f"series.{name}", *slice_bounds).alias(name)
            for name in ["date", "sales", *load_time_aggs]
        ]
    )
    reported_days = F.filter(
        "candidates", lambda day: day.opened_at <= F.col("received_at")
    )
    latest_days = F.slice(F.reverse(reported_days), 1, LOOKBACK_ROWS)
    last_before_anchor = F.slice(
        F.reverse(F.filter(reported_days, lambda day: day.date < anchor_date)), 1, 1
    )
    return (
        lookup_join(
            requests_df,
            history_df,
            ["sku"],
            "request_id",
            census=requests_df,
            tasks=tasks,
        )
        .withColumn("history_days", count_at_most("openings", F.col("received_at")))
        .withColumn(
            "tail_start", F.least(F.col("history_days") - LOOKBACK_ROWS, search_start)
        )
        .withColumn("candidates", candidates)
        .select(
            *requests_df.columns,
            F.col("history_days").cast("long"),
            F.array_union(latest_days, last_before_anchor).alias("latest"),
        )
    )


def _get_sales_as_of(
    cutoffs_df: DataFrame, reports_df: DataFrame, tasks: int
) -> DataFrame:
    """Return the `sales` loaded as of `received_at` for each `sku`, `date` and `received_at`.

    Only reports for these days are deduplicated, since that needs memory for every report. A single
    day may hold a large share of all reports, so its running total is computed in blocks.
    """
    records_df = reports_df.select("record_id", *DAY_KEY, "sales", "loaded_at")
    deduped_df = deduplicate_reports(
        filter_reports_by_days(records_df, cutoffs_df, tasks), {"loaded_at": F.min}
    )
    loads_df = deduped_df.select(*DAY_KEY, F.col("loaded_at").alias("at"), "sales")
    lookups_df = cutoffs_df.select(
        *DAY_KEY, F.col("received_at").alias("at"), F.lit(True).alias("asked")
    )
    timeline_df = (
        loads_df.unionByName(lookups_df, allowMissingColumns=True)
        .groupBy(*DAY_KEY, "at")
        .agg(
            F.sum("sales").alias("units"),
            F.count("sales").alias("known"),
            F.max("asked").alias("asked"),
        )
    )
    blocks = range_partition_blocks(timeline_df, [*DAY_KEY, "at"])
    return (
        with_running_totals(
            blocks, ["at"], {"total": "units", "figures": "known"}, group_by=DAY_KEY
        )
        .filter("asked")
        .selectExpr(
            *DAY_KEY, "at AS received_at", "if(figures > 0, total, NULL) AS sales"
        )
    )
