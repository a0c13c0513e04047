"""Validate forecast requests and explode them into items, promotion schedules and forecast days."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.skew import repartition_by_keys
from shelfcast.sources.schemas import REQUEST_LOG

DEFAULT_FORECAST_DAYS = 14

# Inclusive input ranges allowed by the planning form.
FORM_DISCOUNT_RANGE = (5, 50)
FORM_DAYS_RANGE = (7, 30)

# Longer horizons are split into chunks so that separate tasks can explode them.
DAYS_PER_CHUNK = 512

# A response is a single row, and a task holds a few copies of it in memory while building it.
MAX_RESPONSE_BYTES = 128 << 20
_BYTES_PER_FORECAST = 96


def _forecast_days() -> Column:
    return F.coalesce("forecast_days", F.lit(DEFAULT_FORECAST_DAYS))


def _is_incomplete(item: Column) -> Column:
    is_missing_date = item.promo_start.isNull() | item.promo_end.isNull()
    return item.sku.isNull() | item.discount.isNull() | is_missing_date


def _has_bad_date(item: Column) -> Column:
    is_start_invalid, is_end_invalid = (
        date_str.isNotNull() & parse_iso_date(date_str).isNull()
        for date_str in (item.promo_start, item.promo_end)
    )
    return is_start_invalid | is_end_invalid


def to_request_log(decoded_df: DataFrame) -> DataFrame:
    """Cast decoded JSON requests to the request log schema, where promotion dates are strings."""
    items_type = StructType.fromDDL(REQUEST_LOG)["items"].dataType
    return decoded_df.withColumn("items", F.col("items").cast(items_type))


def reject_reason() -> Column:
    """Return the rejection reason for a logged request, or null if the request is valid.

    A horizon may have any length, but must not extend past the maximum supported date.
    """
    max_horizon_days = (
        F.datediff(F.lit(datetime.date.max), F.to_date("received_at")) + 1
    )
    return (
        F.when(F.isnull("items"), "bad_items")
        .when(F.exists("items", _is_incomplete), "bad_field")
        .when(F.exists("items", _has_bad_date), "bad_date")
        .when(
            (F.size("items") > 0) & (_forecast_days() > max_horizon_days), "bad_horizon"
        )
    )


def fits_response_limit() -> Column:
    """Check whether all forecasts for a raw or parsed request fit in `MAX_RESPONSE_BYTES`."""
    sku_bytes = F.octet_length(F.array_join("items.sku", ""))
    bytes_per_day = F.size("items") * F.lit(float(_BYTES_PER_FORECAST)) + sku_bytes
    return bytes_per_day * _forecast_days() <= MAX_RESPONSE_BYTES


def get_invalid_requests(log_df: DataFrame, for_responses: bool = False) -> DataFrame:
    """Return the deduplicated invalid requests as logged, with their `reject_reason`.

    If `for_responses` is set, also reject requests whose forecasts are too large for a response.
    """
    reasons = [
        *[name for name in log_df.columns if name == "reject_reason"],
        reject_reason(),
    ]
    if for_responses:
        reasons.append(F.when(~fits_response_limit(), "response_too_large"))
    checked_df = log_df.withColumn("reject_reason", F.coalesce(*reasons))
    return checked_df.filter("reject_reason IS NOT NULL").dropDuplicates(["request_id"])


def get_valid_requests(log_df: DataFrame) -> DataFrame:
    """Return the valid requests from `parse_requests`, deduplicated by `request_id`."""
    return parse_requests(log_df).dropDuplicates(["request_id"])


def parse_requests(log_df: DataFrame) -> DataFrame:
    """Return the valid rows with their `first_day`, `forecast_days` and typed, indexed `items`."""

    def parse_item(item: Column, index: Column) -> Column:
        return F.struct(
            index.alias("item_ix"),
            item.sku.alias("sku"),
            item.promo_start.try_cast("date").alias("promo_start"),
            item.promo_end.try_cast("date").alias("promo_end"),
            item.discount.alias("discount"),
        )

    return log_df.filter(reject_reason().isNull()).select(
        "request_id",
        "received_at",
        F.to_date("received_at").alias("first_day"),
        _forecast_days().alias("forecast_days"),
        F.transform("items", parse_item).alias("items"),
    )


def check_bounds(log_df: DataFrame) -> DataFrame:
    """Deduplicate logged requests and add invalid item counts and three validation flags."""
    item_checks = {
        "incomplete_items": _is_incomplete,
        "bad_date_items": _has_bad_date,
        "bad_discount_items": lambda item: ~item.discount.between(*FORM_DISCOUNT_RANGE),
        "inverted_items": lambda i: parse_iso_date(i.promo_end)
        < parse_iso_date(i.promo_start),
    }
    error_counts = {
        name: F.zeroifnull(F.array_size(F.filter("items", check)))
        for name, check in item_checks.items()
    }
    answerable = "items IS NOT NULL AND incomplete_items = 0 AND bad_date_items = 0"
    within_bounds = (
        "answerable AND days_in_range AND bad_discount_items = 0 AND inverted_items = 0"
    )
    return (
        log_df.dropDuplicates(["request_id"])
        .withColumns({"item_count": F.array_size("items"), **error_counts})
        .withColumn("days_in_range", _forecast_days().between(*FORM_DAYS_RANGE))
        .withColumn("answerable", F.expr(answerable))
        .withColumn("within_bounds", F.expr(within_bounds))
    )


def get_requested_skus(log_df: DataFrame) -> DataFrame:
    """Return the `sku` of every logged item, valid or not, so only that nested field is read."""
    return log_df.select(F.explode("items.sku").alias("sku"))


def explode_request_items(requests_df: DataFrame) -> DataFrame:
    """Return one row per item, with the columns of its request."""
    return requests_df.select("*", F.inline("items")).drop("items")


def build_promo_schedules(
    requests_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per request and SKU, collecting its items into `promos` in request order.

    The collected array is never larger than the request's `items`. If `keep_empty` is set, a
    request without items is kept as one row with a null SKU.
    """
    promo = F.when(
        F.isnotnull("sku"), F.struct("item_ix", "promo_start", "promo_end", "discount")
    )
    return (
        requests_df.select(
            "*", F.inline_outer("items") if keep_empty else F.inline("items")
        )
        .groupBy("request_id", "sku", "received_at", "first_day", "forecast_days")
        .agg(F.sort_array(F.collect_list(promo)).alias("promos"))
    )


def with_schedule_coverage(schedules_df: DataFrame) -> DataFrame:
    """Return each schedule with the count and range of distinct dates its promotions cover."""

    def to_interval(promo: Column) -> Column:
        return F.struct(promo.promo_start.alias("first"), promo.promo_end.alias("last"))

    def merge_interval(acc: Column, interval: Column) -> Column:
        first_uncovered = F.greatest(interval["first"], F.date_add(acc.until, 1))
        added_days = F.greatest(
            F.datediff(interval["last"], first_uncovered) + 1, F.lit(0)
        )
        covered_until = F.greatest(acc.until, interval["last"])
        return F.struct(
            (acc.days + added_days).alias("days"), covered_until.alias("until")
        )

    valid_promos = F.filter(
        "promos", lambda promo: promo.promo_start <= promo.promo_end
    )
    initial_state = F.expr("named_struct('days', 0L, 'until', CAST(NULL AS DATE))")
    return schedules_df.withColumn(
        "spans", F.sort_array(F.transform(valid_promos, to_interval))
    ).select(
        "request_id",
        "sku",
        "promos",
        F.aggregate("spans", initial_state, merge_interval).days.alias("covered_days"),
        F.array_min("spans.first").alias("first_day"),
        F.array_max("spans.last").alias("last_day"),
    )


def explode_horizon_days(
    schedules_df: DataFrame, keep_empty: bool = False, by_request: bool = False
) -> DataFrame:
    """Return one row per schedule and forecast `date`, with the first promotion covering it.

    If `keep_empty` is set, a schedule without forecast days is kept as one row with a null date.
    A request's days are distributed across partitions unless `by_request` is set to co-locate them.
    """
    explode_fn = F.explode_outer if keep_empty else F.explode
    days = F.col("forecast_days")
    offset = F.col("skipped")
    chunk_offsets = F.sequence(F.lit(0), days - 1, F.lit(DAYS_PER_CHUNK))
    has_days = F.isnotnull("sku") & (days > 0)
    chunks_df = schedules_df.withColumn(
        "skipped", explode_fn(F.when(has_days, chunk_offsets))
    )
    chunk_start = F.date_add("first_day", offset)
    chunk_end = F.date_add(
        chunk_start, F.least(days - offset, F.lit(DAYS_PER_CHUNK)) - 1
    )
    partition_keys = ["request_id"] if by_request else ["request_id", "sku", "skipped"]
    active_promos = F.filter(
        "promos", lambda p: F.col("date").between(p.promo_start, p.promo_end)
    )
    return (
        repartition_by_keys(chunks_df, *partition_keys)
        .withColumn("date", explode_fn(F.sequence(chunk_start, chunk_end)))
        .withColumn("in_force", F.get(active_promos, 0))
        .withColumns(
            {
                "is_promo": F.isnotnull("in_force"),
                "discount": F.coalesce("in_force.discount", F.lit(0.0)),
                "promo_item_ix": F.col("in_force.item_ix"),
            }
        )
        .drop("in_force", "skipped")
    )


def expand_to_items(horizon_df: DataFrame, *columns: str) -> DataFrame:
    """Repeat each forecast day of a schedule, with `columns`, for every item of that SKU."""
    item_ix = F.explode("promos.item_ix").alias("item_ix")
    return horizon_df.select("request_id", item_ix, "date", "sku", *columns)


def find_overlapping_promos(requests_df: DataFrame) -> DataFrame:
    """Return pairs of promotions with overlapping dates within the same request and SKU.

    Sorted by start date, a promotion overlaps exactly those later ones that start on or before its
    end date. Their row numbers are contiguous, so only overlapping pairs are generated.
    """
    schedule_window = Window.partitionBy("request_id", "sku")
    join_keys = ["request_id", "sku", "place"]
    promos_df = (
        explode_request_items(requests_df)
        .filter("promo_start <= promo_end")
        .select(
            "request_id",
            "sku",
            F.row_number()
            .over(schedule_window.orderBy("promo_start", "item_ix"))
            .alias("place"),
            F.struct("item_ix", "promo_start", "promo_end", "discount").alias("promo"),
        )
    )
    endpoints_df = promos_df.selectExpr(
        "*",
        "stack(2, promo.promo_start, false, promo.promo_end, true) AS (edge, is_end)",
    )
    started_count = F.count_if(~F.col("is_end")).over(schedule_window.orderBy("edge"))
    overlaps_df = (
        endpoints_df.withColumn("started", started_count)
        .filter("is_end AND started > place")
        .withColumn("place", F.explode(F.sequence(F.col("place") + 1, "started")))
        .select(*join_keys, F.col("promo").alias("other"))
    )
    first = F.least("promo", "other")
    second = F.greatest("promo", "other")
    overlap_start = F.greatest("promo.promo_start", "other.promo_start")
    overlap_end = F.least("promo.promo_end", "other.promo_end")
    return overlaps_df.join(promos_df, join_keys).select(
        "request_id",
        first.item_ix.alias("first_ix"),
        second.item_ix.alias("second_ix"),
        "sku",
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (F.datediff(overlap_end, overlap_start) + 1).alias("overlap_days"),
        first.discount.alias("first_discount"),
        second.discount.alias("second_discount"),
    )


def get_top_requested_skus(requests_df: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return the SKUs that account for at least `1 / one_in_n` of all requested items.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts_df = (
        explode_request_items(requests_df)
        .groupBy("sku")
        .agg(F.count("*").alias("estimated_items"))
    )
    total_items = counts_df.select(F.sum("estimated_items")).scalar()
    is_frequent = F.col("estimated_items") * one_in_n >= F.col("total_items")
    return counts_df.withColumn("total_items", total_items).filter(is_frequent)


def aggregate_request_traffic(
    requests_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count requests and items per SKU over a sliding window with a one-day slide.

    Supports streaming, where distinct counts are unavailable: each request's items array is
    sorted by SKU, and the request is counted only at the first item of each SKU.
    """
    sorted_items = F.sort_array(
        F.transform("items", lambda item: F.struct(item.sku, item.discount))
    )
    is_first_for_sku = ~F.get("items", F.col("place") - 1).sku.eqNullSafe(
        F.col("item.sku")
    )
    return (
        requests_df.withColumn("items", sorted_items)
        .select("received_at", "items", F.posexplode("items").alias("place", "item"))
        .select("received_at", "item.*", is_first_for_sku.alias("opens_sku"))
        .groupBy(F.window("received_at", f"{window_days} days", "1 day"), "sku")
        .agg(
            F.count_if("opens_sku").alias("requests"),
            F.count("*").alias("item_count"),
            F.max("discount").alias("max_discount"),
        )
        .selectExpr("to_date(window.start) AS window_start", "* EXCEPT (window)")
    )
