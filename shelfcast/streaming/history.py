"""Streaming updates to the daily history and the serving features derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.history import upsert_changes
from shelfcast.jobs.loading import load_daily_history
from shelfcast.operators.corrections import get_latest_changes
from shelfcast.operators.features import LOOKBACK_ROWS
from shelfcast.operators.history import (
    MAX_AGGREGATIONS,
    daily_history,
    collect_sorted_days,
    has_day_key,
    get_latest_per_day,
    filter_reports_by_days,
)
from shelfcast.operators.serving import with_serving_features
from shelfcast.operators.uploads import (
    UPLOAD_ORDER,
    accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from shelfcast.sources import files, raw_files, schemas
from shelfcast.sources.schemas import DAY_KEY
from shelfcast.sources.table import Table
from shelfcast.streaming.runner import (
    Pace,
    deduplicate_stream,
    create_stream_reader,
    read_stream,
    start,
)


def follow_reports(
    spark: SparkSession, reports: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Aggregate incoming sales reports into `days`; reports with a missing key go to `quarantine`.

    Duplicates can arrive arbitrarily late, so the raw reports are stored in the `reports` table.
    Each micro-batch recomputes the affected days, which is far cheaper than keeping streaming state
    for every report and day.
    """
    days_table = Table(spark, f"{output}/days")
    quarantine_table = Table(spark, f"{output}/quarantine")
    reports_table = Table(spark, f"{output}/reports", lookup_by=["date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_key_df = deduplicate_stream(
            batch_df.filter(~has_day_key()), "record_id"
        )
        quarantine_table.upsert(missing_key_df, ["record_id"], batch_id=batch_id)
        reports_df = valid_df = batch_df.filter(has_day_key())
        if reports_table.exists():
            reports_df = reports_df.unionByName(
                filter_reports_by_days(
                    reports_table.lookup(valid_df, whole_buckets=True), valid_df
                )
            )
        updates_df = daily_history(
            reports_df, MAX_AGGREGATIONS | {"loaded_at": F.max}
        ).select(
            *schemas.DAY_COLUMNS, "reports", F.col("loaded_at").alias("last_loaded_at")
        )
        days_table.upsert(updates_df, DAY_KEY, batch_id=batch_id)
        reports_table.append(valid_df, batch_id)

    return start(
        read_stream(spark, reports, schemas.SALES_REPORTS, pace),
        process_batch,
        output,
        pace,
    )


def follow_uploads(
    spark: SparkSession, uploads: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert the latest uploaded line per SKU day into `days`; invalid lines go to `quarantine`.

    `uploads` is a glob such as `uploads/*.csv`, or a directory of Parquet files containing upload
    lines. With Parquet input, all lines of an upload must arrive together.
    """
    days_table = Table(spark, f"{output}/days")
    quarantine_table = Table(spark, f"{output}/quarantine")
    is_csv = files.has_suffix(uploads, ".csv")
    if is_csv:
        line_stream = raw_files.scan_lines(create_stream_reader(spark, pace), uploads)
    else:
        line_stream = read_stream(spark, uploads, schemas.UPLOAD_LINES, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(
            raw_files.number_lines(batch_df) if is_csv else batch_df
        ).persist()
        try:
            quarantine_table.append(get_rejected_lines(parsed_df), batch_id)
            latest_df = get_latest_per_day(accepted_lines(parsed_df), UPLOAD_ORDER)
            days_table.upsert(latest_df, DAY_KEY, UPLOAD_ORDER, batch_id)
        finally:
            parsed_df.unpersist()

    return start(line_stream, process_batch, output, pace)


def follow_corrections(
    spark: SparkSession,
    history: str,
    corrections: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Stream a change feed into `days`; changes with a missing key go to `rejected_changes`."""
    change_stream = read_stream(spark, corrections, schemas.CORRECTIONS, pace)
    days_table = Table(spark, f"{output}/days")
    rejected_table = Table(spark, f"{output}/rejected_changes")
    if not days_table.exists():
        days_table.replace(load_daily_history(spark, history))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.upsert(
            batch_df.filter(~has_day_key()).distinct(), ["change_id"], batch_id=batch_id
        )
        upsert_changes(days_table, get_latest_changes(batch_df), batch_id)

    return start(change_stream, process_batch, output, pace)


def follow_serving_features(
    spark: SparkSession, reports: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update each SKU's features in `serving_features` as sales reports arrive.

    The table also stores each SKU's latest 28 days. Older days can never re-enter this lookback
    window, so a micro-batch needs only the stored days and the new reports.
    """
    features_table = Table(spark, f"{output}/serving_features", lookup_by=["sku"])
    report_stream = read_stream(spark, reports, schemas.SALES_REPORTS, pace).filter(
        has_day_key()
    )
    deduplicated_stream = deduplicate_stream(
        report_stream.select("record_id", *DAY_KEY, "sales"), "record_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = batch_df.drop("record_id")
        if features_table.exists():
            sales_df = sales_df.unionByName(
                features_table.lookup(batch_df).select("sku", F.inline("series"))
            )
        daily_sales_df = sales_df.groupBy(*DAY_KEY).agg(F.sum("sales").alias("sales"))
        latest_days = F.reverse(
            F.slice(F.reverse(collect_sorted_days(["sales"])), 1, LOOKBACK_ROWS)
        )
        lookback_df = daily_sales_df.groupBy("sku").agg(latest_days.alias("series"))
        features_table.upsert(
            with_serving_features(lookback_df), ["sku"], batch_id=batch_id
        )

    return start(deduplicated_stream, process_batch, output, pace)
