"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.accuracy import ERROR_SUMS
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir
from shelfcast.sources.schemas import DAY_COLUMNS
from shelfcast.sources.table import Table
from shelfcast.streaming import accuracy, history, requests
from shelfcast.streaming.live_orders import follow_requests_and_reports


def stream_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales reports into the daily history."""
    reports_path = Shop(spark, data_dir).location("sales_history")
    output = new_work_dir(spark)
    history.follow_reports(spark, reports_path, output).awaitTermination()
    return Table(spark, f"{output}/days").read()


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest uploads, keeping the latest record per SKU and date."""
    uploads_path = Shop(spark, data_dir).location("upload_lines")
    output = new_work_dir(spark)
    history.follow_uploads(spark, uploads_path, output).awaitTermination()
    return (
        Table(spark, f"{output}/days")
        .read()
        .select(*DAY_COLUMNS, "upload_id", "line_no")
    )


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply the corrections change feed to the daily history."""
    shop = Shop(spark, data_dir)
    output = new_work_dir(spark)
    reports_path = shop.location("sales_history")
    changes_path = shop.location("sales_corrections")
    history.follow_corrections(
        spark, reports_path, changes_path, output
    ).awaitTermination()
    return Table(spark, f"{output}/days").read().select(*DAY_COLUMNS, "change_id")


def stream_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each SKU's serving features as sales reports arrive."""
    reports_path = Shop(spark, data_dir).location("sales_history")
    output = new_work_dir(spark)
    history.follow_serving_features(spark, reports_path, output).awaitTermination()
    return Table(spark, f"{output}/serving_features").read().drop("series")


def stream_request_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer or reject each incoming request exactly once."""
    inputs = Shop(spark, data_dir).serving_inputs()
    output = new_work_dir(spark)
    requests.follow_requests(spark, **inputs, output=output).awaitTermination()
    return _read_request_outcomes(spark, output)


def stream_live_history_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer or reject each request using the sales history as of its arrival time."""
    shop = Shop(spark, data_dir)
    output = new_work_dir(spark)
    log_path = shop.location("forecast_requests")
    reports_path = shop.location("sales_history")
    follow_requests_and_reports(
        spark, log_path, reports_path, data_dir, output
    ).awaitTermination()
    return _read_request_outcomes(spark, output, "last_date")


def _read_request_outcomes(spark: SparkSession, output: str, *more: str) -> DataFrame:
    responses = Table(spark, f"{output}/responses")
    quarantine = Table(spark, f"{output}/quarantine")
    answered_df = responses.read().selectExpr(
        "request_id",
        "'answered' AS status",
        *more,
        "CAST(size(forecast) AS BIGINT) AS forecast_rows",
        "total_forecast",
        "actual_stock",
        "order_quantity",
        "model_mape",
    )
    rejected_df = quarantine.read().selectExpr("request_id", "'rejected' AS status")
    return answered_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_forecast_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's weekly error against the target as forecasts and sales arrive."""
    shop = Shop(spark, data_dir)
    output = new_work_dir(spark)
    archive_path = shop.location("forecast_archive")
    reports_path = shop.location("sales_history")
    accuracy.follow_forecast_errors(
        spark, archive_path, reports_path, output
    ).awaitTermination()
    return Table(spark, f"{output}/weekly_errors").read().drop(*ERROR_SUMS)


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate promotion requests per SKU over sliding seven-day windows."""
    log_path = Shop(spark, data_dir).location("forecast_requests")
    output = new_work_dir(spark)
    requests.follow_request_traffic(spark, log_path, output).awaitTermination()
    return Table(spark, f"{output}/traffic").read()
