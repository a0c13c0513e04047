"""Ingestion queries for uploaded sales files and raw request bodies."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.ingest import ingest_requests, ingest_uploads
from shelfcast.operators.uploads import audit_files
from shelfcast.plans.shop import Shop
from shelfcast.session import new_work_dir
from shelfcast.sources.schemas import DAY_COLUMNS


def history_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads and return each data line's parsed values or quarantine reason."""
    uploads_path = Shop(spark, data_dir).location("upload_lines")
    ingested_df = ingest_uploads(spark, uploads_path, new_work_dir(spark))
    return ingested_df.select("upload_id", "line_no", *DAY_COLUMNS, "reject_reason")


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize header errors and row validity for each uploaded file."""
    return audit_files(Shop(spark, data_dir).read("upload_lines"))


def request_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON forecast requests and return each one's parsed fields or quarantine reason."""
    bodies_path = Shop(spark, data_dir).location("request_bodies")
    ingested_df = ingest_requests(spark, bodies_path, new_work_dir(spark))
    return ingested_df.select("request_id", "forecast_days", "items", "reject_reason")
