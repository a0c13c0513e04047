"""Point-in-time forecast responses over streams of requests and sales reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.loading import load_model
from shelfcast.operators.history import has_day_key
from shelfcast.operators.orders import responses_as_received
from shelfcast.operators.requests import (
    get_invalid_requests,
    get_requested_skus,
    parse_requests,
)
from shelfcast.session import materialize
from shelfcast.sources import schemas
from shelfcast.sources.table import Table
from shelfcast.streaming.runner import Pace, deduplicate_stream, read_stream, start


def follow_requests_and_reports(
    spark: SparkSession,
    requests: str,
    reports: str,
    model: str,
    output: str,
    metadata: str = "",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Respond to each new request using exactly the sales reports loaded by the time it was received.

    Responses go to `responses`, invalid requests to `quarantine` and reports to `reports`. Every
    micro-batch reads all available report files, ignoring the file limit in `pace`. Responses are
    therefore independent of batch boundaries and restarts, provided that each report arrives no
    later than the requests that follow it.

    Only requests are tracked in streaming state. Reports are stored as received and deduplicated
    when they are aggregated by day.
    """
    regressor = load_model(spark, model, metadata)
    request_stream = read_stream(spark, requests, schemas.REQUEST_LOG, pace)
    report_stream = (
        read_stream(
            spark, reports, schemas.SALES_REPORTS, replace(pace, files_per_batch=None)
        )
        .filter(has_day_key())
        .select("record_id", *schemas.DAY_KEY, "sales", "loaded_at")
    )
    # Request files are listed first so that a batch includes every report file that preceded them.
    event_stream = deduplicate_stream(request_stream, "request_id").unionByName(
        report_stream, allowMissingColumns=True
    )
    reports_table = Table(spark, f"{output}/reports", lookup_by=["sku"])
    responses_table = Table(spark, f"{output}/responses")
    quarantine_table = Table(spark, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports_table.append(
            batch_df.filter(F.isnotnull("record_id")).select(*report_stream.columns),
            batch_id,
        )
        requests_df = materialize(
            batch_df.filter(F.isnotnull("request_id")).select(*request_stream.columns)
        )
        if responses_table.exists() and requests_df.isEmpty():
            return
        quarantine_table.append(
            get_invalid_requests(requests_df, for_responses=True), batch_id
        )
        reports_df = reports_table.lookup(
            get_requested_skus(requests_df), whole_buckets=True
        )
        responses_table.append(
            responses_as_received(parse_requests(requests_df), reports_df, regressor),
            batch_id,
        )

    return start(event_stream, process_batch, output, pace)
