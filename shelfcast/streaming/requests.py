"""Streaming jobs that respond to forecast requests and monitor request traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.loading import load_daily_history, load_model
from shelfcast.operators.orders import responses
from shelfcast.operators.request_json import decode_requests
from shelfcast.operators.requests import (
    to_request_log,
    get_invalid_requests,
    get_requested_skus,
    aggregate_request_traffic,
    parse_requests,
)
from shelfcast.operators.serving import build_sku_profiles
from shelfcast.session import new_work_dir
from shelfcast.sources import files, raw_files, schemas
from shelfcast.sources.table import Table
from shelfcast.streaming.runner import (
    Pace,
    deduplicate_stream,
    create_stream_reader,
    read_stream,
    start,
)


def follow_requests(
    spark: SparkSession,
    requests: str,
    history: str,
    model: str,
    output: str,
    fresh_history: bool = False,
    metadata: str = "",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append a response for each new request to `responses`; invalid requests go to `quarantine`.

    The model is loaded and the history is aggregated to one profile per SKU once, at startup. With
    `fresh_history`, each micro-batch instead reloads the current history for its requested SKUs.
    """
    regressor = load_model(spark, model, metadata)
    request_stream = _read_request_stream(spark, requests, pace)
    history_df = load_daily_history(spark, history)
    snapshot_table = Table(spark, new_work_dir(spark), lookup_by=["sku"])
    if not fresh_history:
        snapshot_table.append(build_sku_profiles(history_df))
    responses_table = Table(spark, f"{output}/responses")
    quarantine_table = Table(spark, f"{output}/quarantine")

    def load_profiles(skus_df: DataFrame) -> DataFrame:
        if fresh_history:
            return build_sku_profiles(load_daily_history(spark, history, skus=skus_df))
        return snapshot_table.lookup(skus_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = load_profiles(get_requested_skus(batch_df))
        quarantine_table.append(
            get_invalid_requests(batch_df, for_responses=True), batch_id
        )
        responses_table.append(
            responses(parse_requests(batch_df), profiles_df, regressor), batch_id
        )

    return start(request_stream, process_batch, output, pace)


def follow_request_traffic(
    spark: SparkSession, requests: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert request and item counts per SKU and one-week sliding window into `traffic`."""
    traffic_table = Table(spark, f"{output}/traffic")
    request_stream = _read_request_stream(spark, requests, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        traffic_table.upsert(batch_df, ["window_start", "sku"], batch_id=batch_id)

    return start(
        aggregate_request_traffic(parse_requests(request_stream)),
        process_batch,
        output,
        pace,
        mode="update",
    )


def _read_request_stream(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream unique requests from a Parquet request log or a JSON glob such as `calls/*.json`."""
    if files.has_suffix(path, ".json"):
        body_stream = raw_files.scan_bodies(create_stream_reader(spark, pace), path)
        return to_request_log(decode_requests(body_stream))
    return deduplicate_stream(
        read_stream(spark, path, schemas.REQUEST_LOG, pace), "request_id"
    )
