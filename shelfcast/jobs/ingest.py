"""Jobs that ingest uploaded sales files and raw forecast requests into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.loading import load_request_bodies, load_upload_lines
from shelfcast.operators.request_json import decode_requests
from shelfcast.operators.skew import lookup_join
from shelfcast.operators.uploads import accepted_lines, parse_lines, get_rejected_lines
from shelfcast.session import materialize
from shelfcast.sources.table import Table


def ingest_uploads(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Append the lines of new CSV uploads to the `history` and `quarantine` tables.

    Returns the union of both tables.
    """
    history = Table(spark, f"{output}/history")
    quarantine = Table(spark, f"{output}/quarantine")
    lines = load_upload_lines(spark, uploads)
    parsed = materialize(parse_lines(filter_new_uploads(lines, history)))
    # Write the history last, so any upload found there is known to be fully ingested.
    quarantine.append(filter_new_uploads(get_rejected_lines(parsed), quarantine))
    history.append(accepted_lines(parsed))
    return history.read().unionByName(quarantine.read(), allowMissingColumns=True)


def ingest_requests(spark: SparkSession, bodies: str, output: str) -> DataFrame:
    """Append new JSON forecast requests to the `requests` and `quarantine` tables.

    Returns the union of both tables.
    """
    requests = Table(spark, f"{output}/requests")
    quarantine = Table(spark, f"{output}/quarantine")
    raw_requests = load_request_bodies(spark, bodies).distinct()
    for table in filter(Table.exists, [requests, quarantine]):
        raw_requests = raw_requests.join(table.read(), "request_id", "left_anti")
    decoded = materialize(decode_requests(raw_requests))
    quarantine.append(
        decoded.filter("reject_reason IS NOT NULL").drop("forecast_days", "items")
    )
    requests.append(
        decoded.filter("reject_reason IS NULL").drop("body", "reject_reason")
    )
    return requests.read().unionByName(quarantine.read(), allowMissingColumns=True)


def filter_new_uploads(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines whose `upload_id` is not yet in `table`."""
    if not table.exists():
        return lines
    ingested_ids = table.read().select("upload_id").distinct()
    return lookup_join(
        lines, ingested_ids, ["upload_id"], "line_no", "left_anti", census=lines
    )
