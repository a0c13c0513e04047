"""Streams produce the same final table regardless of input order, batching and restarts."""

import json
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.errors import InputError, ModelError
from shelfcast.plans import forecasts_sql, streams, streams_sql
from shelfcast.plans.shop import TABLES, Shop
from shelfcast.sources.table import Table
from shelfcast.streaming import accuracy, history, live_orders, requests
from shelfcast.streaming.runner import Pace
from tests import brute_force
from tests.compare import assert_same_rows, select_columns, run_sql
from tests.faults import stop_at_commit
from tests.shops import (
    HEADER,
    LAST_DAY,
    at,
    long_requests,
    make_edge_case_tables,
    read_rows,
    write_rows,
)

NUM_BATCHES = 3


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_input_batch(inbox, table: str, batch_index: int) -> None:
    """Write a random subset of an edge-case table to its input directory, keeping uploads whole."""
    rng = random.Random(table)
    rows = [
        row
        for row in make_edge_case_tables()[table]
        if batch_index
        == (-row[0] if table == "upload_lines" else rng.randrange(99)) % NUM_BATCHES
    ]
    write_rows(inbox / table / f"{batch_index}.parquet", rows, TABLES[table])


def run_with_injected_failure(
    start_query, inbox, tables: list[str], failing_table: str
) -> None:
    """Run the query after each input batch, failing the second run before `failing_table` commits."""
    for batch_index in range(NUM_BATCHES):
        for table in tables:
            write_input_batch(inbox, table, batch_index)
        if batch_index == 1:
            with stop_at_commit(1, f"/{failing_table}/"):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query().awaitTermination()
        else:
            start_query().awaitTermination()


def assert_table_equals(spark, location: str, expected: list[dict]) -> None:
    assert_same_rows(Table(spark, location).read().select(*expected[0]), expected)


def get_latest_uploads(shop_dir: str) -> list[dict]:
    lines = brute_force.parse_uploads(read_rows(shop_dir, "upload_lines"))
    lines.sort(
        key=lambda line: (line["uploaded_at"], line["upload_id"], line["line_no"])
    )
    latest_by_key = {
        (line["sku"], line["date"]): line for line in lines if not line["reject_reason"]
    }
    return select_columns(
        list(latest_by_key.values()), *HEADER.split(","), "upload_id", "line_no"
    )


def test_report_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    start_query = partial(history.follow_reports, spark, f"{inbox}/sales_history", out)
    run_with_injected_failure(start_query, inbox, ["sales_history"], "days")
    assert_table_equals(
        spark, f"{out}/days", run_sql(streams_sql.STREAM_DAILY_HISTORY, odd_shop)
    )
    null_key_sql = (
        "SELECT DISTINCT * FROM sales_history WHERE sku IS NULL OR date IS NULL"
    )
    assert_table_equals(spark, f"{out}/quarantine", run_sql(null_key_sql, odd_shop))


def count_updated_state_rows(query) -> int:
    query.awaitTermination()
    batches = query.recentProgress
    assert sum(batch.numInputRows for batch in batches) > 0
    return sum(
        state.numRowsUpdated for batch in batches for state in batch.stateOperators
    )


def test_redelivered_reports_are_deduplicated_without_stream_state(
    spark, odd_shop, inbox, out
):
    for name in ("first.parquet", "again.parquet"):
        write_rows(
            inbox / name,
            make_edge_case_tables()["sales_history"],
            TABLES["sales_history"],
        )
        assert (
            count_updated_state_rows(history.follow_reports(spark, str(inbox), out))
            == 0
        )
    assert_table_equals(
        spark, f"{out}/days", run_sql(streams_sql.STREAM_DAILY_HISTORY, odd_shop)
    )
    assert Table(spark, f"{out}/quarantine").read().count() == 4


def test_upload_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    start_query = partial(history.follow_uploads, spark, f"{inbox}/upload_lines", out)
    run_with_injected_failure(start_query, inbox, ["upload_lines"], "days")
    assert_table_equals(spark, f"{out}/days", get_latest_uploads(odd_shop))
    lines = brute_force.parse_uploads(read_rows(odd_shop, "upload_lines"))
    rejected = [line for line in lines if line["reject_reason"]]
    expected_quarantine = select_columns(
        rejected, "upload_id", "line_no", "line", "reject_reason"
    )
    assert_table_equals(spark, f"{out}/quarantine", expected_quarantine)


def test_upload_stream_matches_reference_on_sample_data(spark, sample_shop):
    assert_same_rows(
        streams.stream_upload_ingest(spark, sample_shop),
        get_latest_uploads(sample_shop),
    )


def test_csv_files_are_picked_up_by_a_running_stream(spark, inbox, out):
    inbox.mkdir()
    query = history.follow_uploads(
        spark, f"{inbox}/*.csv", out, Pace("100 milliseconds", 1)
    )
    try:
        for name, units in {"first": 3, "restated": 8}.items():
            temp_file = inbox / f"{name}.part"
            temp_file.write_text(
                f"{HEADER}\n2025-01-12,A,{units},0,0,1\n2025-01-12,{name},1,0,0,1\n"
            )
            temp_file.rename(temp_file.with_suffix(".csv"))
            query.processAllAvailable()
    finally:
        query.stop()
    days_df = Table(spark, f"{out}/days").read().select("sku", "sales")
    assert sorted(days_df.collect()) == [("A", 8), ("first", 1), ("restated", 1)]


def test_correction_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    history_path = f"{odd_shop}/sales_history.parquet"
    corrections_path = f"{inbox}/sales_corrections"
    start_query = partial(
        history.follow_corrections, spark, history_path, corrections_path, out
    )
    run_with_injected_failure(start_query, inbox, ["sales_corrections"], "days")
    assert_table_equals(
        spark, f"{out}/days", run_sql(streams_sql.STREAM_CORRECTIONS_UPSERT, odd_shop)
    )
    null_key_sql = (
        "SELECT DISTINCT * FROM sales_corrections WHERE sku IS NULL OR date IS NULL"
    )
    assert_table_equals(
        spark, f"{out}/rejected_changes", run_sql(null_key_sql, odd_shop)
    )


def test_serving_feature_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    start_query = partial(
        history.follow_serving_features, spark, f"{inbox}/sales_history", out
    )
    run_with_injected_failure(start_query, inbox, ["sales_history"], "serving_features")
    expected = run_sql(streams_sql.STREAM_SERVING_FEATURES, odd_shop)
    assert_table_equals(spark, f"{out}/serving_features", expected)


def test_request_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    inputs = Shop(spark, odd_shop).serving_inputs() | {
        "requests": f"{inbox}/forecast_requests"
    }
    start_query = partial(requests.follow_requests, spark, **inputs, output=out)
    run_with_injected_failure(start_query, inbox, ["forecast_requests"], "responses")
    assert_table_equals(
        spark, f"{out}/responses", run_sql(forecasts_sql.UNDATED_RESPONSES, odd_shop)
    )
    assert Table(spark, f"{out}/quarantine").read().count() == 11


def test_oversized_request_does_not_fail_stream_or_restart(spark, odd_shop, inbox, out):
    inputs = Shop(spark, odd_shop).serving_inputs() | {"requests": str(inbox)}
    for batch_index, batch in enumerate([long_requests()[1:4], long_requests()]):
        write_rows(inbox / f"{batch_index}.parquet", batch, TABLES["forecast_requests"])
        requests.follow_requests(spark, **inputs, output=out).awaitTermination()
    responses_df = (
        Table(spark, f"{out}/responses")
        .read()
        .selectExpr("request_id", "size(forecast)")
    )
    assert sorted(responses_df.collect()) == [(1, 7), (2, 100_000), (5, 0)]
    rejected_df = (
        Table(spark, f"{out}/quarantine").read().select("request_id", "reject_reason")
    )
    assert sorted(rejected_df.collect()) == [
        (3, "bad_horizon"),
        (4, "response_too_large"),
    ]


@pytest.mark.parametrize(
    ("fresh_history", "stocks"), [(False, [5, 5]), (True, [5, 13])]
)
def test_responses_reflect_new_sales_only_with_fresh_history(
    spark, odd_shop, inbox, out, fresh_history, stocks
):
    def write_row_atomically(table: str, row_id: int, row: tuple) -> None:
        write_rows(inbox / table / ".draft", [(row_id, *row)], TABLES[table])
        (inbox / table / ".draft").rename(inbox / table / f"{row_id}.parquet")

    def write_report_and_request(row_id: int, units: int) -> None:
        write_row_atomically(
            "sales_history", row_id, (LAST_DAY, "A", units, 0, 0.0, 1.0, at(LAST_DAY))
        )
        write_row_atomically("forecast_requests", row_id, long_requests()[0][1:])

    write_report_and_request(1, 5)
    paths = f"{inbox}/forecast_requests", f"{inbox}/sales_history", odd_shop, out
    query = requests.follow_requests(
        spark, *paths, fresh_history, pace=Pace("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_report_and_request(2, 8)
        query.processAllAvailable()
    finally:
        query.stop()
    responses = Table(spark, f"{out}/responses").read().orderBy("request_id").collect()
    assert [response.actual_stock for response in responses] == stocks


def test_live_orders_process_requests_and_reports_in_event_time_order(
    spark, odd_shop, inbox, out
):
    timestamp_index_by_table = {"forecast_requests": 1, "sales_history": -1}
    cutoff = sorted(row[1] for row in make_edge_case_tables()["forecast_requests"])[30]
    inputs = [f"{inbox}/{table}" for table in timestamp_index_by_table]
    start_query = partial(
        live_orders.follow_requests_and_reports, spark, *inputs, odd_shop, out
    )
    for table, timestamp_index in timestamp_index_by_table.items():
        early_rows = [
            row
            for row in make_edge_case_tables()[table]
            if row[timestamp_index] <= cutoff
        ]
        write_rows(inbox / table / "early.parquet", early_rows, TABLES[table])
    start_query().awaitTermination()
    for table in timestamp_index_by_table:
        write_rows(
            inbox / table / "all.parquet", make_edge_case_tables()[table], TABLES[table]
        )
    with stop_at_commit(1, "/responses/"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()
    expected = run_sql(streams_sql.STREAM_LIVE_HISTORY_ORDERS, odd_shop)
    assert_same_rows(streams._read_request_outcomes(spark, out, "last_date"), expected)


def test_live_orders_keep_stream_state_only_for_requests(spark, odd_shop, out):
    inputs = [
        f"{odd_shop}/{table}.parquet"
        for table in ("forecast_requests", "sales_history")
    ]
    query = live_orders.follow_requests_and_reports(spark, *inputs, odd_shop, out)
    assert count_updated_state_rows(query) == len(
        {row[0] for row in make_edge_case_tables()["forecast_requests"]}
    )


@pytest.mark.parametrize(
    ("absent", "failure"), [("model", ModelError), ("history", InputError)]
)
def test_request_stream_does_not_start_if_model_or_history_is_missing(
    spark, odd_shop, out, absent, failure
):
    inputs = Shop(spark, odd_shop).serving_inputs() | {absent: f"{out}-nowhere"}
    with pytest.raises(failure):
        requests.follow_requests(spark, **inputs, output=out)
    assert not spark.streams.active


def test_request_traffic_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    start_query = partial(
        requests.follow_request_traffic, spark, f"{inbox}/forecast_requests", out
    )
    run_with_injected_failure(start_query, inbox, ["forecast_requests"], "traffic")
    assert_table_equals(
        spark, f"{out}/traffic", run_sql(streams_sql.STREAM_REQUEST_TRAFFIC, odd_shop)
    )


def test_forecast_error_stream_recovers_from_failure(spark, odd_shop, inbox, out):
    tables = ["forecast_archive", "sales_history"]
    start_query = partial(
        accuracy.follow_forecast_errors, spark, *[f"{inbox}/{t}" for t in tables], out
    )
    run_with_injected_failure(start_query, inbox, tables, "weekly_errors")
    expected = run_sql(streams_sql.STREAM_FORECAST_ERROR_MONITOR, odd_shop)
    assert_table_equals(spark, f"{out}/weekly_errors", expected)


def test_redelivered_rows_are_scored_once_without_stream_state(
    spark, odd_shop, inbox, out
):
    tables = ["forecast_archive", "sales_history"]
    start_query = partial(
        accuracy.follow_forecast_errors, spark, *[f"{inbox}/{t}" for t in tables], out
    )
    for name in ("first.parquet", "again.parquet"):
        for table in tables:
            write_rows(
                inbox / table / name, make_edge_case_tables()[table], TABLES[table]
            )
        assert count_updated_state_rows(start_query()) == 0
    expected = run_sql(streams_sql.STREAM_FORECAST_ERROR_MONITOR, odd_shop)
    assert_table_equals(spark, f"{out}/weekly_errors", expected)


def test_late_report_rescores_only_affected_sku_and_date(
    spark, inbox, out, monkeypatch
):
    def make_report(row_id: int, sku: str, units: int) -> tuple:
        return row_id, LAST_DAY, sku, units, 0, 0.0, 1.0, at(LAST_DAY)

    def run_query() -> None:
        input_dirs = f"{inbox}/issued", f"{inbox}/sold"
        accuracy.follow_forecast_errors(spark, *input_dirs, out).awaitTermination()

    forecast_rows = [
        (i, "m", at(LAST_DAY), str(i), LAST_DAY, 10.7, False, 0.0) for i in range(50)
    ]
    write_rows(inbox / "issued/0.parquet", forecast_rows, TABLES["forecast_archive"])
    sales_rows = [make_report(i, str(i), 10 if i else 0) for i in range(50)]
    write_rows(inbox / "sold/0.parquet", sales_rows, TABLES["sales_history"])
    run_query()

    rescored_rows = []
    original_error_changes = accuracy._error_changes

    def spy_error_changes(scored_df):
        rescored_rows.extend(scored_df.select("sku", "old_sales", "sales").collect())
        return original_error_changes(scored_df)

    monkeypatch.setattr(accuracy, "_error_changes", spy_error_changes)
    write_rows(
        inbox / "sold/1.parquet", [make_report(99, "0", 10)], TABLES["sales_history"]
    )
    run_query()
    assert rescored_rows == [("0", 0, 10)]
    assert_table_equals(
        spark, f"{out}/weekly_errors", [{"scored": 50, "mape": 7.0, "on_target": True}]
    )
