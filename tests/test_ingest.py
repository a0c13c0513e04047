"""Tests for ingesting uploaded CSV files and JSON forecast requests."""

import json

import pytest

from shelfcast.jobs.ingest import ingest_requests, ingest_uploads
from shelfcast.jobs.loading import load_daily_history, load_upload_lines
from shelfcast.operators.uploads import parse_lines
from shelfcast.plans import ingest
from shelfcast.session import create_small_dataframe
from shelfcast.sources import schemas
from shelfcast.sources.schemas import DAY_COLUMNS
from tests import brute_force
from tests.compare import assert_same_rows, select_columns, collect_records
from tests.faults import Stopped, settings, stop_at_commit
from tests.shops import HEADER, LAST_DAY, at, read_rows

ITEM = {
    "sku": "A",
    "promo_start": "2025-01-05",
    "promo_end": "2025-01-07",
    "discount": 20,
}
ITEMS_JSON = f'"items": [{json.dumps(ITEM)}]'

# Synthetic request bodies, most of them intentionally malformed.
EDGE_CASE_BODIES = [
    *[None, "", " ", "null", "7", '"text"', "[]", "<html>", "{", f"[{{{ITEMS_JSON}}}]"],
    *[
        f"{{{ITEMS_JSON}}}{suffix}"
        for suffix in (" \n", "x", "{}", ",{}", "]", ",", "//")
    ],
    *[
        f"{{{ITEMS_JSON},}}",
        f"\ufeff{{{ITEMS_JSON}}}",
        "{'items': []}",
        "{items: []}",
        '{"Items": []}',
        "{}",
    ],
    *[
        f'{{"items": {value}}}'
        for value in ("null", "{}", '"[]"', "[1]", "[null]", "[[]]", "[{}]")
    ],
    *[f'{{"items": {json.dumps(ITEM)}}}', f'{{"items": [{json.dumps(ITEM)}, "x"]}}'],
    *[
        f'{{"items": 5, {ITEMS_JSON}}}',
        f'{{{ITEMS_JSON}, "items": 5}}',
        f'{{{ITEMS_JSON}, "items": []}}',
    ],
    *[
        f'{{{ITEMS_JSON}, "items": null}}',
        f'{{"items": [1], {ITEMS_JSON}}}',
        f'{{"items": {{}}, {ITEMS_JSON}}}',
    ],
    *[
        f'{{{ITEMS_JSON}, "note": {v}}}'
        for v in ("NaN", "01", '"\t"', '"\\x"', '{"a": 1, "a": [2]}')
    ],
    *[
        f'{{{ITEMS_JSON}, "forecast_days": {days}}}'
        for days in (
            "null",
            "true",
            "7.0",
            "7.5",
            "1e1",
            '"7"',
            '"-3"',
            '" 7"',
            '""',
            "[7]",
            2**31,
        )
    ],
    f'{{"forecast_days": "x", {ITEMS_JSON}, "forecast_days": 3}}',
    f'{{{ITEMS_JSON}, "forecast_days": {{"a": 1, "a": 2}}}}',
    f'{{{ITEMS_JSON[:-2]}, "sku": "last"}}]}}',
    *[
        f"{{{ITEMS_JSON}, null: 1}}",
        f'{{{ITEMS_JSON}}},{{"seal": true}}]',
        '{"\\u0069tems": []}',
    ],
    *[
        f'{{{ITEMS_JSON}, "note": "open}}',
        f'{{{ITEMS_JSON}, "note": "\\\n"}}',
        f'{{{ITEMS_JSON}, "a": nullnull}}',
    ],
    f'{{{ITEMS_JSON[:-2]}, "sku": {{"a": 1, "a": 2}}}}]}}',
    f'{{{ITEMS_JSON[:-2]}, "discount": 1e999}}]}}',
    *[
        json.dumps({"items": [ITEM, ITEM | {field: value}]})
        for field, values in {
            "sku": [
                7,
                None,
                "",
                "null",
                "null:",
                ":$1\\",
                ' 0"7 \n',
                "Молоко \U0001f95b",
                ["A"],
            ],
            "promo_end": [20250107, "2025-02-29", "2024-02-29", "2025-1-7"],
            "discount": [
                "12.5",
                "-3",
                "1e1",
                "12,5",
                "",
                True,
                None,
                1e-7,
                0.1,
                10**30,
            ],
            "promo_type": [None, "", 3, False, {}],
            "unknown": [{"sku": 1}],
        }.items()
        for value in values
    ],
]


def test_upload_parsing_matches_reference_csv_parser(spark, any_shop):
    expected = brute_force.parse_uploads(read_rows(any_shop, "upload_lines"))
    ingested_df = ingest.history_csv_ingest(spark, any_shop)
    assert_same_rows(ingested_df, select_columns(expected, *ingested_df.columns))


def test_rejects_quote_inside_unquoted_field(spark):
    lines = [
        (1, 1, at(LAST_DAY), HEADER),
        (1, 2, at(LAST_DAY), '2025-01-05,5" nail,3,0,0,1'),
    ]
    parsed_df = parse_lines(create_small_dataframe(spark, lines, schemas.UPLOAD_LINES))
    assert parsed_df.first().reject_reason == "bad_shape"


def test_audit_summarizes_every_uploaded_file(spark, any_shop):
    lines = read_rows(any_shop, "upload_lines")
    parsed_lines = brute_force.parse_uploads(lines)
    expected = []
    for upload_id, header in brute_force.parse_upload_headers(lines).items():
        data_lines = [line for line in parsed_lines if line["upload_id"] == upload_id]
        accepted_lines = [line for line in data_lines if line["reject_reason"] is None]
        expected.append(
            {
                "upload_id": upload_id,
                "missing_columns": [name for name in DAY_COLUMNS if name not in header],
                "extra_columns": [name for name in header if name not in DAY_COLUMNS],
                "data_lines": len(data_lines),
                "repeated_lines": len(data_lines)
                - len({line["line"] for line in data_lines}),
                "accepted_lines": len(accepted_lines),
                "skus": len({line["sku"] for line in accepted_lines}),
                "first_date": min(
                    (line["date"] for line in accepted_lines), default=None
                ),
                "last_date": max(
                    (line["date"] for line in accepted_lines), default=None
                ),
            }
        )
    assert_same_rows(ingest.upload_file_audit(spark, any_shop), expected)


def test_request_parsing_matches_reference_json_parser(spark, any_shop):
    bodies = {
        row["request_id"]: row["body"] for row in read_rows(any_shop, "request_bodies")
    }
    expected = [
        {"request_id": request_id} | brute_force.decode_body(body)
        for request_id, body in bodies.items()
    ]
    assert_same_rows(ingest.request_json_ingest(spark, any_shop), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest_uploads, "upload_lines"), (ingest_requests, "request_bodies")],
)
def test_ingest_is_idempotent_after_interrupted_run(spark, odd_shop, out, job, table):
    source_path = f"{odd_shop}/{table}.parquet"
    expected = collect_records(job(spark, source_path, f"{out}-undisturbed"))
    with stop_at_commit(2), pytest.raises(Stopped):
        job(spark, source_path, out)
    job(spark, source_path, out)
    assert_same_rows(job(spark, source_path, out), expected)


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    lines = [HEADER, *[f"2025-01-05,S{i},1,0,0,1" for i in range(2000)], "", "last"]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        numbered_df = load_upload_lines(spark, f"{tmp_path}/*.csv").select(
            "line_no", "line"
        )
        assert sorted(numbered_df.collect()) == list(enumerate(lines, start=1))


def test_ingested_history_keeps_latest_line_per_sku_and_date(spark, tmp_path, out):
    (tmp_path / "one.csv").write_text(
        f"{HEADER}\n2025-01-12,A,1,0,0,2\n2025-01-12,A,5,0,0,2\nx\n"
    )
    (tmp_path / "two.csv").write_text(
        "sku,date,sales,is_promo,discount,price\nB,2025-01-12,7,,,"
    )
    ingested_df = ingest_uploads(spark, f"{tmp_path}/*.csv", out)
    assert ingested_df.filter("reject_reason = 'bad_shape'").first().line == "x"
    assert sorted(load_daily_history(spark, f"{out}/history").collect()) == [
        (LAST_DAY, "A", 5, 0, 0.0, 2.0),
        (LAST_DAY, "B", 7, None, None, None),
    ]


def test_each_json_file_is_ingested_as_one_request(spark, tmp_path, out):
    (tmp_path / "good.json").write_text(json.dumps({"items": [ITEM]}, indent=2))
    (tmp_path / "cut.json").write_text('{"items": [')
    requests_df = ingest_requests(spark, f"{tmp_path}/*.json", out)
    assert set(requests_df.select("forecast_days", "reject_reason").collect()) == {
        (14, None),
        (None, "bad_json"),
    }
