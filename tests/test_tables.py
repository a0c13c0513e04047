"""Tests for table storage and CSV exports, including retried and interrupted writes."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from shelfcast.errors import InputError
from shelfcast.session import create_small_dataframe
from shelfcast.sources import files
from shelfcast.sources.csv_files import export_csv_by_sku, read_export
from shelfcast.sources.inputs import read_input
from shelfcast.sources.table import TOMBSTONE_COLUMN, Table
from tests.faults import Stopped, settings, stop_at_commit
from tests.shops import HISTORY_DAYS_BY_SKU


@pytest.fixture
def table(spark, out) -> Table:
    return Table(spark, out)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "key string, value int"
    )


@pytest.fixture
def changes(spark):
    return lambda *records: create_small_dataframe(
        spark, records, f"key string, value int, {TOMBSTONE_COLUMN} boolean"
    )


def read_sorted_rows(table: Table) -> list:
    return sorted(table.read().collect())


def test_reader_keeps_its_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    assert (snapshot_df.collect(), read_sorted_rows(table)) == ([("a", 1)], [("b", 2)])


def test_interrupted_write_preserves_previous_version(table, rows):
    table.replace(rows(("a", 1)))
    with stop_at_commit(1), pytest.raises(Stopped):
        table.replace(rows(("b", 2)))
    assert read_sorted_rows(table) == [("a", 1)]


def test_table_is_reported_missing_after_interrupted_first_write(
    spark, table, rows, out
):
    with stop_at_commit(1), pytest.raises(Stopped):
        table.replace(rows(("a", 1)))
    assert not table.exists()
    with pytest.raises(InputError, match="No complete table"):
        read_input(spark, out, "key string")


def test_replace_preserves_unrelated_files(table, rows, out):
    Path(out).mkdir()
    Path(out, "keep.txt").write_text("mine")
    for value in (1, 2):
        table.replace(rows(("a", value)))
    assert Path(out, "keep.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in (0, 0, 1, 1):
        table.append(rows(("a", batch_id)), batch_id)
    table.compact()
    table.append(rows(("a", 1)), 1)
    assert read_sorted_rows(table) == [("a", 0), ("a", 1)]


def test_upsert_inserts_updates_and_deletes_rows(table, rows, changes):
    table.replace(rows(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(changes(("a", 2, False), ("b", None, True), ("d", 2, None)), ["key"])
    table.upsert(changes(("d", 0, False)), ["key"])
    assert read_sorted_rows(table) == [("a", 2), ("c", 1), ("d", 0)]


def test_small_writes_are_compacted(table, rows):
    for batch_id in range(10):
        table.upsert(rows(("abc"[batch_id % 3], batch_id)), ["key"], batch_id=batch_id)
    assert len(table.versions.latest().notes["layers"]) < 5
    assert read_sorted_rows(table) == [("a", 9), ("b", 7), ("c", 8)]


def test_small_batches_on_large_table_read_bounded_number_of_files(
    spark, rows, out, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.table.BUCKET_BYTES", 30_000)
    table = Table(spark, out, lookup_by=["key"])
    table.upsert(
        spark.range(200_000).selectExpr("string(id) AS key", "0 AS value"), ["key"]
    )
    base_files = set(table.read().inputFiles())
    exists_spy = mock.Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "list_names")
    for batch_id in range(24):
        exists_spy.reset_mock()
        reopened_table = Table(spark, out, lookup_by=["key"])
        matched_df = reopened_table.lookup(rows((str(batch_id % 12), None)))
        ((key, value),) = matched_df.collect()
        reopened_table.upsert(rows((key, value + 1)), ["key"], batch_id=batch_id)
        scanned_files = set(matched_df.inputFiles())
        assert (
            len(scanned_files & base_files) == 1
            and len(scanned_files) <= 12
            and exists_spy.call_count <= 25
        )
    assert len(base_files) >= 16 and base_files <= set(table.read().inputFiles())
    assert dict(table.read().groupBy("value").count().collect()) == {0: 199_988, 2: 12}


def count_shuffled_rows(df) -> int:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_read_after_large_upsert_avoids_full_table_shuffle(spark, out, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.table.SMALL_CHANGE_BYTES", 0, raising=False)
    key_exprs = "string(nullif(id % 10, 9)) AS sku", "nullif(id DIV 10, 0) AS day"
    base_df = spark.range(5000).selectExpr(*key_exprs, "id AS units")
    table = Table(spark, out)
    is_changed = "sku < '3' AND day > 480 AND day % 2 = 0"
    expected_df = base_df.selectExpr(
        "sku", "day", f"if({is_changed}, -1, units) AS units"
    )
    table.replace(base_df)
    table.upsert(expected_df.filter(is_changed), ["sku", "day"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert Counter(table.read().collect()) == Counter(expected_df.collect())
        assert 0 < count_shuffled_rows(table.read()) < 200


def test_reading_one_sku_from_export_prunes_other_partitions(spark, out):
    skus = [
        *HISTORY_DAYS_BY_SKU,
        "#comment",
        "tab\t",
        "return\r\nfeed",
        '"',
        '""',
        "\\",
        "\ufeffmark",
    ]
    export_csv_by_sku(
        create_small_dataframe(
            spark, list(zip(skus, range(99))), "sku string, units int"
        ),
        out,
    )
    assert sorted(read_export(spark, out).collect()) == sorted(zip(skus, range(99)))

    for part_file in Path(out).glob("*/sku_bucket=*/*.csv"):
        if b"007," not in part_file.read_bytes():
            # Deliberately corrupt the file so that reading it would fail checksum validation.
            part_file.write_text("sku,units\n007,-1\n")
    assert read_export(spark, out, "007").collect() == [("007", skus.index("007"))]
