"""Tests for batch job outputs, failure handling and idempotency."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.jobs import features, history, ingest
from shelfcast.jobs.loading import load_daily_history
from shelfcast.plans import features_sql, history_sql
from shelfcast.sources.csv_files import read_export
from shelfcast.sources.schemas import DAY_COLUMNS, DAYS, REQUEST_LOG, UPLOAD_LINES
from shelfcast.sources.table import Table
from tests.compare import assert_same_rows, select_columns, collect_records, run_sql
from tests.faults import Stopped, stop_at_commit
from tests.shops import HEADER, LAST_DAY, at, days_ago, make_clean_history, write_rows


@pytest.fixture
def reports(odd_shop) -> str:
    return f"{odd_shop}/sales_history.parquet"


@pytest.fixture
def corrections(odd_shop) -> str:
    return f"{odd_shop}/sales_corrections.parquet"


@pytest.mark.parametrize(
    "job",
    [history.build_daily_history, history.check_readiness, features.build_features],
)
def test_missing_history_or_schema_mismatch_is_reported_before_writing(
    spark, tmp_path, job
):
    with pytest.raises(InputError, match="not found: .*nowhere"):
        job(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    invalid_schema_path = write_rows(
        tmp_path / "wrong.parquet", [("x", "A")], "date string, sku string"
    )
    with pytest.raises(
        InputError, match="date should be date but is string.*price.*missing"
    ):
        job(spark, invalid_schema_path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_history_build_keeps_daily_table_quarantine_and_export_consistent(
    spark, odd_shop, reports, out
):
    for _ in range(2):
        history.build_daily_history(spark, reports, out)
    expected = select_columns(
        run_sql(history_sql.DAILY_HISTORY_BUILD, odd_shop), *DAY_COLUMNS
    )
    assert_same_rows(load_daily_history(spark, f"{out}/days"), expected)
    assert_same_rows(read_export(spark, f"{out}/csv"), expected)
    assert Table(spark, f"{out}/quarantine").read().count() == 4


def test_csv_history_is_read_by_column_name(spark, tmp_path):
    lines = [
        "sku,note,date,sales,is_promo,discount,price",
        *["007,x,2025-01-12,3,1,15,85"] * 2,
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    history_df = load_daily_history(spark, f"{tmp_path}/history.csv")
    assert history_df.collect() == [(LAST_DAY, "007", 6, 1, 15.0, 85.0)]


def test_readiness_check_supports_csv_history(spark, tmp_path, out):
    lines = [
        HEADER,
        *["2025-01-12,A,3,0,0,9"] * 2,
        "2025-01-10,A,3,2,0,9",
        *[",A,3,0,0,9"] * 2,
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    report_df = history.check_readiness(spark, f"{tmp_path}/history.csv", out)
    assert sorted(report_df.filter("NOT passed").drop("passed").collect()) == [
        ("few_skus", 1, 1),
        ("gaps", 1, 1),
        ("missing_key", 5, 2),
        ("promo_flag", 2, 1),
        ("repeated_day", 2, 1),
        ("short_history", 1, 1),
    ]


def test_corrections_merge_is_atomic(spark, odd_shop, reports, corrections, out):
    def get_expected_rows(sql: str) -> list[dict]:
        return select_columns(run_sql(sql, odd_shop), *DAY_COLUMNS)

    with stop_at_commit(2, below="/days/"), pytest.raises(Stopped):
        history.merge_corrections(spark, reports, corrections, out)
    assert_same_rows(
        load_daily_history(spark, f"{out}/days"),
        get_expected_rows(history_sql.DAILY_HISTORY_BUILD),
    )
    for _ in range(2):
        history.merge_corrections(spark, reports, corrections, out)
        history_df = load_daily_history(spark, f"{out}/days")
        assert_same_rows(
            history_df, get_expected_rows(history_sql.HISTORY_CORRECTIONS_MERGE)
        )


def test_refresh_writes_only_changed_skus(spark, odd_shop, reports, corrections, out):
    with pytest.raises(InputError, match="no feature table"):
        features.refresh_features(spark, reports, corrections, out)
    features.build_features(spark, reports, out)
    with stop_at_commit(1), pytest.raises(Stopped):
        features.refresh_features(spark, reports, corrections, out)
    for _ in range(2):
        refreshed_df = features.refresh_features(spark, reports, corrections, out)
    assert_same_rows(
        refreshed_df, run_sql(features_sql.FEATURE_TABLE_REFRESH, odd_shop)
    )

    versions = Table(spark, out).versions
    written_df = spark.read.parquet(versions.folder(versions.latest().name))
    changed_skus = {"BUSY", "A", "007", "", "new", "x" * 200}
    assert set(written_df.agg(F.collect_set("sku")).first()[0]) == changed_skus


def test_refresh_includes_new_days_for_skus_without_corrections(
    spark, corrections, tmp_path, out
):
    rows = make_clean_history(skus=3, days=60)
    initial_rows = [
        row for row in rows if row[0] < days_ago(5) and row[1] != rows[0][1]
    ]
    features.build_features(
        spark, write_rows(tmp_path / "old.parquet", initial_rows, DAYS), out
    )
    full_history_path = write_rows(tmp_path / "new.parquet", rows, DAYS)
    history.merge_corrections(spark, full_history_path, corrections, f"{out}-corrected")
    rebuilt_df = features.build_features(
        spark, f"{out}-corrected/days", f"{out}-afresh"
    )
    assert_same_rows(
        features.refresh_features(spark, full_history_path, corrections, out),
        collect_records(rebuilt_df),
    )


def write_upload(base_dir: Path, upload_id: int, *row_fragments: str) -> str:
    lines = enumerate(
        [HEADER, *[f"2025-01-{fragment},0,0,1" for fragment in row_fragments]], start=1
    )
    rows = [
        (upload_id, line_no, at(LAST_DAY, upload_id), line) for line_no, line in lines
    ]
    write_rows(base_dir / "uploads" / f"{upload_id}.parquet", rows, UPLOAD_LINES)
    return f"{base_dir}/uploads"


def test_reuploaded_day_is_overwritten_not_summed(spark, tmp_path, out):
    write_upload(tmp_path, 1, "05,A,5")
    ingest.ingest_uploads(spark, write_upload(tmp_path, 2, "05,A,8"), out)
    for job in (history.build_daily_history, features.build_features):
        result_df = job(spark, f"{out}/history", f"{out}-{job.__name__}")
        assert result_df.select("sales").collect() == [(8,)]


@pytest.mark.parametrize("stopped_at", ["/features/", "/applied/"])
def test_incremental_features_match_full_rebuild_after_interrupted_run(
    spark, tmp_path, out, stopped_at
):
    uploads_dir = write_upload(
        tmp_path, 2, "04,A,1", "05,A,5", "06,A,2", "05,B,7", "32,A,1"
    )
    run_job = partial(
        features.features_from_uploads,
        spark,
        uploads_dir,
        f"{out}/kept",
        f"{out}/features",
    )
    run_job()
    write_upload(tmp_path, 3, "05,A,8", "06,A,many", "07,A,", "01,C,4")
    write_upload(tmp_path, 1, "06,A,99", "01,B,3")
    with stop_at_commit(1, stopped_at), pytest.raises(Stopped):
        run_job()
    result_df = run_job()
    rebuilt_df = features.build_features(spark, f"{out}/kept/history", f"{out}/afresh")
    assert_same_rows(result_df, collect_records(rebuilt_df))
    sku_a_df = result_df.filter("sku = 'A'").orderBy("date").select("sales", "lag_1")
    assert sku_a_df.collect() == [(1, 0), (8, 1), (2, 8), (0, 2)]
    assert Table(spark, f"{out}/kept/quarantine").read().count() == 2


def test_training_sets_are_written_with_matching_sku_codes(spark, reports, out):
    matrix_df = features.write_training_sets(spark, reports, out)
    train_codes_df = (
        matrix_df.filter("split = 'train'").select("sku", "sku_encoded").distinct()
    )
    assert sorted(Table(spark, f"{out}/sku_codes").read().collect()) == sorted(
        train_codes_df.collect()
    )
    assert len(list(Path(out).glob("matrix/*/split=*"))) == 2
