"""Tests that CSV exports can be read in parallel, regardless of input partitioning."""

from pyspark.sql import functions as F

from shelfcast.sources.csv_files import export_csv, export_csv_by_sku, read_export


def assert_export_complete_in_small_files(
    spark, path: str, expected_count: int
) -> None:
    exported_df = read_export(spark, path)
    rows_per_file = [
        count for _, count in exported_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) <= 250_000
    assert (
        sum(rows_per_file)
        == exported_df.filter(F.col("sku") == "a\nb").distinct().count()
        == expected_count
    )


def make_single_partition_df(spark, num_rows: int):
    return spark.range(0, num_rows, 1, 1).withColumn("sku", F.lit("a\nb"))


def test_large_partition_is_exported_as_multiple_files(spark, out):
    export_csv(make_single_partition_df(spark, 260_000), out)
    assert_export_complete_in_small_files(spark, out, 260_000)


def test_skewed_sku_is_exported_as_multiple_files(spark, out):
    export_csv_by_sku(make_single_partition_df(spark, 260_000), out)
    assert_export_complete_in_small_files(spark, out, 260_000)
    assert read_export(spark, out, "a\nb").count() == 260_000
