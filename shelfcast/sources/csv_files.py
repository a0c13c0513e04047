"""CSV import and export using UTF-8, a header row and standard double-quote escaping."""

import math

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.errors import InputError
from shelfcast.sources.schemas import require_columns
from shelfcast.sources.versions import VersionLog

MIN_SKU_BUCKETS = 16
ROWS_PER_SKU_BUCKET = 5_000_000

# Values may contain newlines, so files are not splittable across tasks. This limit gives files of
# about 35 MB for the feature table.
ROWS_PER_FILE = 250_000

# Spark's defaults trim values and escape with backslashes, which would alter SKUs.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the columns in `schema`, matched by name, from CSV files with the same header.

    A malformed value fails the job. Load files that may contain bad records through the upload
    ingest, which quarantines them.
    """
    dtypes = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    header = spark.read.options(**_CSV_OPTIONS).csv(location).columns
    file_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return require_columns(reader.schema(file_schema).csv(location), schema, location)


def export_csv(df: DataFrame, location: str) -> None:
    """Replace the export at `location` with `df`."""
    metadata = {"schema": df.schema.jsonValue()}
    with VersionLog(df.sparkSession, location).writing(metadata) as version_dir:
        _create_csv_writer(df).csv(version_dir)


def export_csv_by_sku(df: DataFrame, location: str) -> None:
    """Replace the export at `location`, keeping each SKU's rows in one `sku_bucket=` partition.

    SKUs are hashed because their cardinality, length and special characters make them unsuitable
    as directory names. The bucket count scales with the row count, and a skewed bucket is written
    by multiple tasks.
    """
    num_buckets = max(MIN_SKU_BUCKETS, math.ceil(df.count() / ROWS_PER_SKU_BUCKET))
    bucketed_df = (
        df.withColumn("sku_bucket", _bucket(F.col("sku"), num_buckets))
        .hint("rebalance", "sku_bucket")
        .sortWithinPartitions("sku_bucket", "sku", *df.drop("sku").columns)
    )
    metadata = {"schema": df.schema.jsonValue(), "sku_buckets": num_buckets}
    with VersionLog(df.sparkSession, location).writing(metadata) as version_dir:
        _create_csv_writer(bucketed_df).partitionBy("sku_bucket").csv(version_dir)


def read_export(
    spark: SparkSession, location: str, sku: str | None = None
) -> DataFrame:
    """Read the latest export, optionally for one SKU, pruning partitions if it is bucketed."""
    versions = VersionLog(spark, location)
    latest = versions.latest()
    if latest is None:
        raise InputError(f"Nothing has been exported to {location}")
    metadata = latest.notes
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
    df = reader.schema(StructType.fromJson(metadata["schema"])).csv(
        versions.folder(latest.name)
    )
    # Exported SKUs are never null, so a null here was written as an empty string.
    df = df.fillna("", [name for name in df.columns if name == "sku"])
    if sku is not None:
        df = df.filter(F.col("sku") == sku)
        if "sku_bucket" in df.columns:
            df = df.filter(
                F.col("sku_bucket") == _bucket(F.lit(sku), metadata["sku_buckets"])
            )
    return df.drop("sku_bucket")


def _create_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)


def _bucket(sku: Column, num_buckets: int) -> Column:
    return F.pmod(F.crc32(sku), num_buckets).cast("int")
