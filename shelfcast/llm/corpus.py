"""Shared helpers for selecting document columns and building document keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["rank", "variant"]

# Rank assigned to documents with a null id, so that they sort last.
MAX_RANK = 2**63 - 1

SPANS_TYPE = "array<struct<start: long, end: long>>"


def select_doc_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the `DOC_KEY` columns and nest the input columns in `row` to avoid name collisions."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK)).alias("rank"),
        F.xxhash64(F.col("text").cast("string")).alias("variant"),
        F.struct("*").alias("row"),
    )


def index_array(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is null or below one."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
