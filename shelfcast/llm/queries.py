"""Run each operator with its production settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import SetupError
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embedding_dedup import find_similar_vectors
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.pii_labelers import BASE_KINDS
from shelfcast.llm.quality import (
    MIN_SCORE,
    QualityModel,
    score_quality,
    train_quality_model,
)
from shelfcast.llm.sentence_pieces import Vocabulary, encode
from shelfcast.llm.simhash_dedup import find_near_duplicates
from shelfcast.llm.substring_dedup import remove_repeated_substrings
from shelfcast.llm.suffix_dedup import remove_repeated_bytes

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_piece_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the SentencePiece model from a local directory, defaulting to $TOKENIZER_DIR."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return Vocabulary.load(spark, f"file://{Path(model_dir, PIECE_MODEL).absolute()}")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the 20% holdout set."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(table(spark, data_dir, "documents"), labels)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus from each document."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and verify it with a round-trip decode."""
    return encode(table(spark, data_dir, "documents"), load_piece_vocabulary(spark))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_spans = find_personal_data(table(spark, data_dir, "documents"))
    return pii_spans.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return counts and a digest of the kept text."""
    return remove_repeated_substrings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its near-duplicate group."""
    return find_similar_vectors(table(spark, data_dir, "embeddings"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings; return counts and a digest of the kept bytes."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
