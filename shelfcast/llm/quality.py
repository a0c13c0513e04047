"""Classify text quality by comparing compressed sizes under two dictionaries.

One zstandard dictionary is trained on good texts and one on bad. The difference between a text's
two compressed sizes, normalised by its size without a dictionary, is converted to a probability by
a logistic calibration fitted on labelled texts held out from both dictionaries.

A difference near zero is ambiguous: the text may be short, or so repetitive that no dictionary
helps. The calibration therefore also includes text length and compression ratio as
features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import index_array, select_doc_text
from shelfcast.llm.logistic import fit_logistic, sigmoid
from shelfcast.session import materialize_as_parquet

MIN_SCORE = 0.3

DICTIONARY_BYTES = 112_640
LEVEL = 3

# Maximum number of training chunks per dictionary, sampled from anywhere in its texts.
PIECES_PER_DICTIONARY = 4000
PIECE_BYTES = 1024

# Added to every denominator to shrink the features of very short texts towards zero.
_SMOOTHING_BYTES = 64
_RIDGE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, the calibration coefficients and the prior probability of good text."""

    good: bytes
    bad: bytes
    coefficients: Sequence[float] = ()
    good_share: float = 0.5

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of calibration features from each full text, treating null as empty."""
        compressors = [
            _build_compressor(dictionary) for dictionary in (b"", self.good, self.bad)
        ]
        sizes = np.zeros((len(texts), 4))
        for row, text in enumerate(texts.cast(pa.binary())):
            if data := text.as_py():
                sizes[row] = len(data), *(
                    len(compressor.compress(data)) for compressor in compressors
                )
        raw_size, baseline_size, good_size, bad_size = sizes.T + _SMOOTHING_BYTES
        features = [
            (bad_size - good_size) / baseline_size,
            (baseline_size - good_size) / baseline_size,
            np.log((bad_size + good_size) / (2 * raw_size)),
            np.log(raw_size / _SMOOTHING_BYTES),
        ]
        return np.column_stack([np.ones(len(raw_size)), *features])

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, or `good_share` if it is null or empty."""

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            probs = sigmoid(self.measures(texts) @ self.coefficients)
            return pc.if_else(pc.equal(texts.fill_null(""), ""), self.good_share, probs)

        return predict_proba(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train a model on at most `sample_rows` rows of `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    Rows are sampled by a hash of the id. Half of the distinct texts train the dictionaries and the
    rest fit the calibration, so duplicate texts cannot leak between the two splits.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting labels
    resolve to bad, and null text is treated as empty. With no labels, every text scores 0.5; with
    only one class, all scores are biased towards that class.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    sampled_labels = (
        labels_by_doc.agg(F.min("quality").cast("int"))
        .toDF("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    sample = materialize_as_parquet(
        select_doc_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(text, "label")
        .distinct()
    )
    in_dict_split = F.hash("text") % 2 == 0
    good_dict, bad_dict = (
        _train_dictionary(sample.filter(in_dict_split & (sample.label == k)))
        for k in (1, 0)
    )
    uncalibrated = QualityModel(good_dict, bad_dict)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(
                list(uncalibrated.measures(batch["text"])), pa.list_(pa.float64())
            )
            yield pa.record_batch({"label": batch["label"], "measures": features})

    holdout = sample.filter(~in_dict_split)
    holdout_features = holdout.mapInArrow(
        extract_features, "label int, measures array<double>"
    )
    examples = (
        holdout_features.orderBy(F.xxhash64("measures"), "label")
        .limit(sample_rows)
        .toArrow()
    )
    n_features = uncalibrated.measures(pa.array([""])).shape[1]
    inputs = np.reshape(examples["measures"].to_pylist(), (-1, n_features))
    is_good = examples["label"].to_numpy()
    coefficients = fit_logistic(
        inputs, is_good, np.ones(len(examples)), np.zeros(n_features), _RIDGE
    )
    good_share = (int(is_good.sum()) + 1) / (len(examples) + 2)
    return QualityModel(good_dict, bad_dict, tuple(coefficients.tolist()), good_share)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text is good.

    Null and empty texts carry no evidence, so they get the class prior from the calibration set.
    Long texts are not truncated. Each row is scored on its own text, even with missing ids or
    duplicate rows. Other columns are ignored, and empty input produces empty output.
    """
    return select_doc_text(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents whose `score_quality` score is at least `min_score`."""
    return docs.filter(model.score(F.col("text").cast("string")) >= min_score)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _train_dictionary(sample: DataFrame) -> bytes:
    """Train a dictionary on sampled text chunks, or concatenate them if there are too few."""
    chunk_indices = index_array(F.ceil(F.length("text") / PIECE_BYTES).cast("int"))
    chunks = F.transform(
        chunk_indices,
        lambda idx: F.substring("text", idx * PIECE_BYTES + 1, PIECE_BYTES),
    )
    shuffled_chunks = sample.select(F.explode(chunks).alias("piece")).orderBy(
        F.xxhash64("piece")
    )
    train_chunks = (
        shuffled_chunks.limit(PIECES_PER_DICTIONARY).toArrow()["piece"].to_pylist()
    )
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, train_chunks, k=256, d=8, level=LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(train_chunks)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()
