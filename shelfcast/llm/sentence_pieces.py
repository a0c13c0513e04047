"""Reproducible sampled SentencePiece encoding and lossless decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.llm.arrays import flatten_strings, split_batches_by_text_size
from shelfcast.llm.corpus import select_doc_text
from shelfcast.llm.piece_lattice import Lattice
from shelfcast.sources import files

# Limit the model file size because the vocabulary is broadcast to every executor.
MAX_MODEL_BYTES = 64 << 20

_BYTES_PER_BATCH = 1 << 20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Unigram model scores are log probabilities. BPE models only provide a merge order, so their
    piece probabilities are derived from the merge rank using Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        try:
            model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        except RuntimeError as exc:
            raise ModelError("This is no SentencePiece model") from exc
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ModelError("A model without byte fallback cannot encode every text")
        special_checks = [
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        ]
        ids = range(model.get_piece_size())
        self.pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        bytes_by_id = self.pieces | {
            piece_id: bytes([b]) for b, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self.prefix = (
            b" " if model.encode("a", out_type=str)[0][0] == _SPACE_MARK else b""
        )
        self.log_chances = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(self.log_chances, self.log_chances.round()):
            zipf_weights = 1 / np.arange(1, len(self.pieces) + 1)
            self.log_chances[list(self.pieces)] = np.log(
                zipf_weights / zipf_weights.sum()
            )
        self.log_chances[self.byte_ids] = self.log_chances.min()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a model file from any file system supported by Spark."""
        files.require_exists(spark, path)
        if files.size_in_bytes(spark, path) > MAX_MODEL_BYTES:
            raise ModelError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
        return cls(files.read_bytes(spark, path))

    def spell(self, piece_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it is null or contains an invalid id."""
        ids = piece_ids.values.fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        piece_bytes = pa.ListArray.from_arrays(
            piece_ids.offsets, self.spellings.take(valid_ids)
        )
        decoded = pc.if_else(
            piece_ids.is_valid(), pc.binary_join(piece_bytes, b""), None
        )
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample a segmentation of each text, weighted by its probability raised to `smoothing`.

    Sampling depends only on `seed`, `doc_id` and the text, so it is deterministic across runs and
    partitionings; use a new seed per epoch. Texts are not normalised. Returns `doc_id`,
    `piece_ids`, `n_pieces` and `lossless`, which is true if the ids decode to the original text.

    A null text yields null ids and an empty text an empty list; both have 0 pieces. Texts are never
    truncated. Duplicate rows get the same pieces, and a null id is seeded like any other. Other
    columns are ignored. Empty input produces empty output.
    """
    lattice = Lattice(
        vocabulary.pieces, smoothing * vocabulary.log_chances, vocabulary.byte_ids
    )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast((vocabulary, lattice))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BYTES_PER_BATCH):
            yield _encode_batch(batch, *broadcast_model.value)

    seeded_df = select_doc_text(docs_df).withColumn(
        "seed", F.xxhash64(F.lit(seed), "doc_id")
    )
    return seeded_df.mapInArrow(
        encode_partition,
        "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `piece_ids` to `doc_id` and `text`; the inverse of `encode`.

    Control pieces decode to an empty string. The text is null if the ids are null, contain an
    invalid id, or decode to invalid UTF-8. Rows are decoded independently, and other columns are
    ignored.
    """
    broadcast_vocabulary = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(piece_ids: pa.Array) -> pa.Array:
        return broadcast_vocabulary.value.spell(piece_ids)

    text = F.try_validate_utf8(
        decode_ids(F.col("piece_ids").cast("array<int>")).cast("string")
    )
    return encoded_df.select("doc_id", text.alias("text"))


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, lattice: Lattice
) -> pa.RecordBatch:
    text_bytes = batch["text"].cast(pa.binary())
    prefixed = pc.binary_replace_slice(text_bytes, 0, 0, vocabulary.prefix)
    data, offsets = flatten_strings(
        pc.if_else(pc.equal(text_bytes, b""), text_bytes, prefixed)
    )
    ids, id_offsets = lattice.sample(
        data, offsets, batch["seed"].to_numpy().view(np.uint64)
    )
    piece_ids = pa.ListArray.from_arrays(id_offsets, ids, mask=text_bytes.is_null())
    is_lossless = pc.equal(vocabulary.spell(piece_ids), text_bytes)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "piece_ids": piece_ids,
            "n_pieces": np.diff(id_offsets),
            "lossless": pc.coalesce(is_lossless, text_bytes.is_null()),
        }
    )
