"""Deduplicate word sequences across documents, using a count-min sketch as a prefilter.

1. Merge the sketches of all blocks to get an upper bound on each window's count.
2. Group only the windows with an estimated count of at least two, by a 128-bit digest of their
   words, to find the earliest document for each. The prefilter has no false negatives.
3. In each block, remove the words of windows that occur in an earlier document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import count_min
from shelfcast.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    build_removal_report,
    rolling_hashes,
    mix_hash64,
    dilate_mask,
)
from shelfcast.llm.blocks import (
    Block,
    PartitionSizes,
    flatten_packet_field,
    map_blocks,
    build_shard_packets,
    store_blocks,
    with_shard_responses,
)
from shelfcast.llm.corpus import MAX_RANK, SPANS_TYPE, select_doc_text

_MIN_REPEAT_COUNT = 2
_DIGEST_DTYPE = np.dtype("V16")


def remove_repeated_substrings(
    docs_df: DataFrame, window: int = 13, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input. Returns `doc_id`, `n_words`, `n_removed`, `removed_spans` (0-based
    word positions, end exclusive) and `kept_text` (the remaining words, joined by single spaces).

    Null and blank texts have no words, and texts are never truncated. Repeats within a document are
    kept. Rows that share an id, including duplicate rows, are not deduplicated against each other.
    Null ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    normalised_text = F.ltrim(
        F.regexp_replace(F.concat("text", F.lit(" ")), r"[\x20\x09-\x0D]+", " ")
    )
    blocks_df, n_shards = store_blocks(
        select_doc_text(docs_df).withColumn("text", normalised_text), sizes
    )

    def build_candidate_packets(block: Block) -> dict:
        candidates = _CandidateWindows(block, _TokenizedBlock(block, window), n_shards)
        return build_shard_packets(
            block,
            candidates.shards,
            digests=candidates.digests,
            ranks=candidates.first_ranks,
        )

    def remove_repeats(block: Block) -> dict:
        words = _TokenizedBlock(block, window)
        repeat_starts = _CandidateWindows(block, words, n_shards).repeats(
            block.received("has_earlier", bool)
        )
        is_removed = dilate_mask(
            np.bincount(repeat_starts, minlength=words.count) > 0, window
        )
        return {
            "doc_id": block.doc_ids,
            "n_words": np.diff(words.doc_offsets),
            **build_removal_report(is_removed, words.doc_offsets),
            "kept_text": words.joined(~is_removed),
        }

    estimates_df = count_min.with_count_estimates(
        blocks_df,
        n_shards,
        lambda block: _TokenizedBlock(block, window).window_hashes(),
        _MIN_REPEAT_COUNT,
    )
    packets_df = map_blocks(
        estimates_df,
        build_candidate_packets,
        "shard long, block long, digests binary, ranks binary",
    )
    return map_blocks(
        with_shard_responses(
            estimates_df, packets_df, _has_earlier_occurrence, "has_earlier"
        ),
        remove_repeats,
        f"doc_id long, n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
    )


class _TokenizedBlock:
    """The words and sliding windows of a block. Each word must be followed by a single space."""

    def __init__(self, block: Block, window: int):
        self.data, self.window = block.data, window
        self.offsets = np.append(0, np.flatnonzero(block.data == ord(" ")) + 1)
        self.count = len(self.offsets) - 1
        self.doc_offsets = self.offsets.searchsorted(block.offsets)
        windows_per_doc = (np.diff(self.doc_offsets) - window + 1).clip(min=0)
        self.window_starts = concat_ranges(self.doc_offsets[:-1], windows_per_doc)

    def window_hashes(self) -> np.ndarray:
        words = to_binary_array(self.data, self.offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )
        ngram_hashes = rolling_hashes(
            word_hashes.take(words.indices.to_numpy()), self.window
        )
        return mix_hash64(ngram_hashes.take(self.window_starts))

    def digests(self, starts: np.ndarray) -> np.ndarray:
        text = self.data.tobytes()
        spans = zip(
            self.offsets[starts].tolist(), self.offsets[starts + self.window].tolist()
        )
        digests = [xxhash.xxh3_128_digest(text[start:end]) for start, end in spans]
        return np.frombuffer(b"".join(digests), _DIGEST_DTYPE)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by `keep_mask` into one string per document."""
        lengths = np.diff(self.offsets)
        text_offsets = lengths_to_offsets(lengths * keep_mask)[self.doc_offsets]
        texts = to_binary_array(self.data[keep_mask.repeat(lengths)], text_offsets)
        return pc.ascii_rtrim(texts.view(pa.string()), " ")


class _CandidateWindows:
    """The windows of a block that the sketch flags as possible duplicates.

    Identical windows are pre-aggregated into one entry with the rank of their earliest document, so
    even the most frequent window is sent to its shard only once per block.
    """

    def __init__(self, block: Block, words: _TokenizedBlock, n_shards: int):
        counts = count_min.estimates(
            block, words.window_hashes(), n_shards, _MIN_REPEAT_COUNT
        )
        self.starts = words.window_starts[counts >= _MIN_REPEAT_COUNT]
        self.ranks = block.ranks[
            words.doc_offsets.searchsorted(self.starts, "right") - 1
        ]
        digests, min_ranks, group_idx = _group_by_digest(
            words.digests(self.starts), self.ranks
        )
        shard_ids = digests.view(np.uint64)[::2] % n_shards
        order = np.lexsort((min_ranks, shard_ids))
        self.shards = shard_ids[order]
        self.digests = digests[order]
        self.first_ranks = min_ranks[order]
        self.entry = order.argsort()[group_idx]

    def repeats(self, has_earlier: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows to remove.

        `has_earlier` flags the entries that occur in an earlier document of another block.
        """
        return self.starts[
            has_earlier[self.entry] | (self.first_ranks[self.entry] < self.ranks)
        ]


def _group_by_digest(
    digests: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct digests, the minimum rank of each, and each input's group index."""
    encoded = to_binary_array(digests, np.arange(len(digests) + 1)).dictionary_encode()
    group_idx = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), MAX_RANK)
    np.minimum.at(min_ranks, group_idx, ranks)
    return flatten_packet_field(encoded.dictionary, _DIGEST_DTYPE), min_ranks, group_idx


def _has_earlier_occurrence(shard: pa.Table) -> pa.Array:
    """Flag the entries of each packet whose window also occurs in an earlier document."""
    data, packet_offsets = flatten_strings(shard["ranks"])
    ranks = data.view(np.int64)
    _, min_ranks, group_idx = _group_by_digest(
        flatten_packet_field(shard["digests"], _DIGEST_DTYPE), ranks
    )
    return to_binary_array(
        min_ranks[group_idx] < ranks, packet_offsets // ranks.itemsize
    )
