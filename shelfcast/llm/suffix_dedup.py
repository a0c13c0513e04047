"""Remove byte strings that occur earlier in the corpus, using a sharded suffix array.

1. Parse all texts into phrases (see `prefix_free`) and count the phrases across the corpus.
2. Skip strings that contain a unique phrase, since they cannot be duplicates. Shard every other
   suffix by its anchor, the rarest phrase in its leading bytes. This co-locates suffixes with the
   same prefix, and consecutive suffixes with the same anchor are shuffled as one text segment.
3. In each shard, combine the suffix arrays of the dictionary and the parse. Among adjacent suffixes
   with the same prefix, all but the earliest are duplicates.

A string that contains only very common phrases, or no complete phrase, has no anchor that would
avoid shard skew. These suffixes are spread across all shards and sorted in the same way, and the
earliest occurrences from each shard are then merged by grouping on their bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import count_min
from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_strings,
    find_true_runs,
    lengths_to_offsets,
    concat_ranges,
    build_removal_report,
    run_offsets,
    extract_substrings,
    dilate_mask,
    ranges_to_mask,
)
from shelfcast.llm.blocks import (
    Block,
    PartitionSizes,
    flatten_packet_field,
    map_blocks,
    build_shard_packets,
    store_blocks,
)
from shelfcast.llm.corpus import SPANS_TYPE
from shelfcast.llm.prefix_free import (
    TRIGGER_BYTES,
    find_triggers,
    phrase_hashes,
    sort_suffixes,
)

# Phrases at least this frequent are not used as anchors, which bounds the data sent to one task.
COMMON_PHRASE = 4096

_SUFFIXES_PER_SEGMENT = 255
_SUFFIXES_PER_SORT = 100_000

# An anchor packs a phrase's count above 48 bits of its hash, so the rarest phrase sorts first.
_HASH_BITS = 48

_SEGMENT_FIELDS = {
    "rank": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "suffixes": np.uint8,
    "anchor": np.uint16,
    "is_anchored": bool,
}
_CORPUS_ORDER = ["rank", "variant", "block", "start"]
_RUN = np.dtype([("start", np.int32), ("length", np.uint8)])


def remove_repeated_bytes(
    docs_df: DataFrame, length: int = 100, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the
    same document. Substrings may overlap, never span documents and are matched against the original
    input. Returns `doc_id`, `n_bytes`, `n_removed`, `removed_spans` (maximal byte ranges, 0-based,
    end exclusive) and `kept_bytes`, which is binary because a removal may split a character.

    Null texts are treated as empty, and texts are never truncated. Rows that share an id are
    ordered by a hash of their text, and one copy of a duplicate row counts as the earliest. Null
    ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    blocks_df, n_shards = store_blocks(docs_df, sizes)
    finder = _RepeatFinder(length, n_shards, COMMON_PHRASE)
    estimates_df = count_min.with_count_estimates(
        blocks_df,
        n_shards,
        lambda block: phrase_hashes(*find_triggers(block.data)),
        finder.common,
    )
    fields_ddl = ", ".join(f"{name} binary" for name in [*_SEGMENT_FIELDS, "text"])
    packets_df = map_blocks(
        estimates_df, finder.send, f"shard long, block long, {fields_ddl}"
    )
    candidate_runs_df = packets_df.groupBy("shard").applyInArrow(
        lambda shard: finder.doubted_runs(shard), "block long, runs binary"
    )
    unanchored_df = packets_df.groupBy("shard").applyInArrow(
        lambda shard: finder.unanchored(shard),
        "text binary, rank long, variant long, block long, start int",
    )
    annotated_df = blocks_df.join(
        candidate_runs_df.groupBy("block").agg(F.collect_list("runs").alias("doubted")),
        "block",
        "left",
    ).join(_first_occurrences_by_block(unanchored_df, length), "block", "left")
    return map_blocks(
        annotated_df,
        finder.remove,
        f"doc_id long, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    )


def _first_occurrences_by_block(segments_df: DataFrame, length: int) -> DataFrame:
    """Return, per block, the offsets at which each substring of the segments first occurs."""
    distinct_df = segments_df.groupBy("text").agg(
        F.min(F.struct(*_CORPUS_ORDER)).alias("place")
    )
    shift = F.explode(F.sequence(F.lit(0), F.length("text") - length))
    return (
        distinct_df.withColumn("shift", shift)
        .groupBy(F.substring("text", F.col("shift") + 1, length))
        .agg(
            F.min(
                F.col("place").withField("start", F.expr("place.start + shift"))
            ).alias("place")
        )
        .groupBy("place.block")
        .agg(F.collect_list("place.start").alias("earliest"))
    )


def _find_suffix_runs(
    segments: pa.Table, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset in that segment and length of each suffix run in `mask`."""
    offsets = lengths_to_offsets(segments["suffixes"].to_numpy())
    starts, ends = find_true_runs(mask, offsets)
    segment_idx = offsets.searchsorted(starts, "right") - 1
    return segment_idx, starts - offsets[segment_idx], ends - starts


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps for finding repeated substrings of `length` bytes."""

    length: int
    shards: int
    common: int

    def send(self, block: Block) -> dict:
        """Pack a block's segments into shard packets. Unanchored segments may go to any shard."""
        starts, suffix_counts, anchors = self._segments(block)
        is_anchored = anchors >> _HASH_BITS < self.common
        salt = block.number * GOLDEN_RATIO_64 % 2**64 >> 32
        shard_ids = (
            (anchors >> 16).astype(np.int64) + salt * ~is_anchored
        ) % self.shards
        doc_idx = block.offsets.searchsorted(starts, "right") - 1
        values = (
            block.ranks[doc_idx],
            block.variants[doc_idx],
            starts,
            suffix_counts,
            anchors,
            is_anchored,
        )
        order = shard_ids.argsort(kind="stable")
        fields = {
            name: field[order].astype(dtype)
            for (name, dtype), field in zip(_SEGMENT_FIELDS.items(), values)
        }
        shard_offsets = run_offsets(shard_ids[order])
        compressor = zstandard.ZstdCompressor()
        starts, lengths = starts[order], suffix_counts[order] + self.length - 1
        compressed_texts = [
            compressor.compress(
                block.data.take(concat_ranges(starts[first:stop], lengths[first:stop]))
            )
            for first, stop in zip(shard_offsets, shard_offsets[1:])
        ]
        return build_shard_packets(block, shard_ids[order], **fields) | {
            "text": pa.array(compressed_texts, pa.binary())
        }

    def _segments(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, suffix count and anchor of each run of possible duplicates."""
        starts, ends, anchors = self._anchored_stretches(block)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (anchors[1:] != anchors[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        anchors = anchors[is_boundary[:-1]]
        segment_counts = -((starts - ends) // _SUFFIXES_PER_SEGMENT)
        starts = (
            starts.repeat(segment_counts)
            + concat_ranges(0, segment_counts) * _SUFFIXES_PER_SEGMENT
        )
        suffix_counts = (ends.repeat(segment_counts) - starts).clip(
            max=_SUFFIXES_PER_SEGMENT
        )
        return starts, suffix_counts, anchors.repeat(segment_counts)

    def _anchored_stretches(
        self, block: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start, end and anchor of ranges whose substrings share their repeated phrases."""
        triggers, trigger_hashes = find_triggers(block.data)
        hashes = phrase_hashes(triggers, trigger_hashes)
        counts = count_min.estimates(block, hashes, self.shards, self.common)
        n_bytes = len(block.data)
        max_span = self.length - TRIGGER_BYTES

        # A substring is a candidate if it fits in its document and starts in a gap between the
        # start positions of substrings that contain a unique phrase.
        unique_idx = np.flatnonzero((counts == 1) & (np.diff(triggers) <= max_span))
        gaps = np.append(0, triggers[unique_idx] + 1), np.append(
            triggers[unique_idx + 1] - max_span, n_bytes
        )
        valid_ranges = block.offsets[:-1], block.offsets[1:] - self.length + 1
        is_candidate = ranges_to_mask(*gaps, n_bytes) & ranges_to_mask(
            *valid_ranges, n_bytes
        )
        boundaries = np.concatenate(
            [triggers + 1, (triggers - max_span).clip(0, n_bytes), block.offsets]
        )
        starts, ends = find_true_runs(is_candidate, boundaries)
        first = triggers.searchsorted(starts).clip(max=len(hashes))
        stop = np.maximum(triggers.searchsorted(starts + max_span, "right") - 1, first)
        anchor_candidates = np.append(
            counts.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS),
            np.uint64(0),
        )
        anchors = np.minimum.reduceat(
            anchor_candidates, np.column_stack([first, stop]).ravel()
        )[::2]
        # Ranges without a complete phrase are treated as common, with hashes that distinguish them.
        return starts, ends, np.where(first < stop, anchors, ~first.astype(np.uint64))

    def _received(self, shard: pa.Table) -> pa.Table:
        """Unpack a shard's packets into one row per segment."""
        fields = {
            name: flatten_packet_field(shard[name], dtype)
            for name, dtype in _SEGMENT_FIELDS.items()
        }
        segments_per_packet = np.diff(flatten_strings(shard["suffixes"])[1])
        decompressor = zstandard.ZstdDecompressor()
        data = b"".join(
            decompressor.decompress(text.as_buffer()) for text in shard["text"]
        )
        offsets = lengths_to_offsets(
            fields["suffixes"].astype(np.int64) + self.length - 1
        )
        return pa.table(
            {
                "text": to_binary_array(np.frombuffer(data, np.uint8), offsets),
                "block": shard["block"].to_numpy().repeat(segments_per_packet),
                **fields,
            }
        )

    def unanchored(self, shard: pa.Table) -> pa.Table:
        """Return the parts of the unanchored segments that are first occurrences in this shard."""
        segments = self._received(shard)
        segments = segments.filter(~segments["is_anchored"].to_numpy())
        segment_idx, shifts, suffix_counts = _find_suffix_runs(
            segments, self._earliest(segments)
        )
        data, offsets = flatten_strings(segments["text"])
        positions = {
            name: segments[name].to_numpy()[segment_idx] for name in _CORPUS_ORDER
        }
        positions["start"] += shifts
        text = extract_substrings(
            data, offsets[segment_idx] + shifts, suffix_counts + self.length - 1
        )
        return pa.table({"text": text, **positions})

    def doubted_runs(self, shard: pa.Table) -> pa.Table:
        """Return, per block, the runs of suffixes that start with a duplicate or are unanchored."""
        segments = self._received(shard.sort_by("block"))
        is_anchored = segments["is_anchored"].to_numpy()
        is_confirmed_first = is_anchored.repeat(segments["suffixes"].to_numpy())
        is_confirmed_first[is_confirmed_first.copy()] = self._earliest(
            segments.filter(is_anchored)
        )
        segment_idx, shifts, suffix_counts = _find_suffix_runs(
            segments, ~is_confirmed_first
        )
        runs = np.empty(len(segment_idx), _RUN)
        runs["start"], runs["length"] = (
            segments["start"].to_numpy()[segment_idx] + shifts,
            suffix_counts,
        )
        block_ids = segments["block"].to_numpy()[segment_idx]
        block_offsets = run_offsets(block_ids)
        return pa.table(
            {
                "block": block_ids[block_offsets[:-1]],
                "runs": to_binary_array(runs, block_offsets),
            }
        )

    def _earliest(self, segments: pa.Table) -> np.ndarray:
        """Flag each suffix that is the first in the segments with its `length`-byte prefix.

        Duplicate segments are dropped before sorting. The rest are sorted in buckets by anchor.
        """
        texts = segments["text"].combine_chunks()
        suffix_counts = segments["suffixes"].to_numpy().astype(np.int64)
        order = np.lexsort(
            [segments[name].to_numpy() for name in reversed(_CORPUS_ORDER)]
        )
        codes = texts.dictionary_encode().indices.to_numpy()
        order = order[np.sort(np.unique(codes[order], return_index=True)[1])]
        n_buckets = suffix_counts[order].sum() // _SUFFIXES_PER_SORT + 1
        bucket_ids = segments["anchor"].to_numpy()[order] % n_buckets

        suffix_offsets = lengths_to_offsets(suffix_counts)
        is_earliest = np.zeros(suffix_offsets[-1], bool)
        for bucket_id in np.unique(bucket_ids):
            segment_idx = order[bucket_ids == bucket_id]
            data, offsets = flatten_strings(texts.take(segment_idx))
            starts = concat_ranges(offsets[:-1], suffix_counts[segment_idx])
            suffix_array, equals_previous = sort_suffixes(
                data, offsets, starts, self.length
            )
            is_first = np.zeros(len(data), bool)
            is_first[
                np.minimum.reduceat(suffix_array, np.flatnonzero(~equals_previous))
            ] = True
            is_earliest[
                concat_ranges(suffix_offsets[segment_idx], suffix_counts[segment_idx])
            ] = is_first[starts]
        return is_earliest

    def remove(self, block: Block) -> dict:
        """Remove repeated bytes from a block's documents and return the output columns."""
        runs = block.received("doubted", _RUN)
        is_repeat = np.zeros(len(block.data), bool)
        is_repeat[concat_ranges(runs["start"], runs["length"])] = True
        is_repeat[block.numbers("earliest")] = False
        is_removed = dilate_mask(is_repeat, self.length)
        report = build_removal_report(is_removed, block.offsets)
        kept_offsets = block.offsets - lengths_to_offsets(report["n_removed"])
        return {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            **report,
            "kept_bytes": to_binary_array(block.data[~is_removed], kept_offsets),
        }
