"""Near-duplicate detection using SimHash and an anchor-point similarity join (Afrati et al., 2014).

The anchors are the codewords of a covering code. If every point lies within the covering radius of
its home anchor, two points within a threshold of each other both lie within radius plus threshold
of either home anchor. Each fingerprint is therefore replicated to all anchors within that distance,
and each anchor compares its home fingerprints against all the fingerprints it receives.

A code over all 64 bits would need thousands of replicas. However, fingerprints within distance d
are within d // 2 in one of their halves, so each half uses the Hamming code of length 31, which has
covering radius 1 and 2 ** 26 codewords. At distance 3 this needs at most 32 replicas.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    TILE_KEY,
    to_star_edges,
    split_into_tiles,
    with_component_ids,
)
from shelfcast.llm.corpus import DOC_KEY, with_doc_key, select_doc_text
from shelfcast.session import materialize_as_parquet

SEED = 42

# Anchors with more fingerprints than this are split into tiles for comparison.
BLOCK_ROWS = 4096

_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_SHINGLES_AT_ONCE = 2**16 - 1
_PAIRS_AT_ONCE = 1_000_000


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming `max_distance`.

    Returns `doc_id`, `fingerprint` (a long, see `fingerprint`) and `component_id`, the smallest id
    in the group.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Each row is evaluated on its own text, even with null ids or duplicate rows, and a
    group with only null ids has a null `component_id`. Other columns are ignored. Empty input
    produces empty output.
    """
    return _with_duplicate_groups(docs_df, shingle_words, max_distance).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` group.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are kept once.
    """
    grouped_df = _with_duplicate_groups(docs_df, shingle_words, max_distance)
    leader_keys_df = grouped_df.filter(
        F.struct(*DOC_KEY, "doc_id") == F.col("leader")
    ).select(*DOC_KEY)
    retained_df = with_doc_key(docs_df).join(leader_keys_df, DOC_KEY, "left_semi")
    return retained_df.dropDuplicates(DOC_KEY).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Words are split on
    ASCII whitespace, A to Z are lowercased, and the words of a shingle are joined by a single
    space. Every occurrence of a shingle counts, and a text shorter than a shingle is treated as
    one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(bit_votes > 0), "little", signed=True)


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that connect distinct fingerprints (`node`) within Hamming `max_distance`."""
    replicas_df = _replicate_to_anchors(nodes.select("node"), max_distance // 2)
    tile_cols = ["anchor", *TILE_KEY]
    tiles_df = (
        split_into_tiles(replicas_df, ["anchor"], BLOCK_ROWS)
        .repartition(*tile_cols)
        .groupBy(*tile_cols)
        .agg(
            F.collect_list(F.when(F.col("is_home"), F.col("node"))).alias("at_home"),
            F.collect_list("node").alias("present"),
        )
        .filter((F.size("at_home") > 0) & (F.size("present") > 1))
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _find_close_pairs(
                batch["at_home"], batch["present"], max_distance
            ):
                yield pa.record_batch(list(to_star_edges(*pairs)), ["node", "parent"])

    return tiles_df.select("at_home", "present").mapInArrow(build_edges, EDGE_SCHEMA)


def _with_duplicate_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's fingerprint (`node`) and its group's representative (`leader`)."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = batch["text"].cast(pa.binary())
            fingerprints = [
                fingerprint(text.as_py() or b"", shingle_words) for text in text_bytes
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(fingerprints, pa.int64())
            )

    keyed_df = with_doc_key(select_doc_text(docs_df)).select(*DOC_KEY, "row.*")
    keyed_df = materialize_as_parquet(
        keyed_df.mapInArrow(
            add_fingerprints, "rank long, variant long, doc_id long, node long"
        )
    )
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id"))
    nodes = materialize_as_parquet(
        keyed_df.groupBy("node").agg(first_doc.alias("first"))
    )
    return with_component_ids(
        keyed_df, nodes, link_fingerprints(nodes, max_distance), "doc_id"
    )


def _replicate_to_anchors(nodes: DataFrame, threshold: int) -> DataFrame:
    """Replicate each `node` to every `anchor` within covering radius + `threshold` of a half."""
    flips_by_syndrome = [[] for _ in range(2**_CHECK_BITS)]
    for n_flips in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_BITS), n_flips):
            syndrome = reduce(xor, [bit + 1 for bit in bits], 0)
            flips_by_syndrome[syndrome].append(sum(1 << bit for bit in bits))
    syndrome_table = F.from_json(F.lit(str(flips_by_syndrome)), "array<array<long>>")
    # The bit above the code bits identifies which half of the fingerprint this is.
    halves = [
        F.shiftright("node", 32 * half).bitwiseAND(2**_CODE_BITS - 1)
        + (half << _CODE_BITS)
        for half in (0, 1)
    ]
    point, flips = F.col("point"), F.col("flips")
    return (
        nodes.withColumn("point", F.explode(F.array(*halves)))
        .withColumn("flips", F.explode(F.get(syndrome_table, _syndrome(point))))
        .select(
            "node",
            point.bitwiseXOR(flips).alias("anchor"),
            (F.bit_count(flips) <= _COVERING_RADIUS).alias("is_home"),
        )
    )


def _syndrome(point: Column) -> Column:
    """Return the Hamming syndrome: 0 for a codeword, else the 1-based index of the bit to flip."""
    parities = []
    for check_bit in range(_CHECK_BITS):
        mask = sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        parities.append(F.shiftleft(F.bit_count(point.bitwiseAND(mask)) % 2, check_bit))
    return reduce(add, parities)


def _find_close_pairs(
    home_lists: pa.ListArray, candidate_lists: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's fingerprint pairs within `max_distance`, comparing in bounded chunks."""
    home_nodes = home_lists.flatten().to_numpy()
    candidates = candidate_lists.flatten().to_numpy()
    tile_sizes = candidate_lists.value_lengths().to_numpy()
    tile_idx = np.arange(len(tile_sizes)).repeat(home_lists.value_lengths().to_numpy())
    candidate_starts = lengths_to_offsets(tile_sizes)[tile_idx]
    candidate_counts = tile_sizes[tile_idx]
    chunk_offsets = run_offsets(
        lengths_to_offsets(candidate_counts)[1:] // _PAIRS_AT_ONCE
    )
    for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
        left = home_nodes[chunk].repeat(candidate_counts[chunk])
        right = candidates[
            concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        ]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_close], right[is_close]
