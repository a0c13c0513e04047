"""Sharded count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

Distinguishing unique keys from duplicates takes a few counters per key, so the sketch is too large
to collect or broadcast and is sharded instead. Each block builds a sparse partial sketch of its
non-empty slots and their counts. The partial sketches are shuffled by shard and summed, and the
estimates are returned to the blocks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import to_binary_array, flatten_strings, mix_hash64
from shelfcast.llm.blocks import (
    Block,
    flatten_packet_field,
    map_blocks,
    build_shard_packets,
    with_shard_responses,
)

# At this depth and minimum width, about 1% of unique keys are overestimated.
DEPTH = 3
COUNTERS_PER_KEY = 3


def with_count_estimates(
    blocks: DataFrame,
    num_shards: int,
    key_fn: Callable[[Block], np.ndarray],
    max_count: int,
) -> DataFrame:
    """Sketch the 64-bit hashes returned by `key_fn` and attach count estimates to each block.

    Read the results with `estimates`. Counters saturate at `max_count`.
    """
    counter_dtype = np.min_scalar_type(max_count)

    def build_partial_sketch(block: Block) -> dict:
        indices, counts = np.unique(
            _counter_indices(key_fn(block), num_shards), return_counts=True
        )
        counts = counts.clip(max=max_count).astype(counter_dtype)
        return build_shard_packets(
            block, indices >> 32, slots=indices.astype(np.uint32), counts=counts
        )

    def merge_sketches(partials: pa.Table) -> pa.Array:
        slots = flatten_packet_field(partials["slots"], np.uint32)
        count_bytes, offsets = flatten_strings(partials["counts"])
        # Accumulate as floats: small sums are exact, and large sums cannot wrap around.
        counts = count_bytes.view(counter_dtype).astype(np.float32)
        width_bits = min((COUNTERS_PER_KEY * len(slots)).bit_length(), 32)
        min_counts = np.full_like(counts, max_count)
        counters = np.empty(2**width_bits, np.float32)
        for multiplier in (
            mix_hash64(np.arange(1, DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
        ):
            buckets = (slots * multiplier >> (32 - width_bits)).astype(np.intp)
            counters.fill(0)
            np.add.at(counters, buckets, counts)
            np.minimum(min_counts, counters.take(buckets), out=min_counts)
        return to_binary_array(
            min_counts.astype(counter_dtype), offsets // counter_dtype.itemsize
        )

    sketches = map_blocks(
        blocks,
        build_partial_sketch,
        "shard long, block long, slots binary, counts binary",
    )
    return with_shard_responses(blocks, sketches, merge_sketches, "estimates")


def estimates(
    block: Block, keys: np.ndarray, num_shards: int, max_count: int
) -> np.ndarray:
    """Return each key's estimated corpus count, an upper bound until it saturates at `max_count`.

    `keys` must be the block's full set of keys.
    """
    _, inverse = np.unique(_counter_indices(keys, num_shards), return_inverse=True)
    return block.received("estimates", np.min_scalar_type(max_count)).take(inverse)


def _counter_indices(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each key's shard into the upper 32 bits and its slot in that shard into the lower 32."""
    return ((keys >> 32) * num_shards >> 32 << 32) | (keys & 0xFFFFFFFF)
