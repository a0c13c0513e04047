"""Block-based corpus storage for operators that shuffle per-word data.

With one Spark row per word, row headers and routing keys would take several times the corpus size.
Instead, whole documents are packed into size-bounded blocks, comparison keys are hash-partitioned
into size-bounded shards, and all entries for a (block, shard) pair are shuffled as a single row of
arrays, called a packet. Larger packets make the shuffle cheaper; at worst each holds one entry.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_binary_array,
    flatten_strings,
    run_offsets,
    split_batches_by_text_size,
)
from shelfcast.llm.corpus import DOC_KEY, with_doc_key, select_doc_text
from shelfcast.session import materialize_as_parquet

_BLOCK_SCHEMA = (
    "doc_id array<long>, rank array<long>, variant array<long>, offsets array<long>, "
    "n_bytes long, text binary"
)


@dataclass(frozen=True)
class PartitionSizes:
    """Bytes of text per block and per shard. These settings do not affect results.

    A task needs about 40 times the larger size in memory. Set both as high as memory allows.
    """

    block: int = 4 << 20
    shard: int = 8 << 20


class Block:
    """A block of documents whose texts are concatenated in `data` and delimited by `offsets`."""

    def __init__(self, row: pa.RecordBatch):
        self._row = row
        self.number = row["block"][0].as_py()
        self.data = np.frombuffer(
            zstandard.decompress(row["text"][0].as_buffer()), np.uint8
        )
        self.doc_ids = row["doc_id"].flatten()
        self.offsets, self.ranks, self.variants = (
            self.numbers(name) for name in ("offsets", *DOC_KEY)
        )

    def numbers(self, column: str) -> np.ndarray:
        """Return a numeric list column as a NumPy array. Null is treated as an empty list."""
        return self._row[column].flatten().to_numpy()

    def received(self, column: str, dtype: type) -> np.ndarray:
        """Concatenate the packets in a list column into a single array of `dtype`."""
        return flatten_packet_field(self._row[column].flatten(), dtype)


def store_blocks(docs: DataFrame, sizes: PartitionSizes) -> tuple[DataFrame, int]:
    """Pack documents into blocks without a shuffle and return them with the required shard count.

    The blocks are materialized so their IDs and contents stay stable across task retries.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, sizes.block):
            data, offsets = flatten_strings(batch["text"])
            list_columns = {name: batch[name] for name in ("doc_id", *DOC_KEY)} | {
                "offsets": offsets
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(v)], v)
                    for name, v in list_columns.items()
                }
                | {"n_bytes": [len(data)], "text": [zstandard.compress(data)]}
            )

    keyed_df = with_doc_key(select_doc_text(docs)).select("row.*", *DOC_KEY)
    packed_df = keyed_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = materialize_as_parquet(packed_df)
    (n_bytes,) = blocks.agg(F.sum("n_bytes")).first()
    return blocks, max(1, math.ceil((n_bytes or 0) / sizes.shard))


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], dict], schema: str
) -> DataFrame:
    """Apply `func` to each block. It must return the columns of `schema`, keyed by name."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(func(Block(batch.slice(row_index, 1))))

    return blocks.mapInArrow(map_batches, schema)


def build_shard_packets(
    block: Block, shard_ids: np.ndarray, **fields: np.ndarray
) -> dict:
    """Group the block's entries into one row per shard. `shard_ids` must be sorted ascending."""
    boundaries = run_offsets(shard_ids)
    routing_keys = {
        "shard": shard_ids[boundaries[:-1]].astype(np.int64),
        "block": np.full(len(boundaries) - 1, block.number),
    }
    return routing_keys | {
        name: to_binary_array(values, boundaries) for name, values in fields.items()
    }


def flatten_packet_field(field: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate one field across packets into a single array of `dtype`."""
    return flatten_strings(field)[0].view(dtype)


def with_shard_responses(
    blocks: DataFrame,
    packets: DataFrame,
    shard_func: Callable[[pa.Table], pa.Array],
    output_col: str,
) -> DataFrame:
    """Apply `shard_func` to each shard's `packets` and join the responses back to their blocks.

    Responses are collected in `output_col`, in the order in which the block emitted its entries.
    """

    def process_shard(shard: pa.Table) -> pa.Table:
        return shard.select(["shard", "block"]).append_column(
            "answer", shard_func(shard)
        )

    responses = packets.groupBy("shard").applyInArrow(
        process_shard, "shard long, block long, answer binary"
    )
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "answer")))[
        "answer"
    ]
    return blocks.join(
        responses.groupBy("block").agg(sorted_responses.alias(output_col)),
        "block",
        "left",
    )
