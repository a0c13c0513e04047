"""Array helpers for tasks. Many strings are held as one byte array plus their offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIXING_STEPS = [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers in which every bit depends on all."""
    for shift, factor in _MIXING_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(factor)
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every `width` consecutive unsigned values, computed by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        factor = pow(GOLDEN_RATIO_64, covered, 2 ** (8 * values.itemsize))
        values = values[:-step] * values.dtype.type(factor) + values[step:]
        covered += step
    return values


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose `text` takes at most `size` bytes, plus that of one row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        borders = run_offsets(ends // size)
        for first, stop in zip(borders, borders[1:]):
            yield batch.slice(first, stop - first)


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings and the offsets between them. Nulls are empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of the values between each two offsets: the inverse of `flat_bytes`."""
    borders = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, borders.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Copies of stretches of `data`, which may overlap."""
    return to_binary_array(
        data.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last ends."""
    is_border = np.ones(len(values) + 1, bool)
    is_border[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_border)


def find_true_runs(
    marked: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked places that cross none of `offsets`."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in a range. Those that aren't empty are in order and apart."""
    borders = np.column_stack([starts[starts < ends], ends[starts < ends]]).ravel()
    lengths = np.diff(borders, prepend=0, append=size)
    return (np.arange(len(lengths)) % 2 == 1).repeat(lengths)


def dilate_mask(marked: np.ndarray, width: int) -> np.ndarray:
    """The places covered by windows of `width` that start at the marked places."""
    covered, reach = marked.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        covered[step:] = covered[step:] | covered[:-step]
        reach += step
    return covered


def build_removal_report(removed: np.ndarray, offsets: np.ndarray) -> dict:
    """`n_removed` and `removed_spans` of the documents that lie between `offsets`."""
    starts, ends = find_true_runs(removed, offsets)
    borders = starts.searchsorted(offsets)
    origins = np.repeat(offsets[:-1], np.diff(borders))
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return {
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[borders]),
        "removed_spans": pa.ListArray.from_arrays(borders, spans),
    }
