"""Sort suffixes using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects some windows of `TRIGGER_BYTES` bytes as triggers. A phrase runs from one
trigger to the end of the next, so identical text yields identical phrases at any offset. Phrase
suffixes longer than a trigger are prefix-free: none is a prefix of another. Text suffixes can thus
be ordered by their phrase suffixes, with ties broken by the following phrases. Bytes are compared
only in the dictionary of distinct phrases, which is small when the text is repetitive.
"""

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_strings,
    rolling_hashes,
    mix_hash64,
    extract_substrings,
)

TRIGGER_BYTES = 16
TRIGGER_SPACING = 8

# Small enough for a batch's hashes to fit in the CPU cache.
_BYTES_PER_BATCH = 30_000


def find_triggers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of triggers, about one per `TRIGGER_SPACING` bytes."""
    starts, hashes = [], []
    for offset in range(0, len(data) + 1, _BYTES_PER_BATCH):
        batch = data[offset : offset + _BYTES_PER_BATCH + TRIGGER_BYTES - 1].astype(
            np.uint32
        )
        window_hashes = rolling_hashes(batch, TRIGGER_BYTES) * np.uint32(
            GOLDEN_RATIO_64 >> 32
        )
        trigger_idx = np.flatnonzero(window_hashes < 2**32 // TRIGGER_SPACING)
        starts.append(trigger_idx + offset)
        hashes.append(window_hashes.take(trigger_idx))
    return np.concatenate(starts), np.concatenate(hashes)


def phrase_hashes(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash each phrase between consecutive triggers from the two trigger hashes and its length."""
    hash_pairs = hashes[:-1].astype(np.uint64) << 32 | hashes[1:]
    return mix_hash64(
        hash_pairs + np.diff(starts).astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes at `starts` by their first `depth` bytes and flag ties with the previous entry.

    `offsets` delimits the texts in `data`. Each start needs at least `depth` bytes left in its text.
    """
    phrase_starts, phrase_ends, is_last = _parse_phrases(data, offsets)
    phrases = extract_substrings(
        data, phrase_starts, phrase_ends - phrase_starts
    ).dictionary_encode()
    dictionary, entry_offsets = flatten_strings(phrases.dictionary)
    dictionary_starts = entry_offsets[phrases.indices.to_numpy()]

    phrase_idx = phrase_starts.searchsorted(starts, "right") - 1
    phrase_suffixes = dictionary_starts[phrase_idx] + starts - phrase_starts[phrase_idx]
    dictionary_ranks = _dictionary_ranks(
        dictionary, entry_offsets, phrase_suffixes, depth
    )
    next_ranks = _next_suffix_ranks(dictionary_ranks[dictionary_starts], is_last, depth)

    phrase_suffix_ranks = dictionary_ranks[phrase_suffixes]
    order = np.argsort(phrase_suffix_ranks << 32 | next_ranks[phrase_idx])
    suffixes = starts[order]
    phrase_suffix_ranks = phrase_suffix_ranks[order]

    tied = np.flatnonzero(phrase_suffix_ranks[1:] == phrase_suffix_ranks[:-1])
    prefixes = sliding_window_view(data, depth).view(f"S{depth}")[:, 0]
    equals_previous = np.zeros(len(suffixes), bool)
    equals_previous[tied + 1] = prefixes[suffixes[tied]] == prefixes[suffixes[tied + 1]]
    return suffixes, equals_previous


def _parse_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's start and end offsets, and whether it is the last phrase in its text."""
    triggers, _ = find_triggers(data)
    text_ends = offsets[offsets.searchsorted(triggers, "right")]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[triggers[triggers + TRIGGER_BYTES <= text_ends]] = is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    is_last = np.zeros(len(boundaries) - 1, bool)
    is_last[boundaries.searchsorted(offsets) - 1] = True
    return boundaries[:-1], boundaries[1:] + TRIGGER_BYTES * ~is_last, is_last


def _dictionary_ranks(
    dictionary: np.ndarray, offsets: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the dictionary's one-based inverse suffix array at `positions` and phrase starts."""
    ranks = np.zeros(len(dictionary), np.int64)
    ranks[positions] = ranks[offsets[:-1]] = 1
    starts = np.flatnonzero(ranks)
    lengths = (offsets[offsets.searchsorted(starts, "right")] - starts).clip(max=depth)
    ranks[starts] = pc.rank(
        extract_substrings(dictionary, starts, lengths), tiebreaker="dense"
    )
    return ranks


def _next_suffix_ranks(
    phrase_ranks: np.ndarray, is_last: np.ndarray, depth: int
) -> np.ndarray:
    """Return the rank, in the parse's suffix array, of the suffix that follows each phrase.

    Ranks are computed by prefix doubling. A sentinel phrase of rank 0 marks the end of every text.
    """
    sentinel = len(phrase_ranks)
    next_idx = np.where(is_last, sentinel, np.arange(1, sentinel + 1))
    ranks = np.append(phrase_ranks, 0)
    jump_idx = np.append(next_idx, sentinel)
    n_classes = 0
    for _ in range(depth.bit_length()):
        distinct_pairs, ranks = np.unique(
            ranks << 32 | ranks[jump_idx], return_inverse=True
        )
        if len(distinct_pairs) == n_classes:
            break
        jump_idx = jump_idx[jump_idx]
        n_classes = len(distinct_pairs)
    return ranks[next_idx]
