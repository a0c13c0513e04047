"""Sample subword segmentations from a vocabulary's piece lattice (Kudo, 2018).

If two bytes are never adjacent in any piece, no piece can span them, so a text's lattice splits
into independent, roughly word-sized chunks. The forward pass runs once per distinct chunk in a
batch, and the backward pass samples each occurrence. Both passes are vectorised across chunks.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_strings,
    concat_ranges,
    run_offsets,
    mix_hash64,
)

_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Limits the size of the in-memory lattice, regardless of text length.
_CHUNKS_PER_BATCH = 400_000


class Lattice:
    """A trie of `pieces` (id to bytes), with per-piece log weights and byte fallback ids."""

    def __init__(
        self, pieces: dict[int, bytes], log_weights: np.ndarray, byte_ids: Sequence[int]
    ):
        self.log_weights = log_weights
        self.byte_ids = np.array(byte_ids, np.int32)
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, _CONTINUATION_BYTES] = True
        transitions, terminals = {}, {}
        for piece_id, piece_bytes in pieces.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminals[state] = piece_id
            self.joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(terminals)] = list(terminals.values())

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the texts delimited by `offsets`, returning piece ids and their per-text offsets.

        A segmentation is sampled in proportion to the product of its weights. Each random number is
        a hash of the text's seed and a position in it, so the result is independent of other texts.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        base_seeds = seeds - offsets[:-1].astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        base_seeds = base_seeds.repeat(np.diff(boundaries.searchsorted(offsets)))
        sampled_ids = np.full(len(data), -1, np.int32)
        for start in range(0, len(base_seeds), _CHUNKS_PER_BATCH):
            stop = start + _CHUNKS_PER_BATCH
            self._sample_backward(
                data, boundaries[start : stop + 1], base_seeds[start:stop], sampled_ids
            )
        piece_starts = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids.take(piece_starts), piece_starts.searchsorted(offsets)

    def _sample_backward(
        self,
        data: np.ndarray,
        boundaries: np.ndarray,
        seeds: np.ndarray,
        sampled_ids: np.ndarray,
    ) -> None:
        """Sample each chunk's pieces and write their ids to `sampled_ids` at their start offsets."""
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        distinct_bytes, chunk_offsets = flatten_strings(chunks.dictionary)
        first_edge, piece_ids, lengths, cdf = self._filter_forward(
            distinct_bytes, chunk_offsets
        )
        stop, pos = boundaries[:-1], boundaries[1:]
        node_offset = chunk_offsets[chunks.indices.to_numpy()] - stop
        while len(pos):
            uniform = (
                mix_hash64(seeds + pos.view(np.uint64) * np.uint64(GOLDEN_RATIO_64))
                >> 11
            ) / 2**53
            edge = first_edge.take(pos + node_offset)
            pending = np.flatnonzero(uniform >= cdf.take(edge))
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform.take(pending) >= cdf.take(edge.take(pending))]
            pos = pos - lengths.take(edge)
            sampled_ids[pos] = piece_ids.take(edge)
            active = np.flatnonzero(pos > stop)
            pos, stop, node_offset, seeds = (
                x.take(active) for x in (pos, stop, node_offset, seeds)
            )

    def _filter_forward(self, data: np.ndarray, offsets: np.ndarray) -> tuple:
        """Run the forward pass. Return the first incoming edge at each position, and each edge's
        piece id, length and cumulative probability among the edges with the same end position.
        """
        starts, lengths, piece_ids = self._edges(data, offsets)
        depths = concat_ranges(0, np.diff(offsets)).take(starts)
        order = np.argsort((depths + lengths) << 32 | starts + lengths, kind="stable")
        starts, lengths, piece_ids, depths = (
            x.take(order) for x in (starts, lengths, piece_ids, depths)
        )
        ends = starts + lengths

        # No edge ends at position 0, so its log alpha stays 0 and it acts as every chunk's start node.
        sources = starts * (depths > 0)
        log_alpha = np.zeros(len(data) + 1)
        log_scores = self.log_weights.take(piece_ids)
        layer_offsets = run_offsets(depths + lengths)
        for layer in map(slice, layer_offsets, layer_offsets[1:]):
            log_scores[layer] += log_alpha.take(sources[layer])
            group_starts = run_offsets(ends[layer])[:-1]
            log_alpha[ends[layer][group_starts]] = np.logaddexp.reduceat(
                log_scores[layer], group_starts
            )

        probs = np.exp(log_scores - log_alpha.take(ends))
        group_offsets = run_offsets(ends)
        edge = group_offsets[:-1]
        last_edge = group_offsets[1:] - 1
        first_edge = np.zeros(len(data) + 1, np.int64)
        first_edge[ends[edge]] = edge
        probs[last_edge] = 1
        while (has_more := edge + 1 < last_edge).any():
            edge = edge[has_more] + 1
            last_edge = last_edge[has_more]
            probs[edge] += probs[edge - 1]
        return first_edge, piece_ids, lengths, probs

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, length and id of every piece in the chunks delimited by `offsets`.

        Characters that are not in the vocabulary on their own also get byte fallback edges.
        """
        is_char_start = np.append(data >> 6 != 0b10, True)
        is_char_start[offsets] = True
        char_offsets = np.flatnonzero(is_char_start)
        char_lengths = np.diff(char_offsets)
        chunk_ends = offsets[1:].repeat(np.diff(offsets))
        in_vocab = np.zeros(len(char_lengths), bool)
        char_idx, start = np.arange(len(char_lengths)), char_offsets[:-1]
        state, edges = np.zeros(len(char_lengths), np.int64), []
        while len(start):
            length = len(edges) + 1
            state = (
                self.steps.get_indexer(state << 8 | data.take(start + length - 1)) + 1
            )
            piece_ids = self.piece_at.take(state)
            matched = np.flatnonzero(piece_ids >= 0)
            edges.append(
                (start[matched], np.full(len(matched), length), piece_ids[matched])
            )
            in_vocab[char_idx[matched]] |= char_lengths[char_idx[matched]] == length
            active = np.flatnonzero(
                (state > 0) & (start + length < chunk_ends.take(start))
            )
            char_idx, start, state = (x.take(active) for x in (char_idx, start, state))
        fallback = np.flatnonzero(~in_vocab.repeat(char_lengths))
        edges.append(
            (fallback, np.ones(len(fallback), np.int64), self.byte_ids[data[fallback]])
        )
        return [np.concatenate(field) for field in zip(*edges)]
