"""A lattice of all segmentations of words into pieces from a SentencePiece vocabulary."""

from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from offerlab.llm.words import (
    span_coverage_mask,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    is_utf8_start_byte,
    text_bytes,
)

_SPACE_MARKER = "▁"


class PieceVocabulary:
    """The bytes and log probability of each piece, with a trie for matching pieces in text.

    A unigram model stores log probabilities. A BPE model stores integer ranks instead, so its piece
    probabilities are derived from vocabulary order using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "Without byte fallback, a model cannot encode every text losslessly"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
        piece_texts = [
            (
                processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
                if is_normal[piece_id]
                else ""
            )
            for piece_id in ids
        ]
        piece_bytes = [text.encode() for text in piece_texts]
        self._branches, self._piece_at = _build_trie(piece_bytes)
        self._joined_pairs = np.zeros(1 << 16, bool)
        self._joined_pairs[
            [
                left << 8 | right
                for piece in piece_bytes
                for left, right in pairwise(piece)
            ]
        ] = True
        self._is_character = np.array([len(text) == 1 for text in piece_texts])
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.sizes = np.array([len(piece) for piece in piece_bytes])
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARKER)

        scores = np.array(processor.get_score(ids))[is_normal]
        if np.all(scores == scores.round()):
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[is_normal] = scores

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that split the lattice into independent *words*: character boundaries no piece spans."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_utf8_start_byte(data[1:]) & ~self._joined_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def occurrences(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte offset and id of each piece in ``data`` that fits the ``remaining_bytes`` at its start.

        A character without a piece of its own is also matched by its byte fallback pieces.
        """
        starts = np.flatnonzero(is_utf8_start_byte(data))
        states = np.zeros_like(starts)
        last_offsets = []
        piece_ids = []
        for size in count(1):
            states = (
                self._branches.get_indexer(states * 256 + data[starts + size - 1]) + 1
            )
            state_piece_ids = self._piece_at[states]
            matches = np.flatnonzero(state_piece_ids >= 0)
            last_offsets.append(starts[matches] + size - 1)
            piece_ids.append(state_piece_ids[matches])
            active = np.flatnonzero((states > 0) & (remaining_bytes[starts] > size))
            starts, states = starts[active], states[active]
            if not len(starts):
                break
        last_offsets = np.concatenate(last_offsets)
        piece_ids = np.concatenate(piece_ids)
        char_matches = np.flatnonzero(self._is_character[piece_ids])
        ends = last_offsets[char_matches] + 1
        fallback_offsets = np.flatnonzero(
            ~span_coverage_mask(
                ends - self.sizes[piece_ids[char_matches]], ends, len(data)
            )
        )
        return np.concatenate([last_offsets, fallback_offsets]), np.concatenate(
            [piece_ids, self.byte_ids[data[fallback_offsets]]]
        )


class Lattice:
    """A segmentation lattice over distinct words. Each edge is a piece, with its probability given its end node.

    There is a node after each byte, plus a start node shared by all words. Nodes are numbered by their depth
    in the word, so the forward pass is vectorized across words with one step per depth.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary, alpha: float):
        data, offsets = text_bytes(words)
        lengths = np.diff(offsets)
        self._start = len(data)
        self._sizes = vocabulary.sizes
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        bytes_by_depth = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        byte_to_node = np.empty_like(bytes_by_depth)
        byte_to_node[bytes_by_depth] = np.arange(len(data))
        self._word_ends = byte_to_node[offsets[1:] - 1]

        last_offsets, piece_ids = vocabulary.occurrences(
            data, np.repeat(lengths, lengths) - depths
        )
        edges = np.sort(byte_to_node[last_offsets] << 32 | piece_ids)
        targets = edges >> 32
        self._pieces = edges & 0xFFFFFFFF
        first_offsets = bytes_by_depth[targets] - self._sizes[self._pieces] + 1
        self._sources = np.where(depths == 0, self._start, np.roll(byte_to_node, 1))[
            first_offsets
        ]
        self._first_edges = lengths_to_offsets(
            np.bincount(targets, minlength=len(data))
        )

        forward = np.zeros(len(data) + 1)
        scores = (alpha * vocabulary.log_probabilities)[self._pieces]
        reachable_nodes = np.flatnonzero(np.diff(self._first_edges))
        edge_offsets = np.append(self._first_edges[reachable_nodes], len(edges))
        for start, stop in pairwise(
            np.searchsorted(
                reachable_nodes, lengths_to_offsets(np.bincount(depths))
            ).tolist()
        ):
            edge_slice = slice(edge_offsets[start], edge_offsets[stop])
            scores[edge_slice] += forward[self._sources[edge_slice]]
            forward[reachable_nodes[start:stop]] = np.logaddexp.reduceat(
                scores[edge_slice], edge_offsets[start:stop] - edge_slice.start
            )
        self._chances = np.exp(scores - forward[targets])

    def sample(
        self, word_ids: np.ndarray, seeds: np.ndarray, ends: np.ndarray, out: np.ndarray
    ) -> None:
        """Backward-sample a segmentation per word occurrence, writing each piece id to ``out`` at its last byte offset.

        Each occurrence is given by its word id, its own seed and its end offset in ``out``.
        """
        nodes = self._word_ends[word_ids]
        ends = ends.copy()
        for step in count():
            edges = self._draw(
                nodes, (combine_hashes(seeds, np.uint64(step)) >> 11) * 2.0**-53
            )
            out[ends - 1] = piece_ids = self._pieces[edges]
            ends -= self._sizes[piece_ids]
            nodes = self._sources[edges]
            active = np.flatnonzero(nodes != self._start)
            if not len(active):
                return
            nodes = nodes[active]
            seeds = seeds[active]
            ends = ends[active]

    def _draw(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node. Probabilities accumulate per node, so other words in the slice have no effect."""
        edges = self._first_edges[nodes]
        last_edges = self._first_edges[nodes + 1] - 1
        residual = uniform - self._chances[edges]
        pending = np.flatnonzero((residual >= 0) & (edges < last_edges))
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            residual[pending] = next_residual = (
                residual[pending] - self._chances[next_edges]
            )
            pending = pending[(next_residual >= 0) & (next_edges < last_edges[pending])]
        return edges


def _build_trie(piece_bytes: list[bytes]) -> tuple[pd.Index, np.ndarray]:
    """Return the transitions ``state * 256 + byte``, where the n-th leads to state n + 1, and each state's piece id."""
    transitions, state_piece_ids = {}, [-1]
    for piece_id, piece in enumerate(piece_bytes):
        state = 0
        for byte in piece:
            state = transitions.setdefault(state * 256 + byte, len(state_piece_ids))
            if state == len(state_piece_ids):
                state_piece_ids.append(-1)
        if piece:
            state_piece_ids[state] = piece_id
    return pd.Index(list(transitions)), np.array(state_piece_ids)
