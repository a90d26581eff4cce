"""Subword segmentation lattice, built over a trie of pre-tokens."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from holdshelf.llm.arrays import (
    binary_array,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
)
from holdshelf.llm.words import SPACE

# Runs with no natural boundary are split at roughly this byte interval. No piece spans a split.
MAX_PRETOKEN_LENGTH = 1024
ROOT = 0


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores as is, or Zipf log-probabilities for BPE, whose scores are ranks."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


class PieceModel:
    """Byte-level unigram model loaded from a SentencePiece file with byte fallback.

    ``spellings`` holds the bytes of each piece ID, with literal spaces, and ``log_probability``
    holds its score. An Aho-Corasick automaton finds the pieces ending at each position in a text.
    """

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(processor)))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in checks], axis=0)
        ).tolist()
        pieces = {
            processor.id_to_piece(n).replace("▁", " ").encode(): n for n in normal_ids
        }

        id_to_bytes = {n: piece for piece, n in pieces.items()}
        id_to_bytes |= {
            n: bytes([byte]) for byte, n in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in ids], pa.large_binary()
        )
        self.lengths = np.diff(flatten_bytes(self.spellings)[1])
        log_probs = _log_probabilities(np.array(processor.get_score(normal_ids)))
        self.log_probability = np.full(len(ids), log_probs.min())
        self.log_probability[normal_ids] = log_probs

        self._separates = np.ones(1 << 16, bool)
        self._separates[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece)]
        ] = False
        self._build_automaton(pieces)

    def _build_automaton(self, pieces: dict[bytes, int]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        fail_links, outputs = [ROOT], [[]]
        for prefix in prefixes[1:]:
            suffixes = [prefix[start:] for start in range(len(prefix) + 1)]
            fail_links.append(
                next(states[suffix] for suffix in suffixes[1:] if suffix in states)
            )
            outputs.append([pieces[suffix] for suffix in suffixes if suffix in pieces])
        self._moves = pd.Index(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._fallbacks = np.array(fail_links, np.int32)
        self._endings = pa.array(
            [matches or [-1] for matches in outputs], pa.list_(pa.int32())
        )

    def advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next automaton state for each pair of state and input byte."""
        next_states = self._moves.get_indexer(states << 8 | data) + 1
        if len(unmatched := np.flatnonzero((next_states == ROOT) & (states != ROOT))):
            fail_states = self._fallbacks[states[unmatched]].astype(np.int64)
            next_states[unmatched] = self.advance(fail_states, data[unmatched])
        return next_states

    def endings(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the pieces ending in each state, longest first, and per-state offsets.

        A state with no matching piece uses the byte fallback ID of its last byte.
        """
        lists = self._endings.take(states)
        pieces = lists.values.to_numpy().copy()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        unmatched = np.flatnonzero(pieces[offsets[:-1]] < 0)
        pieces[offsets[unmatched]] = self.byte_ids[data[unmatched]]
        return pieces, offsets

    def pretokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens, returned as a flat array with per-text offsets.

        Non-empty texts are prefixed with a space, as in SentencePiece. Texts are split between any
        two bytes that are never adjacent in a piece, which preserves all possible segmentations.
        """
        data, offsets = flatten_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        for run in np.flatnonzero(np.diff(splits) > MAX_PRETOKEN_LENGTH):
            start = splits[run]
            char_pos = np.flatnonzero(data[start : splits[run + 1]] & 0xC0 != 0x80)
            is_split[
                start + char_pos[1:][np.diff(char_pos // MAX_PRETOKEN_LENGTH) > 0]
            ] = True
        splits = np.flatnonzero(is_split)
        return binary_array(data, splits), np.searchsorted(splits, offsets)


class Lattice:
    """A trie of distinct pre-tokens, with an edge for every piece that ends at one of its nodes.

    Each node is a prefix, which several pre-tokens may share, and nodes are numbered breadth-first.
    The incoming edges of node ``n`` start at ``edges[n]``; each has a ``piece`` and a ``source``
    node. ``terminals`` holds the end node of each input pre-token.
    """

    def __init__(self, model: PieceModel, pretokens: pa.Array):
        codes, distinct_pretokens = distinct(pretokens)
        data, offsets = flatten_bytes(distinct_pretokens)
        node_before = np.zeros(len(data), np.int64)
        node_after = np.zeros(len(data), np.int64)
        self._levels = [ROOT, ROOT + 1]
        states = [np.array([ROOT])]
        positions = [offsets[:0]]

        # Build the trie level by level, advancing all distinct pre-tokens one byte per step. Each
        # new node records its automaton state and the position of its last byte in an arbitrary
        # pre-token with that prefix.
        pos, end = offsets[:-1], offsets[1:]
        while len(pos):
            children, branches = distinct(node_before[pos] << 8 | data[pos])
            branches = branches.to_numpy()
            parent_states = states[-1][(branches >> 8) - self._levels[-2]]
            states.append(model.advance(parent_states, branches & 0xFF))
            positions.append(np.empty(len(branches), np.int64))
            positions[-1][children] = pos
            node_after[pos] = self._levels[-1] + children
            self._levels.append(self._levels[-1] + len(branches))
            has_next = pos + 1 < end
            pos, end = pos[has_next] + 1, end[has_next]
            node_before[pos] = node_after[pos - 1]

        self.nodes = self._levels[-1]
        self.terminals = node_after[offsets[1:] - 1][codes]
        last_byte_pos = np.concatenate(positions)
        self.piece, edges = model.endings(
            np.concatenate(states)[1:], data[last_byte_pos]
        )
        first_byte_pos = (
            np.repeat(last_byte_pos + 1, np.diff(edges)) - model.lengths[self.piece]
        )
        self.source = node_before[first_byte_pos]
        self.edges = np.append(0, edges)

    def levels(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the node slice, edge slice and relative per-node edge offsets for each depth."""
        for start, end in pairwise(self._levels[1:]):
            offsets = self.edges[start : end + 1]
            yield slice(start, end), slice(offsets[0], offsets[-1]), offsets - offsets[
                0
            ]
