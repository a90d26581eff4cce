"""Vectorized word tokenization for a batch of texts."""

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdshelf.llm.arrays import (
    binary_array,
    distinct,
    flatten_bytes,
    list_array,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    struct_array,
)

SPACE = ord(" ")
WORD_SPANS_TYPE = "array<struct<start: long, end: long>>"


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Split on whitespace, either preserving case or lowercasing A-Z.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
# Split on any non-alphanumeric ASCII character and lowercase A-Z.
UNPUNCTUATED = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower=True
)


class Words:
    """The words of ``texts`` as one flat sequence. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE):
        self._texts = texts
        self._data, self._text_offsets = flatten_bytes(texts)
        # Append a space to each text so that words do not merge across text boundaries.
        padded = np.insert(self._data, self._text_offsets[1:], SPACE)
        padded = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
        word_mask = padded != SPACE
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )

        self.offsets = np.searchsorted(
            starts, self._text_offsets + np.arange(len(texts) + 1)
        )
        self.counts = np.diff(self.offsets)
        self.text_of = row_indices(self.offsets)
        self._starts = starts - self.text_of
        # Keep one space after each word so that any phrase is a contiguous slice of the buffer.
        word_mask[ends] = True
        self._spaced = padded[word_mask]
        self._bounds = lengths_to_offsets(ends - starts + 1)

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def spelled(self) -> pa.Array:
        """The bytes of each word, followed by one space."""
        return binary_array(self._spaced, self._bounds)

    @cached_property
    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary encoding of ``spelled``: each word's code and the distinct words."""
        return distinct(self.spelled)

    def line_numbers(self) -> np.ndarray:
        """Return each word's zero-based line number within its text."""
        newlines = np.flatnonzero(self._data == ord("\n"))
        newline_counts = np.bincount(
            np.searchsorted(self._starts, newlines), minlength=len(self) + 1
        )
        return (
            np.cumsum(newline_counts)[:-1]
            - np.searchsorted(newlines, self._text_offsets)[self.text_of]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(self, length: int) -> np.ndarray:
        """Return a fast hash of each of the ``windows``. Collisions are rare but possible.

        Each word is hashed from its length and its first and last eight bytes. Each step then
        combines the hashes of two possibly overlapping spans into the hash of a longer span.
        """
        padded = np.append(self._spaced, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._spaced), "<u8", padded, strides=1)
        starts = self._bounds[:-1]
        sizes = np.diff(self._bounds) - 1
        excess_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
        head = uint64_view[starts] << excess_bits
        tail = uint64_view[starts + np.maximum(sizes - 8, 0)] << excess_bits
        hashes = splitmix64(splitmix64(head + sizes.view(np.uint64)) + tail)
        span_length = 1
        while step := min(span_length, length - span_length):
            hashes = (
                hashes[:-step] * (0x9E3779B97F4A7C15 + 8 * span_length) ^ hashes[step:]
            )
            span_length += step
        return splitmix64(hashes[self.windows(length)])

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, end)`` span, joined by single spaces."""
        buffer = self._spaced.tobytes()
        byte_ranges = zip(
            self._bounds[starts].data, (self._bounds[ends] - 1).data, strict=True
        )
        return (buffer[start:end] for start, end in byte_ranges)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any ``[start, end)`` span."""
        max_ends = np.zeros(len(self), np.int64)
        np.maximum.at(max_ends, starts, ends)
        return np.maximum.accumulate(max_ends) > np.arange(len(self))

    def repeated(self, length: int) -> np.ndarray:
        """Return a mask of the words in any ``length``-word n-gram repeated within its text."""
        codes, vocabulary = self.coded
        starts = self.windows(length)
        group_ids = self.text_of[starts]
        for step in range(length):
            if (int(group_ids.max(initial=0)) + 1) * len(vocabulary) >= 1 << 63:
                group_ids, _ = distinct(group_ids)
            group_ids = group_ids * len(vocabulary) + codes[starts + step]
        group_ids, _ = distinct(group_ids)
        duplicate_starts = starts[np.bincount(group_ids)[group_ids] > 1]
        return self.covered(duplicate_starts, duplicate_starts + length)

    def without(self, is_removed: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the masked words. Return the texts and the removed spans as ``WORD_SPANS_TYPE``.

        Text before and after each span is preserved verbatim. Null texts remain null.
        """
        continues_span = (
            is_removed[1:] & is_removed[:-1] & (self.text_of[1:] == self.text_of[:-1])
        )
        first = np.flatnonzero(is_removed & ~np.append(False, continues_span))
        last = np.flatnonzero(is_removed & ~np.append(continues_span, False))
        span_offsets = np.searchsorted(first, self.offsets)
        text_starts = self.offsets[self.text_of[first]]
        spans = list_array(
            struct_array(start=first - text_starts, end=last + 1 - text_starts),
            span_offsets,
        )

        byte_starts = self._starts[first]
        byte_ends = self._starts[last] + self._bounds[last + 1] - self._bounds[last] - 1
        boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(self._data))
        retained_bytes = self._data[
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        ]
        offsets = self._text_offsets - lengths_to_offsets(
            row_sums(byte_ends - byte_starts, span_offsets)
        )
        texts = (
            binary_array(retained_bytes, offsets)
            .view(pa.large_string())
            .cast(pa.string())
        )
        return pc.if_else(self._texts.is_valid(), texts, None), spans
