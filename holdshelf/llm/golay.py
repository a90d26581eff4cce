"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its 23 one-bit neighbours yields either one codeword or six. Two words within Hamming
distance 2 share a neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from holdshelf.llm.arrays import list_array

_WORD_BITS, _CHECK_BITS = 23, 11
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set, fewest set bits first."""
    flips = (
        bits
        for weight in range(max_flips + 1)
        for bits in combinations(range(width), weight)
    )
    return [sum(1 << bit for bit in bits) for bits in flips]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (0 for a codeword)."""
    for shift in reversed(range(_WORD_BITS - _CHECK_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


class GolayHash:
    """Generates keys so that fingerprints within Hamming distance ``max_distance`` share a key."""

    def __init__(self, max_distance: int):
        self._has_equal_segment = max_distance < len(_SEGMENTS)
        errors = np.array(bit_flip_masks(_WORD_BITS, 4))
        syndromes = _syndromes(errors)
        self._errors = np.array(
            [
                np.resize(errors[syndromes == syndrome], 6)
                for syndrome in range(1 << _CHECK_BITS)
            ]
        )

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return six 12-bit codeword indices per word, all equal if it has only one codeword."""
        return (words[:, None] ^ self._errors[_syndromes(words)]) >> _CHECK_BITS

    def keys(self, fingerprints: pa.Array) -> pa.Array:
        """Return each fingerprint's hash keys, built from pairs of cyclically adjacent segments.

        With up to two differing bits, one of the three segments is identical and the next shares a
        codeword. With up to five, at most one segment differs by more than two bits, so the other
        two each share a codeword.
        """
        segments = [
            fingerprints.to_numpy() >> lsb & (1 << width) - 1
            for lsb, width in _SEGMENTS
        ]
        codewords = [self.nearby_codewords(segment) for segment in segments]
        keys = []
        for index, segment in enumerate(segments):
            prefixes = [segment] if self._has_equal_segment else codewords[index].T
            next_codewords = codewords[(index + 1) % len(segments)]
            keys += [
                index << 40 | prefix[:, None] << 12 | next_codewords
                for prefix in prefixes
            ]
        key_matrix = np.hstack(keys)
        return list_array(
            key_matrix.ravel(), np.arange(len(key_matrix) + 1) * key_matrix.shape[1]
        )
