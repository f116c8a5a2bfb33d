"""Fuzzy hashing with the binary Golay code.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding a
word and its 23 neighbours gives the one or six codewords within distance 4. Two words that differ in at most two
bits share a neighbour, and therefore one of those codewords (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six indices per word for the codewords within Hamming distance 4, repeating the index if there is only one."""
    return (words[:, None] ^ _error_patterns()[_syndromes(words)]) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (_GENERATOR << shift)
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table of error patterns with Hamming weight at most 4, indexed by syndrome."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    syndromes = _syndromes(patterns)
    return np.array(
        [
            np.resize(patterns[syndromes == syndrome], _MAX_NEARBY_CODEWORDS)
            for syndrome in range(1 << _CHECK_BITS)
        ]
    )
