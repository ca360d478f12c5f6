"""Word shingle hashing. Hashes are deterministic across machines and runs."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd hash multiplier: the fractional part of the golden ratio, scaled to 64 bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(31))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned arrays of the same shape into element-wise 64-bit hashes. The result is order-sensitive."""
    hashes = arrays[0].astype(np.uint64)
    for array in arrays[1:]:
        hashes = hashes * _GOLDEN_RATIO_64 + array
    return mix64(hashes)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash each ``width``-word shingle in order. A shorter text yields one shingle, and a blank text yields none."""
    words = split_words(text)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    num_shingles = len(words) - width + 1
    return combine_hashes(
        [word_hashes[shift : shift + num_shingles] for shift in range(width)]
    )
