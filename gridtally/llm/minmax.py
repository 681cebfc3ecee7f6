"""Shingle sets and min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations needed.
It also lowers the estimator's variance, because the two values are sampled without replacement.
"""

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


class MinMaxHasher:
    """Computes shingles, min-max signatures and locality-sensitive hashing (LSH) bucket keys.

    Texts are similar if their sets of ``shingle_words`` consecutive words have a Jaccard similarity
    of at least ``percent``. The band width is the largest for which a pair exactly at that
    threshold has a false negative probability (no matching band) of at most ``miss_rate``.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        permutations: int = 128,
        miss_rate: float = 1e-4,
        seed: int = 0,
    ):
        self.shingle_words = shingle_words
        self.percent = percent
        signature_length = 2 * permutations
        valid_widths = [
            width
            for width in range(1, permutations + 1)
            if (1 - (percent / 100) ** width) ** (signature_length // width)
            <= miss_rate
        ]
        if not valid_widths:
            raise ValueError(
                f"{permutations} permutations miss too many pairs at {percent} %."
            )
        self.band_width = max(valid_widths)
        self.bands = signature_length // max(valid_widths)
        rng = np.random.default_rng(seed)
        # An odd multiplier makes each affine map a permutation of the 32-bit integers.
        self._factors = rng.integers(2**32, size=(permutations, 1), dtype=np.uint32) | 1
        self._shifts = rng.integers(2**32, size=(permutations, 1), dtype=np.uint32)
        self._band_factors = rng.integers(2**63, size=(self.bands, self.band_width)) | 1

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of UTF-8 text, lowercasing ASCII only.

        A text shorter than ``shingle_words`` yields one shingle. A text with no words yields none.
        """
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes.view(np.int64)
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        sorted_hashes = np.sort(hashes.view(np.int64))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima, then all maxima, so no band has both extremes of one permutation."""
        minima, maxima = [], []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            permuted = self._factors * batch
            permuted += self._shifts
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return shingles
        bands = self.signature(shingles)[: self._band_factors.size].reshape(
            self.bands, -1
        )
        return (bands * self._band_factors).sum(axis=1)
