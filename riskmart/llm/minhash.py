"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010).

Two sets have the same minimum under a random permutation with a probability equal to their Jaccard
similarity. LSH banding over the full MinHash values generates candidate pairs. Signatures keep only
the lowest bits of each value, packed into longs, so a comparison takes a few XORs and bit counts.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.llm import batches
from riskmart.llm.batches import Words


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration and sketching for near-duplicate detection.

    A text is ASCII-lowercased and represented as a set of shingles: n-grams of ``shingle_words``
    words, each stored as a 64-bit hash. A shorter text has one shingle, and a text with no words
    has none. Two texts match if their Jaccard similarity is at least ``threshold``. For a pair
    exactly at the threshold, LSH banding and the signature filter each have a false negative
    probability of at most ``miss``; for more similar pairs it is far lower.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 288
    bits: int = 2
    miss: float = 1e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "keep 1, 2, 4 or 8 bits of as many minima as fill whole longs"
            )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and a threshold lies in (0, 1]"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)``, using the longest LSH bands that satisfy ``miss``."""
        for rows in range(self.permutations, 0, -1):
            for bands in range(1, self.permutations // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss:
                    return bands, rows
        raise ValueError("this threshold needs more permutations")

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity that passes the signature filter.

        A pair at the threshold falls below this cutoff with probability at most ``miss``.
        """
        n, p_collision = self.permutations, 0.5**self.bits
        p_mismatch = (1 - self.threshold) * (1 - p_collision)
        cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        max_mismatches = next(
            (k for k, prob in enumerate(cdf) if prob >= 1 - self.miss), n
        )
        return self._corrected(max_mismatches + 0.5)

    def is_linked(self, n_common, total_size):
        """Return whether the Jaccard similarity of two shingle sets meets the threshold.

        ``n_common`` is the intersection size and ``total_size`` is the sum of both set sizes.
        """
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            n_common * threshold.denominator
            >= (total_size - n_common) * threshold.numerator
        )

    def shingles(self, text: Column | str) -> Column:
        """Return the text's sorted, distinct shingle hashes."""

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            return [batches.to_list_array(*self._sets(texts))]

        return batches.map_text_chunks(text, compute_shingles, "shingles array<long>")[
            "shingles"
        ]

    def sketch(self, text: Column | str) -> Column:
        """Return a struct: ``n_shingles``, 128-bit set ``digest``, ``signature``, LSH ``buckets``."""
        ddl = (
            "n_shingles long, digest binary, signature array<long>, buckets array<long>"
        )
        return batches.map_text_chunks(text, self._sketches, ddl)

    def estimate(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity from two signatures."""

        def count_mismatches(left_bits: Column, right_bits: Column) -> Column:
            diff_bits = left_bits.bitwiseXOR(right_bits)
            for shift in self._folds():
                diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(diff_bits.bitwiseAND(self._lowest_bits()))

        counts = F.zip_with(left, right, count_mismatches)
        return self._corrected(
            F.aggregate(counts, F.lit(0), lambda total, count: total + count)
        )

    def estimates(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`estimate` in NumPy for one signature against each row of a matrix."""
        diff_bits = (signature ^ other_signatures).view(np.uint64)
        for shift in self._folds():
            diff_bits |= diff_bits >> np.uint64(shift)
        diff_bits &= np.int64(self._lowest_bits()).view(np.uint64)
        return self._corrected(np.bitwise_count(diff_bits).sum(axis=1))

    def _corrected(self, mismatches):
        """Convert a mismatch count to a similarity, correcting for random low-bit collisions."""
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def _folds(self) -> list[int]:
        """Return the shifts that OR all bits of a packed value into its lowest bit."""
        return [shift for shift in (1, 2, 4) if shift < self.bits]

    def _lowest_bits(self) -> int:
        """Return a signed 64-bit mask that selects the lowest bit of each packed value."""
        return -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        n = self.shingle_words
        sizes = np.diff(words.bounds)
        # Zero-pad each text so that one with fewer than n words still yields a shingle.
        padded_bounds = batches.sizes_to_bounds(sizes + n - 1)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[batches.concat_ranges(padded_bounds[:-1], sizes)] = words.hashes()
        counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
        hashes = batches.hash_ngrams(padded, n)[
            batches.concat_ranges(padded_bounds[:-1], counts)
        ]
        bounds = batches.sizes_to_bounds(counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[bounds] = True
        return hashes[is_new[:-1]], batches.sizes_to_bounds(is_new[:-1])[bounds]

    def _sketches(self, texts: pa.Array) -> tuple:
        hashes, bounds = self._sets(texts)
        sizes = np.diff(bounds)
        minima = self._minima(hashes, bounds)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(bounds)
        ]
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(texts), -1, len(shifts)
        )
        signatures = np.bitwise_or.reduce(low_bits << shifts, axis=2)
        bands, rows = self.banding()
        buckets = batches.combine_hashes(
            [minima[:, row : bands * rows : rows] for row in range(rows)]
        )
        arrays = (
            batches.to_list_array(
                matrix[sizes > 0].ravel(),
                batches.sizes_to_bounds((sizes > 0) * matrix.shape[1]),
            )
            for matrix in (signatures, buckets)
        )
        return sizes, digests, *arrays

    def _minima(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per set, permuting 32-bit hashes by odd multipliers."""
        salts = batches.mix_bits(np.arange(1, self.permutations + 1, dtype=np.uint64))
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        hashes32 = hashes.astype(np.uint32)
        minima = np.zeros((self.permutations, len(bounds) - 1), np.uint64)
        permuted = np.empty_like(hashes32)
        for row, factor in zip(minima, salts.astype(np.uint32) | 1, strict=True):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes32, factor, out=permuted), starts
            )
        # A product's low bits are correlated across factors, so mix them before truncating.
        return batches.mix_bits(minima.T ^ salts)
