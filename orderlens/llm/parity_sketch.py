"""Parity sketches of shingle sets, and the size bands in which they are compared.

Every shingle flips one bit of a sketch. A shingle that two sets share flips the same bit in both, so
the Hamming distance of two sketches is at most the size of the sets' symmetric difference. A sketch has
more 64-bit blocks than the maximum number of differences between similar sets, so some blocks must match.
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from orderlens.llm.batches import mix_hashes

BAND_GROWTH = Fraction(7, 5)
# Blocks per allowed difference. The extra blocks let a join skip the most frequent ones.
BLOCK_SURPLUS = Fraction(5, 4)
# The low bits of a block's key hold its band.
BAND_BITS = 7


class Similarity:
    """Check for a Jaccard similarity of at least ``threshold`` between sets of ``width``-word shingles."""

    def __init__(self, width: int, threshold: float) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold above 0, up to 1"
            )
        self.width = width
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._band_tops = [1]
        while self._band_tops[-1] < 2**31:
            self._band_tops.append(int(self._band_tops[-1] * BAND_GROWTH) + 1)
        self._blocks = [
            int(self._own_differences(max_size) * BLOCK_SURPLUS) + 2
            for max_size in self._band_tops
        ]

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        num_shingles = len(words) - min(self.width, len(words)) + 1
        shingles = word_hashes[:num_shingles]
        for shift in range(1, min(self.width, len(words))):
            shingles = (
                shingles * np.uint64(0xD6E8FEB86659FD93)
                + word_hashes[shift : shift + num_shingles]
            )
        shingles = np.sort(mix_hashes(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased shingles. If there are fewer than ``width`` words, they form a single shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap * self._of >= self._shared * (len(left) + len(right) - overlap)

    def max_differences(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
        return total_size * (self._of - self._shared) // (self._of + self._shared)

    def _own_differences(self, size: int) -> int:
        return self.max_differences(size + size * self._of // self._shared)

    def bands(self, size: int) -> range:
        """Return a set's candidate bands, ending with its own. Each pair is compared in the band of its smaller set."""
        min_match_size = -(-size * self._shared // self._of)
        return range(
            bisect_left(self._band_tops, min_match_size),
            bisect_left(self._band_tops, size) + 1,
        )

    def equal_blocks(self, size: int, band: int) -> int:
        """Return the minimum number of blocks that a set shares with any similar set in ``band``."""
        max_size = self._band_tops[band]
        return self._blocks[band] - (
            self._own_differences(size)
            if size <= max_size
            else self.max_differences(size + max_size)
        )

    def _flipped(
        self, hashes: np.ndarray, band: int, xor_masks: np.ndarray
    ) -> np.ndarray:
        blocks = np.zeros(self._blocks[band], np.uint64)
        block_indices = (hashes >> np.uint64(32)) * np.uint64(len(blocks)) >> np.uint64(
            32
        )
        np.bitwise_xor.at(blocks, block_indices.view(np.int64), xor_masks)
        return blocks

    def sketch(self, hashes: np.ndarray, band: int) -> np.ndarray:
        return self._flipped(hashes, band, np.uint64(1) << (hashes & np.uint64(63)))

    def block_keys(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each block of the sketch.

        A block has only a few bits set, so unrelated texts would often collide. The key therefore uses
        the XOR of the block's full shingle hashes, which matches whenever the blocks contain the same shingles.
        """
        parities = self._flipped(hashes, band, hashes)
        return mix_hashes(
            parities + np.arange(len(parities), dtype=np.uint64)
        ) << np.uint64(BAND_BITS) | np.uint64(band)
