"""Suffix sorting that uses prefix hashes to find each pair's longest common prefix (LCP) in logarithmic time.

All comparisons at each mergesort level are vectorized with NumPy. The result is verified byte by byte,
and the sort is retried with a new hash base if a collision corrupted it, so the output is always exact.
"""

from __future__ import annotations

import random

import numpy as np

MODULUS = 2**31 - 1


class _Suffixes:
    """The substrings ``data[start:start + length]``, compared using polynomial prefix hashes."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ) -> None:
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self._modulus = modulus
        powers = np.ones(len(data) + 1, np.int64)
        num_computed = 1
        while num_computed < len(powers):
            step = min(num_computed, len(powers) - num_computed)
            powers[num_computed : num_computed + step] = (
                powers[:step] * pow(base, num_computed, modulus) % modulus
            )
            num_computed += step
        self._powers = powers[starts]
        # The prefix sums may overflow, but the difference between two nearby sums is still correct.
        self._sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(np.multiply(powers[:-1], data, out=powers[:-1]), out=self._sums[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the LCP length of each pair by binary search. A hash collision can only cause an overestimate."""
        a = self.starts[left]
        b = self.starts[right]
        limit = np.minimum(self.lengths[left], self.lengths[right])
        sum_a = self._sums[a]
        sum_b = self._sums[b]
        power_a = self._powers[left]
        power_b = self._powers[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            # Each hash is scaled by base ** start, so cross-multiply by the other side's power to compare them.
            hash_a = (self._sums[a + candidate_lcp] - sum_a) % self._modulus * power_b
            hash_b = (self._sums[b + candidate_lcp] - sum_b) % self._modulus * power_a
            lcp = np.where((hash_a - hash_b) % self._modulus == 0, candidate_lcp, lcp)
        return lcp

    def difference(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare each pair given its ``lcp``: negative if ``left`` sorts first, zero if both are equal."""

        def get_next_byte(suffix: np.ndarray) -> np.ndarray:
            position = np.minimum(self.starts[suffix] + lcp, len(self.data) - 1)
            return np.where(
                lcp < self.lengths[suffix], self.data[position].astype(np.int16), -1
            )

        return get_next_byte(left) - get_next_byte(right)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has the given LCP length."""
        offsets = np.arange(lcp.sum()) - np.repeat(np.cumsum(lcp) - lcp, lcp)
        left_bytes, right_bytes = (
            self.data[np.repeat(self.starts[suffix], lcp) + offsets]
            for suffix in (left, right)
        )
        return np.array_equal(left_bytes, right_bytes) and bool(
            (self.difference(left, right, lcp) <= 0).all()
        )


def _mergesort(
    suffixes: _Suffixes, group_start: np.ndarray, group_end: np.ndarray
) -> np.ndarray:
    """Sort each group with a bottom-up mergesort, ranking each suffix in its sibling run by binary search."""
    order, width = np.arange(len(group_start)), 1
    while len(positions := np.flatnonzero(group_end - group_start > width)):
        run = (positions - group_start[positions]) // width
        is_right = run & 1
        run_start = group_start[positions] + run * width
        sibling_start = np.minimum(
            run_start + np.where(is_right, -width, width), group_end[positions]
        )
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, group_end[positions])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            target = order[positions[active]]
            pivot = order[middle]
            # Break ties in favor of the left run to keep the sort stable.
            after_pivot = (
                suffixes.difference(
                    pivot, target, suffixes.common_extension(pivot, target)
                )
                < is_right[active]
            )
            low[active[after_pivot]], high[active[~after_pivot]] = (
                middle[after_pivot] + 1,
                middle[~after_pivot],
            )
        order[positions - is_right * width + (low - sibling_start)] = order[positions]
        width *= 2
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts``, truncated to ``lengths``, within each group.

    ``groups`` must be in ascending order. Returns the sort order and the LCP array: the number of leading
    bytes each sorted suffix shares with its predecessor, or -1 for the first suffix of a group.
    """
    group_start, group_end = (
        np.searchsorted(groups, groups, side) for side in ("left", "right")
    )
    non_first_indices = np.flatnonzero(group_start < np.arange(len(groups)))
    rng = random.Random(len(data))
    while True:
        suffixes = _Suffixes(data, starts, lengths, rng.randrange(2, modulus), modulus)
        order = _mergesort(suffixes, group_start, group_end)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = suffixes.common_extension(previous, current)
        if np.bincount(order, minlength=len(order)).all() and suffixes.confirms(
            previous, current, lcp[non_first_indices]
        ):
            return order, lcp
