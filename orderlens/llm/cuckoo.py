"""A cuckoo filter over hex digests (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014)."""

from __future__ import annotations

import random
from array import array
from collections.abc import Collection

BUCKET_SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two buckets; 0 marks an empty slot.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, slots: bytes = bytes(2 * BUCKET_SLOTS)) -> None:
        self._slots = array("H", slots)
        self._mask = len(self._slots) // BUCKET_SLOTS - 1
        self._random = random.Random(0)

    @classmethod
    def holding(cls, digests: Collection[str], at_least: int = 0) -> CuckooFilter:
        """Build a filter from distinct ``digests`` with minimum capacity ``at_least``, doubling until all fit."""
        num_buckets = (
            1
            << (
                max(len(digests), at_least, BUCKET_SLOTS) // BUCKET_SLOTS - 1
            ).bit_length()
        )
        while not all(
            map(
                (cuckoo_filter := cls(bytes(2 * BUCKET_SLOTS * num_buckets))).insert,
                digests,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    @property
    def capacity(self) -> int:
        return len(self._slots)

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: str) -> bool:
        fingerprint, *buckets = self._places(digest)
        return any(self._slot_of(fingerprint, bucket) is not None for bucket in buckets)

    def insert(self, digest: str) -> bool:
        """Insert a digest. Return False on overflow, which loses a fingerprint and requires rebuilding the filter."""
        fingerprint, bucket, alt_bucket = self._places(digest)
        if self._replace(0, fingerprint, bucket):
            return True
        for _ in range(MAX_KICKS):
            if self._replace(0, fingerprint, alt_bucket):
                return True
            slot = alt_bucket * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            alt_bucket = self._other_bucket(fingerprint, alt_bucket)
        return False

    def delete(self, digest: str) -> bool:
        """Delete a previously inserted digest. Deleting any other digest may remove a colliding fingerprint."""
        fingerprint, *buckets = self._places(digest)
        return any(self._replace(fingerprint, 0, bucket) for bucket in buckets)

    def _places(self, digest: str) -> tuple[int, int, int]:
        # The first eight hex digits are reserved for shard selection.
        fingerprint = int(digest[8:16], 16) % 0xFFFF + 1
        bucket = int(digest[16:32], 16) & self._mask
        return fingerprint, bucket, self._other_bucket(fingerprint, bucket)

    def _other_bucket(self, fingerprint: int, bucket: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 7)) & self._mask

    def _slot_of(self, fingerprint: int, bucket: int) -> int | None:
        entries = self._slots[bucket * BUCKET_SLOTS : (bucket + 1) * BUCKET_SLOTS]
        return (
            bucket * BUCKET_SLOTS + entries.index(fingerprint)
            if fingerprint in entries
            else None
        )

    def _replace(self, old: int, new: int, bucket: int) -> bool:
        if (slot := self._slot_of(old, bucket)) is not None:
            self._slots[slot] = new
        return slot is not None
