"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for SHA-256 digests."""

from array import array
from collections.abc import Collection
from random import Random

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 250

_MIN_EMPTY_TABLE = bytes(2 * 16 * SLOTS_PER_BUCKET)


def fingerprint(digest: bytes) -> int:
    """Return a digest's 16-bit fingerprint. It is never 0, which marks an empty slot."""
    return int.from_bytes(digest[8:10]) or 1


class CuckooFilter:
    """An approximate set with two-byte slots and a false positive rate of about 1 in 8,000.

    There are no false negatives. Each fingerprint is stored in one of two candidate buckets, and
    either bucket index can be computed from the other.
    """

    def __init__(self, serialised: bytes = _MIN_EMPTY_TABLE):
        self._slots = array("H", serialised)
        self.buckets = len(self._slots) // SLOTS_PER_BUCKET

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fp = fingerprint(digest)
        return any(fp in self._bucket(index) for index in self._homes(digest))

    def insert(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow loses a fingerprint, so the filter must then be rebuilt with :meth:`resized`.
        """
        fp, indices = fingerprint(digest), self._homes(digest)
        if any(self._replace(index, 0, fp) for index in indices):
            return True
        index, rng = indices[0], Random(fp)
        for _ in range(MAX_EVICTIONS):
            slot = index * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fp, self._slots[slot] = self._slots[slot], fp
            index = self._other_home(index, fp)
            if self._replace(index, 0, fp):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a digest. It must have been inserted, or a colliding entry may be removed."""
        if not any(
            self._replace(index, fingerprint(digest), 0)
            for index in self._homes(digest)
        ):
            raise KeyError(digest.hex())

    def resized(self, digests: Collection[bytes]) -> "CuckooFilter":
        """Build a larger filter from all live digests, as fingerprints alone cannot be rehashed."""
        larger = CuckooFilter(bytes(2 * len(bytes(self))))
        return larger if all(map(larger.insert, digests)) else larger.resized(digests)

    def _homes(self, digest: bytes) -> tuple[int, int]:
        index = int.from_bytes(digest[10:18]) % self.buckets
        return index, self._other_home(index, fingerprint(digest))

    def _other_home(self, index: int, fp: int) -> int:
        # The bucket count is a power of two, so applying this twice returns the original index.
        return (index ^ (fp * 0x9E3779B97F4A7C15 >> 32)) % self.buckets

    def _bucket(self, index: int) -> array:
        return self._slots[index * SLOTS_PER_BUCKET : (index + 1) * SLOTS_PER_BUCKET]

    def _replace(self, index: int, old: int, new: int) -> bool:
        bucket = self._bucket(index)
        if old in bucket:
            self._slots[index * SLOTS_PER_BUCKET + bucket.index(old)] = new
        return old in bucket
