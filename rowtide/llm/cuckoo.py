"""A cuckoo filter: approximate set membership with deletion (Fan et al., CoNEXT 2014).

Each key is stored as a 16-bit tag (fingerprint) in one of two four-slot buckets. The filter has no
false negatives and a false positive rate of about 1 in 10,000.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, field

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
_TAG_SPACE_SIZE = 2**16


@dataclass
class CuckooFilter:
    """A cuckoo filter over uniformly distributed, non-negative 64-bit integer keys.

    Each key must be inserted only once. Tags that can't be placed overflow into the ``stash``, so
    no key is lost even when the filter is over capacity.
    """

    buckets: np.ndarray
    stash: list[int] = field(default_factory=list)

    @classmethod
    def from_bytes(cls, n_buckets: int, data: bytes | None = None) -> CuckooFilter:
        """Deserialize the output of ``to_bytes``, or create an empty filter if there is no data.

        ``n_buckets`` must be a power of 2.
        """
        n_bytes = n_buckets * SLOTS_PER_BUCKET * 2
        data = data or bytes(n_bytes)
        buckets = np.frombuffer(data[:n_bytes], "<u2").reshape(
            n_buckets, SLOTS_PER_BUCKET
        )
        return cls(buckets.copy(), np.frombuffer(data[n_bytes:], "<i8").tolist())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes() + np.array(self.stash, "<i8").tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        tags, primary = self._locate(keys)
        slots = np.hstack(
            [self.buckets[primary], self.buckets[self._other(primary, tags)]]
        )
        return (slots == tags[:, None]).any(axis=1) | np.isin(
            self._entry(primary, tags), self.stash
        )

    def insert(self, key: int) -> None:
        tag, bucket = self._locate(key)
        if self._replace(bucket, 0, tag):
            return
        rng = random.Random(key)
        for _ in range(MAX_EVICTIONS):
            bucket = self._other(bucket, tag)
            if self._replace(bucket, 0, tag):
                return
            slot = rng.randrange(SLOTS_PER_BUCKET)
            self.buckets[bucket, slot], tag = tag, int(self.buckets[bucket, slot])
        self.stash.append(int(self._entry(bucket, tag)))

    def delete(self, key: int) -> None:
        """Remove a key. Deleting one that was never inserted may remove a colliding key's tag."""
        tag, primary = self._locate(key)
        if not (
            self._replace(primary, tag, 0)
            or self._replace(self._other(primary, tag), tag, 0)
        ):
            self.stash.remove(self._entry(primary, tag))

    def _locate[T: (int, np.ndarray)](self, keys: T) -> tuple[T, T]:
        """Return the tag and primary bucket index. Tags are never 0, which marks an empty slot."""
        return keys % (_TAG_SPACE_SIZE - 1) + 1, keys // _TAG_SPACE_SIZE % len(
            self.buckets
        )

    def _other[T: (int, np.ndarray)](self, bucket: T, tag: T) -> T:
        return (bucket ^ (tag * 0x5BD1E995 >> 15)) % len(self.buckets)

    def _entry[T: (int, np.ndarray)](self, bucket: T, tag: T) -> T:
        """Encode a tag as a stash entry that is identical for both of its candidate buckets."""
        return np.minimum(bucket, self._other(bucket, tag)) * _TAG_SPACE_SIZE + tag

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old_tag in slots:
            self.buckets[bucket, slots.index(old_tag)] = new_tag
        return old_tag in slots
