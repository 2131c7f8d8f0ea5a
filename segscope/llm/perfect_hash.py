"""A minimal perfect hash over document keys, with a stored fingerprint and a value for each.

Level by level, every key left over picks a bit of the level's bitmap; keys that
pick a bit alone keep it, the others go on to the next level. A key's slot is
the number of kept bits before its own, so n keys fill n slots without gaps and
a look-up takes constant time on average. Slots hold a 32-bit fingerprint that
turns away keys that were never stored, but for one in four billion.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"MPHIDX01"
SLOT = np.dtype([("check", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("count", "<u8")])
SPREAD = 2  # bits of a level for each key that reaches it


def spread(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash(ids: np.ndarray, copies: np.ndarray, seed: int) -> np.ndarray:
    salt = np.uint64((seed * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF)
    return spread(ids.astype(np.int64).view(np.uint64) ^ spread(copies.astype(np.int64).view(np.uint64) + salt))


class PerfectHash:
    """Maps (id, copy) pairs to slots; see the module's text."""

    def __init__(self, levels: list[np.ndarray], slots: np.ndarray):
        self.levels, self.slots = levels, slots
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int64) for x in levels]

    @classmethod
    def build(cls, ids: np.ndarray, copies: np.ndarray, shards: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> PerfectHash:
        left, levels = np.arange(len(ids)), []
        while len(left):
            size = SPREAD * len(left) + 1
            at = (_hash(ids[left], copies[left], len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
            if len(levels) > 200:
                raise ValueError("a key is stored twice")
        found = cls(levels, np.zeros(len(ids), SLOT))
        slot = found.slot(ids, copies)
        for name, values in (("check", found.check(ids, copies)), ("shard", shards), ("offset", offsets), ("count", counts)):
            found.slots[name][slot] = values
        return found

    @staticmethod
    def check(ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        return (_hash(ids, copies, 1 << 20) >> np.uint64(32)).astype(np.uint32)

    def slot(self, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for keys that were never stored."""
        slot, left = np.full(len(ids), -1, np.int64), np.arange(len(ids))
        for k, bits in enumerate(self.levels):
            at = (_hash(ids[left], copies[left], k) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            slot[left[hit]] = self.before[k] + self.ranks[k][at[hit]] - 1
            left = left[~hit]
        return slot

    def find(self, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are stored, and their slots' contents."""
        slot = self.slot(ids, copies)
        if not len(self.slots):
            return np.zeros(len(ids), bool), np.zeros(len(ids), SLOT)
        held = self.slots[slot]
        return (slot >= 0) & (held["check"] == self.check(ids, copies)), held

    def to_bytes(self) -> bytes:
        head = struct.pack(f"<8sQI{len(self.levels)}Q", MAGIC, len(self.slots), len(self.levels), *map(len, self.levels))
        return head + b"".join(np.packbits(x, bitorder="little").tobytes() for x in self.levels) + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        magic, n, k = struct.unpack_from("<8sQI", data)
        if magic != MAGIC:
            raise ValueError("not an index file")
        sizes, at, levels = struct.unpack_from(f"<{k}Q", data, 20), 20 + 8 * k, []
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size, bitorder="little").astype(bool))
            at += len(packed)
        return cls(levels, np.frombuffer(data, SLOT, n, at))
