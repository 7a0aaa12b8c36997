"""A minimal perfect hash: numbers a fixed set of keys from 0 without gaps, in a few bits a key.

Keys are dealt into slots, whose hashes are built apart from each other. In a slot, a key is numbered at the
first level on which no other key of the slot falls on its bit; its number is the count of set bits before.
"""

from __future__ import annotations

import numpy as np

SLOTS = 64
BITS_PER_KEY = 2


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype("u8") + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slot_of(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, -1) % np.uint64(SLOTS)).astype("i8")


def build_slot(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The sizes of the levels in bits, and all their bits, for the distinct keys of a slot."""
    sizes, bits = [], []
    while len(keys):
        size = 64 * (len(keys) * BITS_PER_KEY // 64 + 1)
        at = (_hash(keys, len(sizes)) % np.uint64(size)).astype("i8")
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


class PairHash:
    """Numbers the keys of some slots; all other keys get -1."""

    def __init__(self, slots: dict[int, np.ndarray]):
        """``slots`` has the distinct keys of each slot."""
        built = {slot: build_slot(keys) for slot, keys in slots.items()}
        levels = max([len(sizes) for sizes, _ in built.values()], default=0)
        self._size, self._start, end = np.zeros((levels, SLOTS), "u8"), np.zeros((levels, SLOTS), "i8"), 0
        for slot, (sizes, _) in built.items():
            for level, size in enumerate(sizes):
                self._size[level, slot], self._start[level, slot] = size, end
                end += size
        bits = np.concatenate([np.zeros(0, bool), *[bits for _, bits in built.values()]])
        self._words = np.packbits(bits, bitorder="little").view("u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype="i8")])
        self._keys = np.full(self._before[-1], -1, "i8")
        every = np.concatenate([np.zeros(0, "i8"), *slots.values()])
        self._keys[self._place(every)] = every

    def __len__(self) -> int:
        return len(self._keys)

    @property
    def keys(self) -> np.ndarray:
        """The keys in the order of their numbers."""
        return self._keys

    def _place(self, keys: np.ndarray) -> np.ndarray:
        places, waiting, slots = np.full(len(keys), -1, "i8"), np.arange(len(keys)), slot_of(keys)
        for level, (sizes, starts) in enumerate(zip(self._size, self._start)):
            size = sizes[slots]
            waiting, slots, size = waiting[size > 0], slots[size > 0], size[size > 0]
            if not len(waiting):
                break
            at = starts[slots] + (_hash(keys[waiting], level) % size).astype("i8")
            word, bit = self._words[at >> 6], (at & 63).astype("u8")
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places[waiting[found]] = (self._before[at >> 6] + below)[found]
            waiting, slots = waiting[~found], slots[~found]
        return places

    def number(self, keys: np.ndarray) -> np.ndarray:
        places = self._place(keys)
        if len(self._keys):
            places[self._keys[places] != keys] = -1
        return places
