"""Minimal perfect hashing: distinct 64-bit keys become numbers from 0 without gaps.

A key takes a bit of its own in the first of several levels where no other key
wants the same bit; its number is how many bits are set before it.  Keys come
in shards, each built by itself, whose levels lie end to end.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quarry.llm.words import mixed

SHARD_SEED = np.uint64(0xA0761D6478BD642F)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard that every key belongs to."""
    return (mixed(keys.astype(np.uint64) ^ SHARD_SEED) % np.uint64(shards)).astype(np.int64)


def _places(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> np.ndarray:
    return mixed(keys + np.uint64((level + 1) * int(SHARD_SEED) % 2**64)) % size


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels of one shard: the number of 64-bit blocks of each, all blocks, and the keys by their number."""
    left, sizes, blocks, ordered = keys.astype(np.uint64), [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    while len(left):
        size = -(-len(left) // 64)
        place = _places(left, len(sizes), np.uint64(size * 64)).astype(np.int64)
        alone = np.bincount(place, minlength=size * 64) == 1
        taken = alone[place]
        ordered.append(left[taken][np.argsort(place[taken])])
        blocks.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~taken]
    return np.array(sizes, np.int64), np.concatenate(blocks), np.concatenate(ordered)


class PerfectHash(NamedTuple):
    """Numbers of the keys in consecutive shards, of all ``shards``."""

    shards: int
    first: int
    sizes: np.ndarray  # blocks by shard and level
    starts: np.ndarray  # first block by shard and level
    blocks: np.ndarray
    before: np.ndarray  # bits set before each block

    @classmethod
    def of(cls, shards: int, first: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> PerfectHash:
        """Put built shards (block counts by level, blocks) together, ``first`` being the number of the first one."""
        sizes = np.zeros((len(parts), max((len(s) for s, _ in parts), default=0)), np.int64)
        for row, (own, _) in zip(sizes, parts, strict=True):
            row[:len(own)] = own
        ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
        blocks = np.concatenate([b for _, b in parts]) if parts else np.zeros(0, np.uint64)
        return cls(shards, first, sizes, ends - sizes, blocks,
                   np.concatenate(([0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64))))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 if it lies in another shard, any number or -1 if it is not among the keys built from."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        shard = shard_of(keys, self.shards) - self.first
        left = np.flatnonzero((shard >= 0) & (shard < len(self.sizes)))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard[left], level]
            left, size = left[size > 0], size[size > 0]
            place = _places(keys[left], level, (size * 64).astype(np.uint64))
            block = self.starts[shard[left], level] + (place >> np.uint64(6)).astype(np.int64)
            bit = place & np.uint64(63)
            found = (self.blocks[block] >> bit & np.uint64(1)).astype(bool)
            below = self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (self.before[block] + np.bitwise_count(below))[found]
            left = left[~found]
        return out
