"""Minimal perfect hashing of 64-bit keys.

Keys are hashed into a bit table of twice their number; those alone on their
bit keep it and the others go on to the next, smaller table.  A key's slot is
the rank of its bit over all tables, so n keys use exactly the slots 0..n-1.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 64  # bits per stored rank


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed unsigned 64-bit hash of integer keys (splitmix64 steps)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(table sizes, bits of all tables one after the other) for distinct keys."""
    sizes, tables, left = [], [], keys
    while len(left):
        size = -(-2 * len(left) // _BLOCK) * _BLOCK
        at = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        counts = np.bincount(at, minlength=size)
        sizes.append(size)
        tables.append(counts == 1)
        left = left[counts[at] > 1]
    bits = np.concatenate(tables) if tables else np.zeros(0, bool)
    return np.array(sizes, np.int64), np.packbits(bits, bitorder="little")


def ranks(bits: np.ndarray) -> np.ndarray:
    """Set bits before each block of the table."""
    per_block = np.bitwise_count(bits.view("<u8")).astype(np.int64)
    return np.concatenate([[0], np.cumsum(per_block)[:-1]]) if len(per_block) else np.zeros(0, np.int64)


def slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each key's slot; an arbitrary slot or -1 for keys that were not built in."""
    out = np.full(len(keys), -1, np.int64)
    open_, base, words = np.arange(len(keys)), 0, bits.view("<u8")
    for level, size in enumerate(sizes.tolist()):
        at = (mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
        word, bit = words[at // _BLOCK], (at % _BLOCK).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        out[open_[hit]] = (before[at // _BLOCK] + below)[hit]
        open_, base = open_[~hit], base + size
    return out
