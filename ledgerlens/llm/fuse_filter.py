"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key."""

from __future__ import annotations

import math

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def _cells(x: np.ndarray, segment: int, starts: int) -> np.ndarray:
    """Three cells of each key, in three neighbouring segments."""
    first = ((x >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)).astype(np.int64)
    mask = segment - 1
    low = x.astype(np.int64)
    return np.stack([first, (first + segment) ^ (low >> 18 & mask), (first + 2 * segment) ^ (low & mask)], 1)


def _prints(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter over unsigned 64-bit keys, as bytes; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = min(1 << 18, 1 << int(math.log(n) / math.log(3.33) + 2.25))
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(size / segment) - 2) * segment
    for seed in range(1, 200):
        x = _mixed(keys, seed)
        cells, waves = _cells(x, segment, starts), []
        count = np.bincount(cells.ravel(), minlength=starts + 2 * segment)
        owner = np.zeros(len(count), np.int64)  # XOR of the keys that are left in a cell
        for column in cells.T:
            np.bitwise_xor.at(owner, column, np.arange(len(keys)))
        single = np.flatnonzero(count == 1)
        while len(single):
            taken, at = np.unique(owner[single], return_index=True)
            waves.append((taken, single[at]))
            for column in cells[taken].T:
                np.subtract.at(count, column, 1)
                np.bitwise_xor.at(owner, column, taken)
            touched = np.unique(cells[taken])
            single = touched[count[touched] == 1]
        if sum(len(taken) for taken, _ in waves) == len(keys):
            table, prints = np.zeros(len(count), np.uint8), _prints(x)
            for taken, at in reversed(waves):
                table[at] = 0
                table[at] = prints[taken] ^ np.bitwise_xor.reduce(table[cells[taken]], axis=1)
            return np.array((seed, segment, starts), HEADER).tobytes() + table.tobytes()
    raise ValueError("no seed separates the keys")


def contains(content: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always true for its keys, for others in one of 256 cases."""
    head, table = np.frombuffer(content, HEADER, 1)[0], np.frombuffer(content, np.uint8, offset=HEADER.itemsize)
    x = _mixed(keys.astype(np.uint64), int(head["seed"]))
    return np.bitwise_xor.reduce(table[_cells(x, int(head["segment"]), int(head["starts"]))], axis=1) == _prints(x)
