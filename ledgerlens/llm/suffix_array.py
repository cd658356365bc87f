"""Suffix arrays by two-stage sorting.

Only the suffixes that are smaller than their successor (the suffix one byte later) are sorted
directly. The others follow from them: read in order, each sorted suffix places the one a
byte before it, if that is the larger, at the next free place of its first byte's bucket. Buckets
are scanned from the smallest byte on, each with array operations as a whole.

Suffixes are told apart by their first ``depth`` bytes alone; those that agree there are neighbours
in any order.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)


def _sort_directly(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` in the order of their suffixes' first ``depth`` bytes, eight more for those still tied."""
    order = positions[np.argsort(words[positions], kind="stable")]
    value = words[order]
    new = np.concatenate([[True], value[1:] != value[:-1]])
    for reach in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group = np.cumsum(new)[at]
        here = order[at]
        value = np.where(here + reach < len(words), words[np.minimum(here + reach, len(words) - 1)], 0)
        sorted_at = np.lexsort((value, group))
        order[at], value = here[sorted_at], value[sorted_at]
        new[at[1:]] |= (value[1:] != value[:-1]) & (at[1:] == at[:-1] + 1)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes), in their order up to ``depth``."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    run_start = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    lengths = np.diff(np.append(run_start, n))
    first = text[run_start]
    smaller = np.repeat(np.concatenate([first[:-1] < first[1:], [False]]), lengths)  # than the successor
    in_run = np.arange(n) - np.repeat(run_start, lengths)
    direct = _sort_directly(_words(text), np.flatnonzero(smaller), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    # The empty suffix comes first of all and places the last byte.
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed[text[-1]].append(np.array([n - 1]))
    buckets = []
    for byte in range(256):
        bucket = direct[ends[byte] : ends[byte + 1]]
        if placed[byte]:
            seeds = np.concatenate(placed[byte])
            before = in_run[seeds]
            if before.any():
                # Equal bytes before a placed suffix are in the same bucket: one after another, each round behind the last.
                seed = np.repeat(np.arange(len(seeds)), before + 1)
                back = np.arange(len(seed)) - np.repeat(np.cumsum(before + 1) - before - 1, before + 1)
                seeds = (seeds[seed] - back)[np.argsort(back, kind="stable")]
            bucket = np.concatenate([seeds, bucket])
        if not len(bucket):
            continue
        buckets.append(bucket)
        previous = bucket[bucket > 0] - 1
        previous = previous[text[previous] > byte]
        found = text[previous]
        previous = previous[np.argsort(found, kind="stable")]
        counts = np.bincount(found, minlength=256)
        stops = np.cumsum(counts)
        for larger in np.flatnonzero(counts):
            placed[larger].append(previous[stops[larger] - counts[larger] : stops[larger]])
    return np.concatenate(buckets)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` has in common with the one before it, ``depth`` at most; 0 for the first."""
    words, common = _words(text), np.zeros(len(order), np.int64)
    at = np.arange(1, len(order))
    for reach in range(0, depth, 8):
        a, b = order[at - 1] + reach, order[at] + reach
        inside = np.maximum(a, b) < len(text)
        at, a, b = at[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        common[at] = reach + sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        at = at[differ == 0]
    longest = np.minimum(depth, len(text) - np.maximum(order, np.append(order[:1], order[:-1])))
    return np.minimum(common, longest)
