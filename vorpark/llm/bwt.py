"""Burrows-Wheeler transforms of small collections, and their merge by interleave refinement."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Transform:
    """Suffixes of some distinct texts in order, and the symbol before each.

    Suffixes are numbered over the texts laid end to end, each behind its own end mark (0;
    bytes count from 1). A suffix goes on, past the end mark, with the start of its text.
    """

    before: np.ndarray
    suffix: np.ndarray


def transform(texts: list[bytes]) -> Transform:
    """Order all suffixes by their first 4, 8, 16, ... symbols until no two are alike."""
    sizes = np.array([len(x) + 1 for x in texts])
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 1
    symbols[np.cumsum(sizes) - 1] = 0
    here = np.arange(len(symbols)) - start
    key, depth = symbols.astype(np.int64), 1
    for bits in (9, 18):
        key = (key << bits) | key[start + (here + depth) % size]
        depth *= 2
    rank = np.empty(len(symbols), np.int64)
    while True:
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        if rank[order[-1]] == len(symbols) - 1 or depth > 2 * sizes.max():
            break
        key = rank * len(symbols) + rank[start + (here + depth) % size]
        depth *= 2
    return Transform(symbols[start + (here - 1) % size][order], order)


def _preceding(before: np.ndarray, previous: np.ndarray, bits: int, n: int) -> np.ndarray:
    """Rank of the ``n`` symbols in front of each place."""
    code, at = np.zeros(len(before), np.int64), np.arange(len(before))
    for i in range(n):
        code |= before[at] << (bits * i)
        at = previous[at]
    known, rank = np.unique(code, return_inverse=True)
    return rank.astype(np.uint16 if len(known) <= 1 << 16 else np.int32)


def merge(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms until suffixes stand in the order of their first ``depth`` symbols.

    Only the interleave, a shard number for each place, is refined: a pass sorts it stably
    by the symbols before the suffixes, as many as fit one number, which deepens the order by
    so many. Where two neighbours part is where their common prefix ends. Returns the suffixes
    in merged order, numbered over all shards, and for each the interval that shares ``depth``
    symbols.
    """
    sizes = [len(x.suffix) for x in shards]
    suffixes = np.concatenate([x.suffix + end - size for x, end, size in zip(shards, np.cumsum(sizes), sizes, strict=True)])
    before = np.empty(len(suffixes), np.int64)
    before[suffixes] = np.concatenate([x.before for x in shards])
    seen = np.flatnonzero(np.bincount(before))
    before = np.searchsorted(seen, before)
    starts = np.flatnonzero(before == 0)  # in front of a text's start stands its own end mark
    previous = np.arange(len(before)) - 1
    previous[starts] = np.append(starts[1:], len(before)) - 1
    bits = max(1, (len(seen) - 1).bit_length())

    source = np.repeat(np.arange(len(shards), dtype=np.uint8 if len(shards) <= 256 else np.int32), sizes)
    interval = np.zeros(len(before), np.int32)
    step = 0
    while depth and interval[-1] < len(interval) - 1:
        if step != min(depth, 62 // bits):
            step = min(depth, 62 // bits)
            ranks = _preceding(before, previous, bits, step)[suffixes]
            symbols = np.empty_like(ranks)
        symbols[np.argsort(source, kind="stable")] = ranks
        order = np.argsort(symbols, kind="stable")
        source, inside, first = source[order], interval[order], symbols[order]
        interval[0] = 0
        np.cumsum((first[1:] != first[:-1]) | (inside[1:] != inside[:-1]), out=interval[1:])
        depth -= step
    merged = np.empty_like(suffixes)
    merged[np.argsort(source, kind="stable")] = suffixes
    return merged, interval
