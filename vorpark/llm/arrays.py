"""Words, rolling hashes and byte spans of many texts at once, as numpy arrays.

Texts are taken as the UTF-8 bytes of an Arrow column; nulls count as empty. Work
arrays are a small multiple of one block of about ``BLOCK_BYTES``, or of one text where
a text is longer than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
SPACES = b"\t\n\x0b\x0c\r "

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_ITEM_BASES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA24BAED4963EE407))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole word."""
    x = x ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.full(n + 1, np.uint64(b))
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _room(n: int) -> int:
    return max(1 << 16, 1 << int(n).bit_length())


@dataclass
class Block:
    """Some texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + block_bytes, "right")) - 1)
        yield Block(i, data[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


@dataclass
class Words:
    """Words of a block: byte span and hash of each; those of text ``i`` are ``of[i]:of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of: np.ndarray


@lru_cache(maxsize=4)
def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64), 1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def words(block: Block, fold: bool = False) -> Words:
    """Runs of bytes other than ``[\\x20\\x09-\\x0D]``; ``fold`` hashes A-Z as a-z."""
    n = len(block.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = _IS_WORD[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.bounds] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    up, down = _powers(int(_BYTE_BASE), _room(n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_codes(fold)[block.data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(start, end, hashes, np.searchsorted(start, block.bounds))


def run_starts(of: np.ndarray, n: int, k: int) -> np.ndarray:
    """Where runs of ``k`` consecutive items within one text start, of ``n`` items in all."""
    ok = np.zeros(n + 1, np.int32)
    np.add.at(ok, of[:-1], 1)
    np.add.at(ok, np.maximum(of[1:] - k + 1, of[:-1]), -1)
    return np.flatnonzero(np.cumsum(ok[:-1]))


def _window_hashes(codes: np.ndarray, of: np.ndarray, k: int, stream: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(codes)
    up, down = _powers(int(_ITEM_BASES[stream]), _room(n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * up[:n], out=total[1:])
    at = run_starts(of, n, k)
    sums = total[k:] - total[: max(n + 1 - k, 0)]
    sums *= down[: len(sums)]
    return mix(sums[at], stream), at


def windows(items: np.ndarray, of: np.ndarray, k: int, stream: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` consecutive items within one text, and where each starts."""
    return _window_hashes(mix(items, 7) if stream else items, of, k, stream)


def byte_windows(block: Block, k: int, stream: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The same for runs of ``k`` bytes."""
    codes = _byte_codes(False)
    return _window_hashes((mix(codes, 7) if stream else codes)[block.data], block.bounds, k, stream)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def covered(at: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``k`` places that starts at one of ``at``."""
    delta = np.zeros(n + 1, np.int32)
    np.add.at(delta, at, 1)
    np.add.at(delta, at + k, -1)
    return np.cumsum(delta[:-1]) > 0
