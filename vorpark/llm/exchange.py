"""Sorted hashes exchanged between buckets of documents and parts of the hash space.

Documents lie in buckets of about ``BUCKET_BYTES`` of text, the hash space in as many parts.
A bucket sends each part one row of packed hashes; the part answers each bucket with one
row. So a question about all hashes of a corpus, such as which of them occur twice, moves a
few bytes for each one instead of a row, and no task holds more than its bucket or part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.arrays import BLOCK_BYTES, Block, blocks
from vorpark.llm.frames import id_and_text

BUCKET_BYTES = 16 << 20
CELL_BITS = 24
ANSWER = "bucket int, packed binary"
QUESTION = "part int, bucket int, packed binary"


def in_buckets(docs: DataFrame, finer: int = 0) -> tuple[DataFrame, int]:
    """``doc_id, text, bucket`` and the number of buckets, a power of two; ``finer`` halves them so often."""
    docs = id_and_text(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 << (size // BUCKET_BYTES).bit_length() + finer
    return docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")), n


def hashes_of(texts: pa.ChunkedArray, hashes: Callable[[Block], np.ndarray], block_bytes: int = BLOCK_BYTES) -> np.ndarray:
    found = [hashes(block) for block in blocks(texts, block_bytes)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(CELL_BITS)) & np.uint64(parts - 1)


def at_most_twice(values: np.ndarray) -> np.ndarray:
    """Sorted values, each kept once or twice: all it takes to tell whether there are two."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[2:] = values[2:] != values[:-2]
    return values[keep]


def repeated(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values that occur twice or more."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def lookup(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which values are in the sorted array ``known``; a small table settles most misses."""
    seen, mask = np.zeros(1 << 22, bool), np.uint64((1 << 22) - 1)
    seen[known & mask] = True

    def found_in(values: np.ndarray) -> np.ndarray:
        found = np.zeros(len(values), bool)
        if len(known):
            maybe = np.flatnonzero(seen[values & mask])
            at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
            found[maybe] = known[at] == values[maybe]
        return found

    return found_in


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``known``."""
    return lookup(known)(values) if len(known) else np.zeros(len(values), bool)


def pack_cells(cells: np.ndarray) -> bytes:
    """Sorted 24-bit cells in two bytes each, behind the number of cells for each upper byte."""
    upper = np.bincount((cells >> np.uint64(16)).astype(np.int64), minlength=256).astype("<u4")
    return upper.tobytes() + cells.astype("<u2").tobytes()


def unpack_cells(packed: bytes) -> np.ndarray:
    upper = np.frombuffer(packed, "<u4", 256)
    return np.repeat(np.arange(256, dtype=np.uint64) << np.uint64(16), upper) | np.frombuffer(packed, "<u2", -1, 1024)


def to_parts(bucket: int, values: np.ndarray, part: np.ndarray, parts: int, pack: Callable) -> pa.Table:
    """One row for each part that gets any of ``values``; both arrays are sorted by part."""
    ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    rows = [(p, pack(values[ends[p] : ends[p + 1]])) for p in range(parts) if ends[p] < ends[p + 1]]
    return pa.table(
        {
            "part": pa.array([p for p, _ in rows], pa.int32()),
            "bucket": pa.array([bucket] * len(rows), pa.int32()),
            "packed": pa.array([x for _, x in rows], pa.binary()),
        }
    )


def answers(rows: Iterable[tuple[int, bytes]]) -> pa.Table:
    rows = list(rows)
    return pa.table(
        {"bucket": pa.array([b for b, _ in rows], pa.int32()), "packed": pa.array([x for _, x in rows], pa.binary())}
    )


def packed_rows(table: pa.Table, unpack: Callable) -> Iterator[tuple[int, np.ndarray]]:
    for bucket, packed in zip(table["bucket"].to_pylist(), table["packed"], strict=True):
        yield bucket, unpack(packed.as_buffer())


def unpack_hashes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint64)


def known_hashes(table: pa.Table) -> np.ndarray:
    """All hashes that the parts sent one bucket, sorted."""
    parts = [own for _, own in packed_rows(table, unpack_hashes)]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def cells_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The counter of each hash in a sketch of ``parts * 2**24`` cells."""
    return hashes & np.uint64((parts << CELL_BITS) - 1)


def sketch_of(hashes: np.ndarray, bucket: int, parts: int) -> pa.Table:
    """A bucket's count-min sketch, one row for each part; counts above two are kept as two."""
    cells = at_most_twice(cells_of(hashes, parts))
    low = cells & np.uint64((1 << CELL_BITS) - 1)
    return to_parts(bucket, low, part_of(cells, parts), parts, pack_cells)


def estimated_repeated(sketches: pa.Table) -> pa.Table:
    """Merge one part's sketches; tell each bucket which of its cells were hit twice or more."""
    rows = list(packed_rows(sketches, unpack_cells))
    twice = repeated(np.concatenate([cells for _, cells in rows]))
    part = sketches["part"][0].as_py()
    hits = ((bucket, np.unique(cells[among(cells, twice)])) for bucket, cells in rows)
    return answers((bucket, (cells | np.uint64(part << CELL_BITS)).tobytes()) for bucket, cells in hits if len(cells))
