"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every document is posted under its signature's coordinate values. Two documents with a
Jaccard similarity of 0.75 agree in 48 of 64 coordinates on average; pairs with at least
``MATCHES`` agreeing ones are candidates (a pair at exactly 0.75 falls short about once in
a million). Such a pair must meet under one of the rarest ``shared - MATCHES + 1`` values
of either document, so only those are joined. While the lists are merged, documents that
are linked already are skipped. Links count only after both whole shingle sets were
compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.arrays import Block, blocks, mix, windows, words
from vorpark.llm.components import connected_components
from vorpark.llm.frames import by_cell, id_and_text, in_cells, store, whole_cells

WORDS = 5
COORDINATES = 64
MATCHES = 30
LIST_ROWS = 4000
SET_ROWS = 1000
FILTER_BITS = 1 << 29
CHUNK_BITS = 1 << 20

_MULTIPLIERS = (mix(np.arange(COORDINATES, dtype=np.uint64), 11) | np.uint64(1)).astype(np.uint32)[:, None]


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's 5-word shingles; of all its words if it has fewer."""
    found = words(block, fold=True)
    hashes, at = windows(found.hash, found.of, WORDS)
    of = np.searchsorted(at, found.of)
    for i in range(block.n):
        own = hashes[of[i] : of[i + 1]]
        few = found.hash[found.of[i] : found.of[i + 1]]
        if not len(own) and len(few):
            own = windows(few, np.array([0, len(few)]), len(few))[0]
        yield np.unique(own)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            n, first, second, signature = [], [], [], np.zeros((block.n, COORDINATES), np.uint32)
            for i, own in enumerate(shingle_sets(block)):
                n.append(len(own))
                first.append(own.sum())
                second.append(mix(own, 5).sum())
                if len(own):
                    high = (own >> np.uint64(32)).astype(np.uint32)
                    parts = [high[j : j + 65536] for j in range(0, len(high), 65536)]
                    signature[i] = np.min([(part * _MULTIPLIERS).min(1) for part in parts], axis=0)
            ends = np.arange(0, signature.size + 1, COORDINATES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(block.first, block.n),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.ravel().view(np.int32))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


class _Forest:
    """Union by smallest row number."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def link(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)

    def links(self, ids: np.ndarray) -> pa.RecordBatch:
        roots = np.array([self.root(i) for i in range(len(ids))], np.int64)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])


def _matching(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each list, link documents whose signatures agree often enough."""
    for table in whole_cells(batches):
        cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        flat = table["signature"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        signatures = flat.reshape(len(ids), COORDINATES)
        forest = _Forest(len(ids))
        labels = np.arange(len(ids))
        rows, step = np.arange(len(ids)), 1
        while True:  # each row against the one `step` places on, for all lists at once
            rows = rows[rows + step < len(ids)]
            rows = rows[cells[rows] == cells[rows + step]]
            if not len(rows):
                break
            apart = rows[labels[rows] != labels[rows + step]]
            agree = np.count_nonzero(signatures[apart] == signatures[apart + step], axis=1)
            for i in apart[agree >= MATCHES].tolist():
                forest.link(i, i + step)
                labels[i] = labels[i + step] = forest.root(i)
            step += 1
            if step & (step - 1) == 0:
                labels = np.array([forest.root(i) for i in range(len(ids))])
        yield forest.links(ids)


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link documents of a cell whose whole sets reach the similarity; skip those linked already."""
    for table in whole_cells(batches):
        cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        forest = _Forest(len(ids))
        starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
            for i in range(start + 1, end):
                for j in range(start, i):
                    small, large = sorted((len(sets[i]), len(sets[j])))
                    if 100 * small < 75 * large or forest.root(i) == forest.root(j):
                        continue
                    both = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * common >= 75 * (len(both) - common):
                        forest.link(i, j)
        yield forest.links(ids)


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, shingles`` of the wanted ``ids`` and few others, so that a join with them shuffles no texts.

    A table has a bit for the hash of every wanted id, some sixteen bits for each, but never more
    than ``FILTER_BITS``: with more ids than that has room for, more others pass by chance.
    """
    bits = min(FILTER_BITS, max(CHUNK_BITS, 1 << (16 * ids.count()).bit_length()))

    def place(name: str):
        return F.pmod(F.xxhash64(name), F.lit(bits))

    def set_bits(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunk = np.zeros(CHUNK_BITS, bool)
        chunk[table["place"].to_numpy() % CHUNK_BITS] = True
        return pa.table({"chunk": pa.array([key[0].as_py()]), "packed": pa.array([np.packbits(chunk).tobytes()])})

    places = ids.select(place("id").alias("place")).distinct().withColumn("chunk", F.expr(f"place div {CHUNK_BITS}"))
    wanted = np.zeros((bits // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for chunk, packed in places.groupBy("chunk").applyInArrow(set_bits, "chunk long, packed binary").collect():
        wanted[chunk] = np.frombuffer(packed, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            there = (shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            batch = batch.filter(pa.array(there.astype(bool)))
            for block in blocks(batch["text"]):
                sets = pa.array([own.tobytes() for own in shingle_sets(block)], pa.binary())
                yield pa.record_batch({"id": batch["doc_id"].slice(block.first, block.n), "shingles": sets})

    return docs.select("doc_id", "text", place("doc_id").alias("place")).mapInArrow(passing, "id long, shingles binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct 5-word shingles (A-Z taken as a-z) have
    a Jaccard similarity of at least 0.75; ``component_id`` is the smallest doc_id reachable
    over links. Documents with the same set are one node. A text without words (null,
    empty, only white space) has ``n_shingles`` 0 and is linked with nothing. A row whose
    doc_id is null is kept and unlinked. Rows that repeat a doc_id each get a row of their
    own, and share its fate. An empty table gives an empty result.
    """
    docs = id_and_text(docs)
    base = store(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>")
    )
    full = base.where("n_shingles > 0 and doc_id is not null")
    nodes = store(
        full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    )
    posts = nodes.select("id", F.posexplode("signature")).selectExpr("id", "shiftleft(cast(pos as bigint), 32) + col as value")
    lists = posts.groupBy("value").agg(F.count("*").alias("rows")).where("rows > 1")
    rarest = F.sort_array(F.collect_list(F.struct("rows", "value")))
    prefixes = (
        posts.join(lists, "value").groupBy("id").agg(rarest.alias("own")).where(F.size("own") >= MATCHES)
        .select("id", F.explode(F.expr(f"slice(own, 1, size(own) - {MATCHES - 1})")).alias("post"))
        .select("id", "post.rows", "post.value")
    )
    cells = prefixes.select("id", in_cells(["value"], "rows", LIST_ROWS)).join(nodes.select("id", "signature"), "id")
    candidates = connected_components(by_cell(cells).mapInArrow(_matching, "a long, b long"))

    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    members = candidates.join(sizes, "component")
    sets = _sets_of(docs, candidates).join(members, "id")
    cells = sets.select("id", "shingles", in_cells(["component"], "size", SET_ROWS))
    linked = connected_components(by_cell(cells).mapInArrow(_confirmed, "a long, b long"))

    nodes = nodes.drop("signature").join(linked, "id", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "id"))
    nodes = nodes.select(F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), "component")
    linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return (
        base.join(nodes, linkable & (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")), "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )
