"""Passages that stand in a corpus twice or more, found behind a count-min sketch.

Every bucket of documents sketches its windows: one counter for each of ``2**24`` cells in
each part of the hash space, stored sparsely. The merged sketch can only overestimate, so a
window whose cell was hit once is alone in the corpus. Only the others are grouped, by a
second hash that shares nothing with the sketch's. The sketch has a cell row as wide as the
corpus needs, since the parts grow with it.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vorpark.llm.arrays import Block, blocks, covered, windows, words
from vorpark.llm.exchange import (
    ANSWER,
    QUESTION,
    among,
    answers,
    cells_of,
    estimated_repeated,
    hashes_of,
    in_buckets,
    known_hashes,
    packed_rows,
    part_of,
    repeated,
    sketch_of,
    to_parts,
    unpack_hashes,
)

WINDOW = 35


def _windows(block: Block, stream: int) -> np.ndarray:
    found = words(block)
    return windows(found.hash, found.of, WINDOW, stream)[0]


def _exactly_repeated(keys: pa.Table) -> pa.Table:
    rows = list(packed_rows(keys, unpack_hashes))
    twice = repeated(np.concatenate([own for _, own in rows]))
    hits = ((bucket, np.unique(own[among(own, twice)])) for bucket, own in rows)
    return answers((bucket, own.tobytes()) for bucket, own in hits if len(own))


def _kept(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Take the words out that repeated windows cover."""
    known, rows = known_hashes(found), []
    texts = docs["text"].combine_chunks()
    for block in blocks(texts):
        own = words(block)
        hashes, at = windows(own.hash, own.of, WINDOW, 1)
        gone = covered(at[among(hashes, known)], WINDOW, len(own.hash))
        data = block.data.tobytes()
        for i in range(block.n):
            mine = gone[own.of[i] : own.of[i + 1]]
            text = b" ".join(compress(data[block.bounds[i] : block.bounds[i + 1]].split(), ~mine))
            rows.append((len(mine), int(mine.sum()), hashlib.sha256(text).hexdigest(), text))
    columns = {"doc_id": docs["doc_id"]}
    for i, (name, kind) in enumerate(
        [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string())]
    ):
        columns[name] = pa.array([row[i] for row in rows], kind)
    return pa.table(columns)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256, kept_text``.

    Removes each word that lies in a run of ``WINDOW`` words standing anywhere else too, in
    the same document or another. Words are runs of characters other than
    ``[\\x20\\x09-\\x0D]`` and are compared as they are; kept ones are joined by one space.
    Null and empty texts have no words. Equal rows are each other's repeats.
    """
    docs, parts = in_buckets(docs)
    docs = docs.groupBy("bucket")

    def sketch(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        return sketch_of(hashes_of(own["text"], lambda block: _windows(block, 0)), key[0].as_py(), parts)

    def exact_keys(key: tuple[pa.Scalar, ...], own: pa.Table, estimated: pa.Table) -> pa.Table:
        cells, keys = known_hashes(estimated), [np.zeros((2, 0), np.uint64)]
        for block in blocks(own["text"]):
            hashes = cells_of(_windows(block, 0), parts)
            maybe = among(hashes, cells)
            keys.append(np.stack([part_of(hashes[maybe], parts), _windows(block, 1)[maybe]]))
        part, own_keys = np.concatenate(keys, axis=1)
        order = np.lexsort((own_keys, part))
        part, own_keys = part[order], own_keys[order]
        keep = np.ones(len(part), bool)
        keep[2:] = own_keys[2:] != own_keys[:-2]
        return to_parts(key[0].as_py(), own_keys[keep], part[keep], parts, np.ndarray.tobytes)

    sketches = docs.applyInArrow(sketch, QUESTION)
    estimated = sketches.groupBy("part").applyInArrow(estimated_repeated, ANSWER)
    keys = docs.cogroup(estimated.groupBy("bucket")).applyInArrow(exact_keys, QUESTION)
    exact = keys.groupBy("part").applyInArrow(_exactly_repeated, ANSWER)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return docs.cogroup(exact.groupBy("bucket")).applyInArrow(_kept, schema)
