"""Exact duplicates: texts owned by the terminal nodes of compressed radix tries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.arrays import SPACES
from vorpark.llm.frames import id_and_text, shuffle_partitions

TRIE_BYTES = 64 << 20


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each terminal node holds the best owner and a count.

    An owner is ``(code points of the original text, -doc_id)``; the largest one wins.
    """

    def __init__(self):
        self.root = [b"", {}, None]  # label, children by first byte, terminal
        self.bytes = 0

    def insert(self, text: bytes, owner: tuple[int, int], count: int, key: bytes) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.bytes += len(text) - at
                at = len(text)
            elif text.startswith(child[0], at):
                at += len(child[0])
            else:
                label, same = child[0], _common(child[0], text, at)
                node[1][text[at]] = [label[:same], {label[same]: child}, None]
                child[0] = label[same:]
                child = node[1][text[at]]
                at += same
            node = child
        old = node[2]
        node[2] = (owner, count, key) if old is None else (max(owner, old[0]), count + old[1], key)

    def spill(self, keep: int) -> Iterator[tuple]:
        """Take out subtrees of the root until the labels left hold at most ``keep`` bytes."""
        if self.root[2] is not None:
            yield self.root[2]
            self.root[2] = None
        while self.root[1] and self.bytes > keep or self.root[1] and not keep:
            waiting = [self.root[1].popitem()[1]]
            while waiting:
                label, children, terminal = waiting.pop()
                self.bytes -= len(label)
                waiting.extend(children.values())
                if terminal is not None:
                    yield terminal


def _common(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of ``label`` and ``text[at:]``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _normalised(batch: pa.RecordBatch) -> Iterator[tuple[bytes, str]]:
    for text in pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist():
        text = text.translate(None, SPACES)
        yield text, hashlib.sha256(text).hexdigest()


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.array([key for _, key in _normalised(batch)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), keys], ["doc_id", "text_sha256"])


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of one batch become one row, so a large group costs a row per batch."""
    for batch in batches:
        chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        found: dict[str, list] = {}
        for (text, key), n, doc in zip(_normalised(batch), chars, batch.column("doc_id").to_pylist(), strict=True):
            owner = (n, -doc if doc is not None else -(2**63) + 1)
            old = found.setdefault(key, [text, owner, 0])
            old[1], old[2] = max(old[1], owner), old[2] + 1
        rows = list(found.items())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(x[0]) for _, x in rows], pa.int64()),
                pa.array([key for key, _ in rows], pa.string()),
                pa.array([x[0] for _, x in rows], pa.binary()),
                pa.array([x[1][0] for _, x in rows], pa.int64()),
                pa.array([x[1][1] for _, x in rows], pa.int64()),
                pa.array([x[2] for _, x in rows], pa.int64()),
            ],
            ["size", "text_sha256", "body", "chars", "minus_id", "copies"],
        )


def _owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("body", "chars", "minus_id", "copies", "text_sha256"))
        for body, chars, minus_id, copies, key in zip(*columns, strict=True):
            trie.insert(body, (chars, minus_id), copies, key)
        if trie.bytes > TRIE_BYTES:
            yield _terminals(trie.spill(TRIE_BYTES // 2))
    yield _terminals(trie.spill(0))


def _terminals(found: Iterable[tuple]) -> pa.RecordBatch:
    rows = [(key, *owner, copies) for owner, copies, key in found]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
    return pa.RecordBatch.from_arrays(arrays, ["text_sha256", "chars", "minus_id", "copies"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without the characters ``[\\x20\\x09-\\x0D]``; a
    null text counts as empty. The document with the most code points in its original text
    stays, then the smallest doc_id. Rows of one length and content hash meet in one
    partition, whose trie compares their full strings. A trie over ``TRIE_BYTES`` gives up
    whole subtrees; the owners that they held are merged with later ones afterwards. A null
    doc_id loses every tie; where it wins by length, ``keep_id`` is null.
    """
    docs = id_and_text(docs)
    rows = docs.mapInArrow(
        _distinct, "size long, text_sha256 string, body binary, chars long, minus_id long, copies long"
    )
    rows = rows.repartition(shuffle_partitions(docs), "size", "text_sha256")
    owners = (
        rows.mapInArrow(_owners, "text_sha256 string, chars long, minus_id long, copies long")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("chars", "minus_id")).alias("best"), F.sum("copies").alias("group_size"))
        .withColumn("keep_id", F.when(F.col("best.minus_id") > -(2**63) + 1, -F.col("best.minus_id")))
    )
    keys = docs.mapInArrow(_keys, "doc_id long, text_sha256 string")
    return keys.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
