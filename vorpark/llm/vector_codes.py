"""Vectors compressed to one byte for each part, with codebooks learned by exact k-means.

A vector is cut into equal parts; each part is replaced by the number of the nearest entry in
the codebook of its place. Most parts keep their entry from one round to the next, and bounds
tell which: the distance to the entry that was nearest and to the runner-up, each with the
round it was measured in. All codebooks of earlier rounds are kept, so a bound is moved by the
true distance between an entry then and now. That is never more than its steps added up, so
fewer parts have to be compared with the whole codebook again.

Components are whole numbers, and so are entries and sums: results don't depend on how Spark
splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.frames import store
from vorpark.session import Versions

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components beyond it would not leave room for squared distances in 64 bits.
LARGEST = 1 << 27
#: Far above the rounding errors of a distance, far below any difference that matters.
SLACK = 1e-9

#: What is known of one part: its entry, and the last measured distances with their rounds.
PART = np.dtype([("entry", "u1"), ("near_round", "u1"), ("far_round", "u1"), ("near", "f8"), ("far", "f8")])
ROW = "id long, label long, parts binary, state binary, error long, sums binary"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each entry of one codebook."""
    return np.square(parts[:, None, :] - entries).sum(axis=2)


def measure(parts: np.ndarray, entries: np.ndarray, now: int) -> np.ndarray:
    """State of parts that were compared with a whole codebook; ties go to the lower entry."""
    squared = distances(parts, entries)
    state = np.zeros(len(parts), PART)
    state["entry"] = squared.argmin(axis=1)
    state["near_round"] = state["far_round"] = now
    state["near"] = np.sqrt(squared.min(axis=1))
    squared[np.arange(len(parts)), state["entry"]] = np.iinfo(np.int64).max
    state["far"] = np.sqrt(squared.min(axis=1)) if len(entries) > 1 else np.inf
    return state


def net_moves(history: np.ndarray, now: int) -> np.ndarray:
    """How far each entry lies from where it was, for each earlier round."""
    return np.sqrt(np.square(history[: now + 1] - history[now]).sum(axis=2))


def most_but(moves: np.ndarray) -> np.ndarray:
    """For each round and entry, the largest move among the other entries."""
    others = np.where(np.eye(moves.shape[1], dtype=bool), 0, moves[:, None, :])
    return others.max(axis=2)


def reassign(parts: np.ndarray, state: np.ndarray, history: np.ndarray, now: int) -> tuple[np.ndarray, int]:
    """The state of one place's parts in round ``now``, and how many needed a whole comparison."""
    moves = net_moves(history, now)
    others = most_but(moves)

    def unsure(own: np.ndarray) -> np.ndarray:
        near = own["near"] + moves[own["near_round"], own["entry"]]
        far = own["far"] - others[own["far_round"], own["entry"]]
        return near + SLACK * (1 + near + own["far"]) >= far

    state = state.copy()
    maybe = np.flatnonzero(unsure(state))
    entries = history[now]
    state["near"][maybe] = np.sqrt(np.square(parts[maybe] - entries[state["entry"][maybe]]).sum(axis=1))
    state["near_round"][maybe] = now
    again = maybe[unsure(state[maybe])]
    state[again] = measure(parts[again], entries, now)
    return state, len(again)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a contiguous array."""
    size = rows.nbytes // len(rows) if len(rows) else 0
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _rows(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """The reverse of ``_binary`` for values of one length: one array row for each value."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype).reshape(len(column), -1)


def assign(batches: Iterable[pa.RecordBatch], history: np.ndarray, now: int) -> Iterator[pa.RecordBatch]:
    """Assign every part; a last row without id carries the sums and counts of this task's parts.

    ``history`` has the codebooks by place, round, entry and component.
    """
    places, _, entries, width = history.shape
    sums = np.zeros((places, entries, width + 1), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = _rows(batch["parts"], np.int32).astype(np.int64).reshape(batch.num_rows, places, width)
        old = None if now == 0 else _rows(batch["state"], PART)
        state = np.zeros((batch.num_rows, places), PART)
        error = np.zeros(batch.num_rows, np.int64)
        for p in range(places):
            own = parts[:, p]
            if old is None:
                state[:, p] = measure(own, history[p, 0], 0)
            else:
                state[:, p], _ = reassign(own, old[:, p], history[p], now)
            entry = state["entry"][:, p]
            error += np.square(own - history[p, now][entry]).sum(axis=1)
            np.add.at(sums[p], entry, np.column_stack([own, np.ones(len(own), np.int64)]))
        yield pa.record_batch({
            "id": batch["id"], "label": batch["label"], "parts": batch["parts"], "state": _binary(state),
            "error": pa.array(error), "sums": pa.nulls(batch.num_rows, pa.binary()),
        })
    yield pa.record_batch({
        "id": pa.nulls(1, pa.int64()), "label": pa.nulls(1, pa.int64()), "parts": pa.nulls(1, pa.binary()),
        "state": pa.nulls(1, pa.binary()), "error": pa.nulls(1, pa.int64()), "sums": pa.array([sums.tobytes()]),
    })


def new_entries(assigned: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of its parts; unused entries stay."""
    places, n, width = entries.shape

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["sums"].to_pylist():
                own = np.frombuffer(packed, np.int64)
                yield pa.record_batch({"at": np.arange(len(own), dtype=np.int64), "value": own})

    tasks = assigned.where("sums is not null").select("sums").mapInArrow(listed, "at long, value long")
    total = np.zeros(places * n * (width + 1), np.int64)
    for at, value in tasks.groupBy("at").agg(F.sum("value")).collect():
        total[at] = value
    total = total.reshape(places, n, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), entries)


def _whole_parts(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """``id, label, numbers``: usable vectors as whole numbers; and their length."""
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform(F.col("embedding").cast("array<double>"), lambda x: x * SCALE).alias("scaled"),
    )
    finite = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite & (F.size("scaled") > 0) & F.col("id").isNotNull())
    least, most, peak = vectors.agg(
        F.min(F.size("scaled")), F.max(F.size("scaled")),
        F.max(F.array_max(F.transform("scaled", F.abs)))).first()
    if least != most or (least or parts) % parts:
        raise ValueError(f"vectors of {least} to {most} components can't be cut into {parts} equal parts")
    if (peak or 0) >= LARGEST:
        raise ValueError(f"a component is too large: {peak / SCALE}")
    return vectors.select("id", "label", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("numbers")), most or 0


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            numbers = batch["numbers"].flatten().to_numpy().astype(np.int32).reshape(batch.num_rows, -1)
            yield pa.record_batch({"id": batch["id"], "label": batch["label"], "parts": _binary(numbers)})


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as text: by place, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code each vector of ``vec_id, embedding, label`` by ``parts`` codebook entries.

    Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distance to the
    coded vector), ``label_error`` (the sum over equal labels, nulls together) and
    ``codebooks_sha256``. Codebooks start as the vectors with the smallest ids; with fewer
    vectors than ``entries`` they are as many. Rows with a null id or a vector that is null,
    empty or holds a null or non-finite component are left out; zero vectors and repeated rows count like
    any other. An empty table gives no rows. Vectors of different lengths, or of components
    beyond 32768, are an error.
    """
    whole, width = _whole_parts(vectors, parts)
    first = whole.orderBy("id", "numbers").limit(entries).select("numbers").collect()
    start = np.array([row[0] for row in first], np.int64).reshape(len(first), parts, width // parts)
    books = start.transpose(1, 0, 2)
    history = books[:, None]
    stored = whole.mapInArrow(_packed, "id long, label long, parts binary")
    versions = Versions()
    for now in range(rounds + 1 if first else 0):
        stored = versions.store(stored.mapInArrow(lambda batches, h=history, t=now: assign(batches, h, t), ROW))
        if now < rounds:
            books = new_entries(stored, books)
            history = np.concatenate([history, books[:, None]], axis=1)
        stored = stored.where("id is not null")
    if not first:
        stored = stored.selectExpr("id", "label", "parts", "parts as state", "cast(null as long) as error")

    size = PART.itemsize
    entry = [F.hex(F.substring("state", p * size + 1, 1)) for p in range(parts)]
    coded = stored.select("id", "label", F.lower(F.concat(*entry)).alias("code"), "error")
    totals = store(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    totals = totals.withColumnRenamed("label", "_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(fingerprint(books)).alias("codebooks_sha256"))
