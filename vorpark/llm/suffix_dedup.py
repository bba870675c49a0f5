"""Byte strings that stand earlier in the corpus, from merged Burrows-Wheeler transforms.

A string of ``LENGTH`` bytes is routed by its anchor: the smallest hash of the ``GRAM``-byte
grams in it. Equal strings have equal anchors. Neighbouring strings with one anchor travel as
one stretch of text, and a count-min sketch of the anchors keeps back text that can't
repeat. Each part then transforms the stretches of every bucket and merges the transforms.

A frequent anchor, such as one at the edge of a passage that many documents share, would
bring a stretch from each of them to one part. Its strings are routed one by one instead, by
their own 128-bit hashes, and a bucket sends each distinct string once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vorpark.llm import bwt
from vorpark.llm.arrays import Block, blocks, byte_windows, run_starts, sliding_min
from vorpark.llm.exchange import (
    ANSWER,
    CELL_BITS,
    QUESTION,
    among,
    answers,
    at_most_twice,
    cells_of,
    hashes_of,
    in_buckets,
    known_hashes,
    lookup,
    pack_cells,
    packed_rows,
    part_of,
    repeated,
    to_parts,
    unpack_cells,
)

LENGTH = 100
GRAM = 32
WIDTH = LENGTH - GRAM + 1
MERGE_BYTES = 1 << 15
#: Texts are hashed in blocks whose work arrays fit a core's cache.
HASHED_BYTES = 1 << 17
#: An anchor is frequent if it stands so often in one bucket, or in so many buckets.
FREQUENT = 100

STRETCHES = "part int, bucket int, doc_id long, row int, start long, strings long, anchor long, inner boolean, body binary"
GONE = "bucket int, row int, start long, strings long"
_LAST = 2**63 - 1
_IS_FREQUENT = np.uint64(1 << 63)
_STRING = np.dtype([("hash", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("start", "<i8"), ("row", "<i4")])


def _anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all strings with their anchors; places and hashes of the grams that are anchors."""
    at = run_starts(block.bounds, len(block.data), LENGTH)
    if not len(at):
        return at, np.zeros(0, np.uint64), at, np.zeros(0, np.uint64)
    hashes, places = byte_windows(block, GRAM)
    grams = np.full(len(block.data), np.uint64(2**64 - 1))
    grams[places] = hashes
    own = sliding_min(grams, WIDTH)[at]
    largest = np.full(len(block.data) + WIDTH - 1, np.uint64(2**64 - 1))
    largest[at + WIDTH - 1] = ~own
    chosen = np.flatnonzero((~sliding_min(largest, WIDTH) == grams) & (grams != np.uint64(2**64 - 1)))
    return at, own, chosen, grams[chosen]


def _standing(cells: np.ndarray, times: int) -> np.ndarray:
    """Distinct values that stand ``times`` times or more in a sorted array."""
    return np.unique(cells[times - 1 :][cells[times - 1 :] == cells[: 1 - times]])


def _sketch(anchors: np.ndarray, bucket: int, parts: int) -> pa.Table:
    """A bucket's count-min sketch, one row for each part: cells once, twice, or three times if frequent."""
    cells = np.sort(cells_of(anchors, parts))
    cells = np.sort(np.concatenate([at_most_twice(cells), _standing(cells, FREQUENT)]))
    return to_parts(bucket, cells & np.uint64((1 << CELL_BITS) - 1), part_of(cells, parts), parts, pack_cells)


def _estimated(sketches: pa.Table) -> pa.Table:
    """Merge one part's sketches; tell each bucket which of its cells are repeated, and which are frequent."""
    rows = list(packed_rows(sketches, unpack_cells))
    every = np.sort(np.concatenate([cells for _, cells in rows]))
    twice = repeated(every)
    frequent = np.unique(np.concatenate([_standing(every, FREQUENT), *(_standing(cells, 3) for _, cells in rows)]))
    part = np.uint64(sketches["part"][0].as_py() << CELL_BITS)

    def answer(cells: np.ndarray) -> bytes:
        cells = np.unique(cells[among(cells, twice)])
        return np.where(among(cells, frequent), cells | part | _IS_FREQUENT, cells | part).tobytes()

    return answers((bucket, answer(cells)) for bucket, cells in rows)


def _in_order(docs: pa.Table) -> pa.Table:
    return docs.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _stretches(docs: pa.Table, known: np.ndarray, parts: int, single: list[np.ndarray]) -> Iterator[tuple]:
    """``part, row, start, strings, anchor, inner, body`` of stretches whose anchor may be repeated.

    Strings of frequent anchors are added to ``single`` instead, in corpus order.
    """
    known, frequent = known[known < _IS_FREQUENT], known[known >= _IS_FREQUENT] ^ _IS_FREQUENT
    is_known, is_frequent = lookup(known), lookup(frequent)
    ids = pc.fill_null(docs["doc_id"], _LAST).to_numpy()
    for block in blocks(docs["text"], HASHED_BYTES):
        at, own, chosen, grams = _anchors(block)
        if not len(at):
            continue
        first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (own[1:] != own[:-1])]))
        count = np.diff(np.append(first, len(at)))
        cells = cells_of(own[first], parts)
        maybe, alone = is_known(cells), np.repeat(is_frequent(cells), count)
        if alone.any():
            strings = np.empty(np.count_nonzero(alone), _STRING)
            row = np.searchsorted(block.bounds, at[alone], "right") - 1
            strings["hash"], strings["check"] = (byte_windows(block, LENGTH, stream)[0][alone] for stream in (0, 1))
            strings["row"], strings["start"] = block.first + row, at[alone] - block.bounds[row]
            strings["doc_id"] = ids[strings["row"]]
            single.append(strings)
        start, count, anchor = at[first[maybe]], count[maybe], own[first[maybe]]
        twice = np.concatenate([[0], np.cumsum((grams[1:] == grams[:-1]) & (np.diff(chosen) <= WIDTH)), [0]])
        low, high = np.searchsorted(chosen, start), np.searchsorted(chosen, start + count + WIDTH - 1)
        inner = twice[high - 1] > twice[low]
        row = np.searchsorted(block.bounds, start, "right") - 1
        data, within = block.data.tobytes(), start - block.bounds[row]
        columns = part_of(anchor, parts), block.first + row, within, start, count, anchor.view(np.int64), inner
        for p, r, w, s, n, a, i in zip(*(x.tolist() for x in columns), strict=True):
            yield p, r, w, n, a, i, data[s : s + n + LENGTH - 1]


def _copies(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Places of the strings that equal the one before them in ``order``."""
    same = np.ones(max(len(order) - 1, 0), bool)
    for name in ("hash", "check"):
        own = strings[name][order]
        same &= own[1:] == own[:-1]
    return order[1:][same]


def _first_strings(strings: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, int, int]]]:
    """The first copy of each of a bucket's strings; ``row, start, strings`` of runs of the others."""
    later = np.sort(_copies(strings, np.lexsort((strings["check"], strings["hash"]))))
    row, start = strings["row"][later], strings["start"][later]
    cut = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])[: len(row)])
    runs = zip(row[cut].tolist(), start[cut].tolist(), np.diff(np.append(cut, len(row))).tolist(), strict=True)
    return np.delete(strings, later), runs


def _later_single(rows: list[dict]) -> list[np.ndarray]:
    """``bucket, row, start, strings`` of single strings that another bucket has earlier."""
    packed = [np.frombuffer(x["body"], _STRING) for x in rows]
    strings = np.concatenate([np.empty(0, _STRING), *packed])
    bucket = np.repeat(np.array([x["bucket"] for x in rows], np.int32), [len(x) for x in packed])
    later = _copies(strings, np.lexsort((bucket, strings["doc_id"], strings["check"], strings["hash"])))
    return [bucket[later], strings["row"][later], strings["start"][later], np.ones(len(later), np.int64)]


def _later_strings(bodies: list[bytes], places: list[np.ndarray], chosen: list[int]) -> list[np.ndarray]:
    """``bucket, row, start, strings`` of runs of strings that stand earlier in the chosen stretches.

    The transforms of the shards' stretches are merged; all but the earliest string of an interval go.
    """
    shards: dict[int, list[int]] = {}
    for i, bucket in zip(chosen, places[0][chosen].tolist(), strict=True):
        shards.setdefault(bucket, []).append(i)
    order = np.array([i for own in shards.values() for i in own])
    suffixes, interval = bwt.merge([bwt.transform([bodies[i] for i in own]) for own in shards.values()], LENGTH)
    sizes = np.array([len(bodies[i]) + 1 for i in order.tolist()])
    begin = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(sizes)), sizes)[suffixes]
    offset = suffixes - begin[of]
    whole = offset + LENGTH < sizes[of]
    interval, text, offset = interval[whole], order[of[whole]], offset[whole]
    shared = np.bincount(interval)[interval] > 1
    interval, text, offset = interval[shared], text[shared], offset[shared]
    by_place = np.lexsort((offset, text, interval))  # rows are in corpus order
    interval, text, offset = interval[by_place], text[by_place], offset[by_place]
    later = np.flatnonzero(interval[1:] == interval[:-1]) + 1
    text, offset = text[later], offset[later]
    by_place = np.lexsort((offset, text))
    text, offset = text[by_place], offset[by_place]
    cut = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1)])[: len(text)])
    bucket, row, start = (own[text[cut]] for own in places)
    return [bucket, row, start + offset[cut], np.diff(np.append(cut, len(text)))]


def _repeated_strings(stretches: pa.Table) -> pa.Table:
    """Strings of one part that stand earlier, as runs. Anchors share no strings, so a few are merged at a time."""
    one_by_one = pc.equal(stretches["strings"], 0)
    single = _later_single(stretches.filter(one_by_one).to_pylist())
    stretches = stretches.filter(pc.invert(one_by_one))
    known = stretches.filter(pc.is_null(stretches["body"])).select(["bucket", "row", "start", "strings"])
    stretches = stretches.filter(pc.is_valid(stretches["body"]))
    order = [(name, "ascending") for name in ("doc_id", "bucket", "row", "start")]
    stretches = stretches.take(pc.sort_indices(stretches, order, null_placement="at_end"))
    bodies, anchor, inner = (stretches[name].to_pylist() for name in ("body", "anchor", "inner"))
    places = [stretches[name].to_numpy() for name in ("bucket", "row", "start")]
    gone, copies = [], []
    firsts: dict[bytes, int] = {}
    anchors: dict[int, list[int]] = {}
    for i, body in enumerate(bodies):
        if firsts.setdefault(body, i) == i:
            anchors.setdefault(anchor[i], []).append(i)
        else:
            copies.append(i)
    waiting, size = [], 0
    for own in anchors.values():
        if len(own) > 1 or inner[own[0]]:
            waiting += own
            size += sum(len(bodies[i]) for i in own)
        if size > MERGE_BYTES:
            gone.append(_later_strings(bodies, places, waiting))
            waiting, size = [], 0
    if waiting:
        gone.append(_later_strings(bodies, places, waiting))
    runs = [pa.table(dict(zip(known.column_names, own, strict=True)), known.schema) for own in [single, *gone]]
    copied = stretches.select(known.column_names).take(pa.array(copies, pa.int64()))
    return pa.concat_tables([known, copied, *runs]).combine_chunks()


def _kept(docs: pa.Table, gone: pa.Table) -> pa.Table:
    """Cut the gone strings out of each text."""
    docs = _in_order(docs)
    row, start, strings = (gone[c].to_numpy() for c in ("row", "start", "strings"))
    found = []
    for block in blocks(docs["text"]):
        mine = (row >= block.first) & (row < block.first + block.n)
        at = block.bounds[row[mine] - block.first] + start[mine]
        delta = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(delta, at, 1)
        np.add.at(delta, at + strings[mine] + LENGTH - 1, -1)
        removed = np.cumsum(delta[:-1]) > 0
        for i in range(block.n):
            own = removed[block.bounds[i] : block.bounds[i + 1]]
            text = block.data[block.bounds[i] : block.bounds[i + 1]][~own].tobytes()
            spans = np.count_nonzero(own[1:] & ~own[:-1]) + int(len(own) > 0 and own[0])
            found.append((len(own), int(own.sum()), int(spans), hashlib.sha256(text).hexdigest(), text))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    columns = {name: pa.array([x[i] for x in found], kind) for i, (name, kind) in enumerate(zip(names, kinds, strict=True))}
    return pa.table({"doc_id": docs["doc_id"]} | columns)


def drop_earlier_strings(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Removes each UTF-8 byte that lies in a string of ``LENGTH`` bytes which also starts earlier:
    in a document of smaller doc_id, or before in the same one. Strings never cross
    documents. ``kept`` has the remaining bytes, which may end inside a character. Rows of one
    doc_id are ordered by their texts, null ids come last, null texts count as empty.
    """
    docs, parts = in_buckets(docs)
    docs = docs.groupBy("bucket")

    def sketch(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        return _sketch(hashes_of(own["text"], lambda block: _anchors(block)[3], HASHED_BYTES), key[0].as_py(), parts)

    def stretches(key: tuple[pa.Scalar, ...], own: pa.Table, estimated: pa.Table) -> pa.Table:
        own, bucket, seen, rows, single = _in_order(own), key[0].as_py(), set(), [], []
        ids = own["doc_id"].to_pylist()
        for part, row, start, strings, anchor, inner, body in _stretches(own, known_hashes(estimated), parts, single):
            if body in seen:  # the first copy stands earlier and answers for all parts
                rows.append((bucket, bucket, ids[row], row, start, strings, anchor, inner, None))
            else:
                seen.add(body)
                rows.append((part, bucket, ids[row], row, start, strings, anchor, inner, body))
        if single:
            strings, runs = _first_strings(np.concatenate(single))
            rows.extend((bucket, bucket, None, row, start, n, 0, False, None) for row, start, n in runs)
            part = part_of(strings["hash"], parts)
            packed = ((p, strings[part == p].tobytes()) for p in np.unique(part).tolist())
            rows.extend((p, bucket, None, 0, 0, 0, 0, False, body) for p, body in packed)
        whole = pa.int64()
        kinds = [pa.int32(), pa.int32(), whole, pa.int32(), whole, whole, whole, pa.bool_(), pa.binary()]
        names = [x.split()[0] for x in STRETCHES.split(", ")]
        return pa.table({n: pa.array([x[i] for x in rows], k) for i, (n, k) in enumerate(zip(names, kinds, strict=True))})

    estimated = docs.applyInArrow(sketch, QUESTION).groupBy("part").applyInArrow(_estimated, ANSWER)
    found = docs.cogroup(estimated.groupBy("bucket")).applyInArrow(stretches, STRETCHES)
    gone = found.groupBy("part").applyInArrow(_repeated_strings, GONE)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.cogroup(gone.groupBy("bucket")).applyInArrow(_kept, schema)
