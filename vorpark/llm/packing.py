"""Packing tokenised documents into training sequences: best fit, then swaps between open bins."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.frames import id_and_text, store

LENGTH = 2048
GROUP_PIECES = 50_000
CACHED_PARTS = 600_000
CHARS_AT_ONCE = 1 << 19
ENCODED_AT_ONCE = 4096
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
GIVERS = 16
EXCHANGES = 2000


class TextIds:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A byte-level BPE vocabulary encodes ``" word"`` alike wherever it stands, so ids are kept
    by the parts between single spaces. Runs of white space that such a cut would divide
    go to the tokenizer as whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.divided = regex.compile(r"\s \s|\s \Z")
        vocabulary = self.encoder.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of some texts; the tokenizer's own results take much room, so there are never many."""
        ids = []
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            found = self.encoder.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False)
            ids += [np.array(x.ids, "<u4").tobytes() for x in found]
        return ids

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of parts with the space before each, many in one text: only a part's first id starts with a space."""
        ids = []
        for at in range(0, len(parts), ENCODED_AT_ONCE):
            own = parts[at : at + ENCODED_AT_ONCE]
            found = self.encoder.encode_batch_fast([" " + " ".join(own)], add_special_tokens=False)[0]
            found = np.array(found.ids, "<u4")
            cut = [*(4 * np.flatnonzero(self.spaced[found])).tolist(), 4 * len(found)]
            found = found.tobytes()
            ids += [found[i:j] for i, j in zip(cut, cut[1:], strict=False)]
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; all parts that are new to the tokenizer go to it at once."""
        whole = [i for i, text in enumerate(texts) if self.divided.search(text)]
        split = [text.split(" ") for text in texts]
        for i in whole:
            split[i] = [texts[i]]
        first = self.encode([own.pop(0) for own in split])
        known = self.known
        new = [part for part in set().union(*split) if part not in known]
        plain = [part for part in new if part and part == part.strip()]
        edged = [part for part in new if not part or part != part.strip()]
        room = len(known) < CACHED_PARTS  # common parts are met early
        known.update(zip(plain, self.encode_parts(plain), strict=True))
        known.update(zip(edged, self.encode([" " + part for part in edged]), strict=True))
        found = [ids + b"".join(map(known.__getitem__, own)) for ids, own in zip(first, split, strict=True)]
        if not room:
            for part in new:
                del known[part]
        return found


@lru_cache(maxsize=1)
def text_ids(path: str) -> TextIds:
    """The encoder of this worker process: later tasks find the words that earlier ones met."""
    return TextIds(path)


def _some_at_once(texts: Iterable[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``CHARS_AT_ONCE`` characters, so that their parts stay few."""
    own, size = [], 0
    for text in texts:
        own.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield own
            own, size = [], 0
    if own:
        yield own


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's ids with ``end_id`` behind them.

    Only longer documents are cut; then all pieces but the first are full.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = text_ids(tokenizer)
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch.column("text"))
            found = (ids for some in _some_at_once(texts) for ids in ids_of(some))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                ids += end
                n, start = len(ids) // 4, 0
                stop = (n - 1) % length + 1
                for piece in range(-(-n // length)):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + length
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs).mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Largest pieces first, each into the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]
    has = 0  # bit r: a bin with room r is open
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = has >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[left].pop()
            if not open_bins[left]:
                has &= ~(1 << left)
        else:
            left, at = room, len(bins)
            bins.append([])
        bins[at].append(item)
        if left > size:
            open_bins[left - size].append(at)
            has |= 1 << (left - size)
    return bins


def _best_exchange(sizes: np.ndarray, bins: list[list[int]], fill: np.ndarray, giver: int, room: int):
    """What ``giver`` can pass on to a fuller bin: ``(tokens, pieces given, taker, piece returned)``."""
    takers = np.flatnonzero((fill < room) & (fill >= fill[giver]))
    back = [(b, i) for b in takers.tolist() if b != giver for i in (-1, *bins[b])]
    if not back:
        return 0, (), -1, -1
    own = np.array([b for b, _ in back])
    size_back = np.array([0 if i < 0 else sizes[i] for _, i in back], np.int64)
    mine, best = bins[giver], (0, (), -1, -1)
    for offer in [(i,) for i in mine] + [(i, j) for n, i in enumerate(mine) for j in mine[:n]]:
        gain = int(sizes[list(offer)].sum()) - size_back
        gain = np.where(gain <= room - fill[own], gain, 0)
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (int(gain[at]), offer, *back[at])
    return best


def swap_search(sizes: np.ndarray, bins: list[list[int]], room: int) -> list[list[int]]:
    """Empty bins by moves and swaps that raise the sum of squared fills.

    An open bin gives to a fuller one: a piece for none, for a smaller one, or two pieces for
    one. The emptiest of the ``GIVERS`` emptiest bins that can give does so, until no more
    bins can be saved, nothing fits, or ``EXCHANGES`` were made.
    """
    fill = np.array([sizes[b].sum() for b in bins], np.int64)
    least = -(-int(fill.sum()) // room)
    for _ in range(EXCHANGES):
        if np.count_nonzero(fill) <= least:
            break
        for giver in np.argsort(np.where(fill > 0, fill, room + 1), kind="stable")[:GIVERS].tolist():
            moved, offer, taker, returned = _best_exchange(sizes, bins, fill, giver, room)
            if moved:
                break
        else:
            break
        bins[giver] = [i for i in bins[giver] if i not in offer] + ([returned] if returned >= 0 else [])
        bins[taker] = [i for i in bins[taker] if i != returned] + list(offer)
        fill[giver] -= moved
        fill[taker] += moved
    return [b for b in bins if b]


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, each packed by one task:
    a group leaves at most a few bins open, whatever the size of the corpus.
    """
    pieces = store(pieces)
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sizes = table["length"].to_numpy()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for at, items in enumerate(swap_search(sizes, best_fit(sizes, length), length)):
            sequence[items] = at * groups + key[0].as_py()
            offset[items] = np.cumsum(sizes[items]) - sizes[items]
        table = table.drop_columns(["packed_with"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("packed_with", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("packed_with").applyInArrow(packed, schema)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece of every document, placed in as few sequences of ``LENGTH`` tokens as can be found.

    ``tokenizer`` is the path of a byte-level BPE vocabulary. A null or empty text is the end
    id alone. Equal rows are packed as often as they come.
    """
    return pack(token_pieces(docs, tokenizer))
