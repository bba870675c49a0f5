"""Log probabilities of texts from word counts and from a mix of adaptive predictors.

Each next word is found by yes-or-no questions: first whether the corpus knows it, then which half
of the known words it is in, and so on down to the word. Two predictors guess every answer: what
followed the word before in the corpus, and how often words occur there. Their logits are added up
with weights that depend on how much the first one has seen, and that are refined in each text by
how well each predictor did there so far.

Words that the corpus doesn't know are spelled, bit by bit as well: hashed contexts (the last one,
two or three bytes, the whole word so far, or none) know how often a bit was 0 or 1 behind them,
and their logits are added up with weights chosen by how well the longer ones are known. Spelling
is learned from each known word once, however many texts have it. Counts of words and of pairs of
words grow with the corpus; they stay divided by hash, and each bucket of texts is told its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.arrays import Block, blocks, mix, words
from vorpark.llm.exchange import in_buckets, part_of
from vorpark.llm.frames import store

ORDERS = 5
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
LEVELS = 12
RATE, STEP = 0.02, 4096
FAN_IN = 8
#: A text's own record outweighs the corpus' once it has told about this much.
TRUST = 20
FIRST_ANSWERS = 32
#: Weight sets by what a predictor has seen; the last one is for whether a word is known.
SETS = 24
PAIRS_AT_ONCE, TOKENS_AT_ONCE, VOTES_AT_ONCE = 1 << 14, 1 << 16, 1 << 15
RUN_BYTES = 1 << 17
BLOCK_BYTES = 1 << 19
WORD_END, TEXT_END = 32, 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NODE = np.uint64(0x9E3779B97F4A7C15)
#: The end of a text, which also stands before its first word; sorts behind all words.
_END = np.uint64(2**64 - 1)


def _distinct_words(lists: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and sizes of the distinct words of some word lists, in order of their hashes; each word ends in a space."""
    data = np.frombuffer(b"".join(lists), np.uint8)
    found = words(Block(0, data, np.array([0, len(data)])))
    _, first = np.unique(found.hash, return_index=True)
    sizes = found.end[first] - found.start[first] + 1
    return data[_stretches(found.start[first], sizes)], sizes


def _stretches(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches that begin at ``start``, one after the other."""
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _contexts(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashed context of each byte for every order; none reaches back behind the word's start."""
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(letters)) - start
    out = np.zeros((ORDERS, len(letters)), np.uint64)
    code = letters.astype(np.uint64) + np.uint64(1)
    for order in (1, 2, 3):
        out[order] = out[order - 1] << np.uint64(9)
        before = place >= order
        at = np.flatnonzero(before) - order
        out[order, before] |= code[at]
    up = np.multiply.accumulate(np.full(len(letters) + 1, _NODE))
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mix(code) * up[:-1], out=total[1:])
    down = np.full(len(letters) + 1, np.uint64(pow(int(_NODE), -1, 2**64)))
    down = np.multiply.accumulate(down)
    out[4] = (total[:-1] - total[start]) * down[start]
    return np.stack([mix(out[order], 20 + order) for order in range(ORDERS)])


def _bits(letters: np.ndarray, contexts: np.ndarray):
    """For each of a byte's 8 bits: the bit, and its slot in every predictor's table."""
    for b in range(8):
        node = (np.uint64(1) << np.uint64(b)) | (letters.astype(np.uint64) >> np.uint64(8 - b))
        slots = ((contexts + node * _NODE) * _NODE) >> np.uint64(64 - SLOT_BITS)
        yield (letters >> (7 - b)) & 1, slots.astype(np.int64)


def _in_runs(sizes: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[slice, slice]]:
    """Runs of whole words with about ``run_bytes`` letters, as places of words and of letters.

    Contexts and slots take some hundred bytes a letter; they are only ever there for one run.
    """
    ends = np.cumsum(sizes)
    word = 0
    while word < len(sizes):
        start = ends[word] - sizes[word]
        last = max(word + 1, int(np.searchsorted(ends, start + run_bytes, "right")))
        yield slice(word, last), slice(start, ends[last - 1])
        word = last


def bit_counts(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``[order, bit, slot]``: how many words had a 0 or 1 there."""
    out = np.zeros((ORDERS, 2 * SLOTS), np.int64)
    for some, part in _in_runs(sizes):
        bits = _bits(letters[part], _contexts(letters[part], sizes[some]))
        slots = np.concatenate([(slots + bit * np.int64(SLOTS)).astype(np.int32) for bit, slots in bits], axis=1)
        for order in range(ORDERS):
            out[order] += np.bincount(slots[order], minlength=2 * SLOTS)
    return out.reshape(ORDERS, 2, SLOTS).astype(np.float32)


class Predictors:
    """Logits of all slots, and how much the two longest contexts have seen there, in steps of two."""

    def __init__(self, table: np.ndarray):
        zero, one = table[:, 0], table[:, 1]
        self.logits = np.clip(np.log((one + np.float32(0.02)) / (zero + np.float32(0.02))), -12, 12)
        self.seen = np.minimum(np.log2(zero[3:] + one[3:] + 1), LEVELS - 1).astype(np.int16)

    def __call__(self, slots: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Each predictor's logit for a 1, and the weight set chosen by what the contexts have seen."""
        gate = self.seen[1].take(slots[4]) * np.int16(LEVELS) + self.seen[0].take(slots[3])
        return [logits.take(own) for logits, own in zip(self.logits, slots, strict=True)], gate


def _mixed(logits: list[np.ndarray], gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sum(own * weight.take(gate) for own, weight in zip(logits, weights.T.astype(np.float32), strict=True))


def _without_itself(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``[order, bit * SLOTS + slot]``: the logits, and the weight sets' levels, that a word finds there if it wasn't counted."""
    zero, one = table[:, 0], table[:, 1]
    less = Predictors(np.stack([np.maximum(zero - 1, 0), one], axis=1)), Predictors(np.stack([zero, np.maximum(one - 1, 0)], axis=1))
    return np.concatenate([own.logits for own in less], axis=1), np.concatenate([own.seen for own in less], axis=1)


def fit_weights(without: tuple[np.ndarray, np.ndarray], letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Learn mixing weights online from distinct words, in order of their hashes, each unknown to the tables when it comes."""
    tables, seen_there = without
    weights = np.full((LEVELS * LEVELS, ORDERS), 1 / ORDERS)
    for some, part in _in_runs(sizes, STEP):
        for bit, slots in _bits(letters[part], _contexts(letters[part], sizes[some])):
            slots += bit * np.int64(SLOTS)
            logits = [table.take(own) for table, own in zip(tables, slots, strict=True)]
            gate = (seen_there[1].take(slots[4]) * np.int16(LEVELS) + seen_there[0].take(slots[3])).astype(np.int64)
            error = bit - 1 / (1 + np.exp(-_mixed(logits, gate, weights)))
            seen = np.bincount(gate, minlength=len(weights))
            for o in range(ORDERS):
                weights[:, o] += RATE * np.bincount(gate, error * logits[o], len(weights)) / np.maximum(seen, 8)
    return weights


def word_scores(table: np.ndarray, weights: np.ndarray, letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each word, its end included."""
    total, predict = np.zeros(len(letters)), Predictors(table)
    for some, part in _in_runs(sizes):
        for bit, slots in _bits(letters[part], _contexts(letters[part], sizes[some])):
            mixed = np.clip(_mixed(*predict(slots), weights), -60, 60)
            total[part] -= np.log1p(np.exp(np.where(bit == 1, -mixed, mixed)))
    return np.add.reduceat(total, np.cumsum(sizes) - sizes) / np.log(10)


def _training(own: pa.Table | pa.RecordBatch) -> np.ndarray:
    return ~np.array(own["held_out"].to_pylist(), bool)


def _known_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letters and sizes of each packed list of words, with an end of text behind them.

    Each word comes once: the next new word is more like all words than like the common ones.
    """
    for packed in (x for batch in batches for x in batch["words"] if x.is_valid):
        letters = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint8)
        ends = np.flatnonzero(letters == WORD_END) + 1
        yield np.append(letters, np.uint8(TEXT_END)), np.append(np.diff(ends, prepend=0), 1)


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((ORDERS, 2, SLOTS), np.float32)
    for own in _known_words(batches):
        total += bit_counts(*own)
    yield pa.RecordBatch.from_pydict({"counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})


def _summed(tables: pa.Table) -> pa.Table:
    total = np.zeros(ORDERS * 2 * SLOTS, np.float32)
    for counts in tables["counts"]:
        total += np.frombuffer(zlib.decompress(counts.as_buffer()), np.float32)
    packed = zlib.compress(total.tobytes(), 1)
    return pa.table({"node": pa.array([tables["node"][0].as_py()], pa.int32()), "counts": pa.array([packed], pa.binary())})


def spelling_tables(known: DataFrame) -> np.ndarray:
    """Bit counts over all known words, added up in a tree of tasks.

    Their size is fixed: they spell words that the corpus doesn't know, from a few letters each time.
    """
    nodes = store(known.mapInArrow(_tables, "counts binary").withColumn("node", F.spark_partition_id()))
    n = (nodes.agg(F.max("node")).first()[0] or 0) + 1
    while True:
        n = -(-n // FAN_IN)
        nodes = nodes.withColumn("node", F.expr(f"cast(node % {n} as int)")).groupBy("node")
        nodes = nodes.applyInArrow(_summed, "node int, counts binary")
        if n == 1:
            break
    found = nodes.first()
    if found is None:
        return np.zeros((ORDERS, 2, SLOTS), np.float32)
    return np.frombuffer(zlib.decompress(found["counts"]), np.float32).reshape(ORDERS, 2, SLOTS)


def spelling_weights(known: DataFrame, table: Broadcast) -> np.ndarray:
    """Mixing weights learned from every list of known words, averaged by the letters they saw."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, letters, without = np.zeros((LEVELS * LEVELS, ORDERS)), 0, _without_itself(table.value)
        for own, sizes in _known_words(batches):
            total += fit_weights(without, own, sizes) * len(own)
            letters += len(own)
        rows = {"gate": np.arange(total.size, dtype=np.int32), "weight": total.ravel(), "letters": np.full(total.size, letters)}
        yield pa.RecordBatch.from_pydict(rows)

    fitted = known.mapInArrow(fit, "gate int, weight double, letters long").groupBy("gate")
    weights = np.full(LEVELS * LEVELS * ORDERS, 1 / ORDERS)
    for gate, weight in fitted.agg(F.try_divide(F.sum("weight"), F.sum("letters"))).collect():
        weights[gate] = weights[gate] if weight is None else weight
    return weights.reshape(-1, ORDERS)


class Tokens:
    """A bucket's words and text ends in order, and what it asks of the corpus: its distinct words and pairs.

    Keys of words are odd; those of pairs end in 16 zero bits, which pack well.
    """

    def __init__(self, own: pa.Table, parts: int):
        tokens, begins, lengths, sizes, n_bytes, data, read = [], [], [], [], [], [], 0
        for block in blocks(own["text"], BLOCK_BYTES):
            found = words(block, fold=True)
            n, length = np.diff(found.of), found.end - found.start
            place = np.arange(len(length)) + np.repeat(np.arange(block.n), n)
            for out, values, end in (
                (tokens, found.hash | np.uint64(1), _END), (begins, (found.start + read).astype(np.int32), 0), (lengths, length.astype(np.int32), 0)
            ):
                out.append(np.full(len(length) + block.n, end, values.dtype))
                out[-1][place] = values
            sizes.append(n + 1)
            n_bytes.append(np.diff(np.append(0, np.cumsum(length + 1))[found.of]) + 1)
            data.append(block.data)
            read += len(block.data)
        every, self.sizes, self.n_bytes = (np.concatenate(x) for x in (tokens, sizes, n_bytes))
        self._data = np.concatenate([*data, np.zeros(1, np.uint8)])
        del tokens, found, place
        self.start = np.cumsum(self.sizes) - self.sizes
        self.training = np.repeat(_training(own), self.sizes)
        before = np.roll(every, 1)
        before[self.start] = _END
        pairs = mix(mix(before, 3) + every, 4) & np.uint64(2**64 - 2**16)
        del before
        self.words, self.word, counts = self._distinct(every)
        del every
        some = np.empty(len(self.words), np.int64)
        some[self.word] = np.arange(len(self.word))
        self._begin, self._length = np.concatenate(begins)[some], np.concatenate(lengths)[some]
        del begins, lengths
        keys, self.pair, of_pairs = self._distinct(pairs)
        del pairs
        self.before = np.roll(self.word, 1)
        self.before[self.start] = len(self.words) - 1
        keys, counts = np.concatenate([self.words, keys]), np.concatenate([counts, of_pairs])
        part = part_of(keys, parts)
        self.order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
        self.keys, self.part, self.counts = keys[self.order], part[self.order], counts[self.order]

    def spelling(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-cased letters and sizes of some distinct words, given by their places; each ends in a mark."""
        sizes = self._length[some].astype(np.int64) + 1
        letters = _LOWER[self._data[_stretches(self._begin[some], sizes)]]
        letters[np.cumsum(sizes) - 1] = np.where(self.words[some] == _END, TEXT_END, WORD_END)
        return letters, sizes

    def known_in(self, own: slice) -> bytes:
        """Words of training texts among some of the keys, packed."""
        some = self.order[own][self.counts[own] > 0]
        some = some[some < len(self.words) - 1]
        return zlib.compress(self.spelling(some)[0].tobytes(), 1)

    def _distinct(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct values, each token's place among them, and how often training texts have them."""
        known, which = np.unique(values, return_inverse=True)
        return known, which.astype(np.int32), np.bincount(which[self.training], minlength=len(known)).astype(np.uint64)

    def answered(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of the distinct words and of the distinct pairs."""
        own = np.empty(len(self.order))
        own[self.order] = counts
        return own[: len(self.words)], own[len(self.words) :]

    def forget_questions(self) -> None:
        """Free what was only needed to ask, and to spell words."""
        del self.keys, self.part, self.counts, self.order, self._data, self._begin, self._length


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: most planes of sorted or small numbers compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _corpus_counts(rows: pa.Table) -> pa.Table:
    """Add up one part's counts and answer each bucket for its own keys, in their order; list the known words once."""
    keys = [_from_planes(x.as_buffer()) for x in rows["keys"]]
    known, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, np.concatenate([_from_planes(x.as_buffer()) for x in rows["counts"]]), len(known))
    ends = np.cumsum([len(own) for own in keys])
    answers = [_planes(totals[which[end - len(own) : end]]) for own, end in zip(keys, ends, strict=True)]
    of_words, n = totals[known & np.uint64(1) == 1], len(keys)
    letters, _ = _distinct_words(zlib.decompress(x.as_buffer()) for x in rows["words"])
    return pa.table(
        {
            "part": rows["part"], "bucket": rows["bucket"], "counts": pa.array(answers, pa.binary()),
            "known": pa.array([int(np.count_nonzero(of_words))] * n, pa.int64()),
            "tokens": pa.array([int(of_words.sum())] * n, pa.int64()),
            "words": pa.array([zlib.compress(letters.tobytes(), 1)] + [None] * (n - 1), pa.binary()),
        }
    )


class Halves:
    """A bucket's known words, in order, as leaves of a tree that halves their occurrences at each step.

    One more leaf stands for all words of the corpus that the bucket doesn't have. The nodes on
    the way to leaf ``i``, from the root on, lie from ``start[i]`` on: the first leaf and the
    occurrences of each.
    """

    def __init__(self, counts: np.ndarray, tokens: int):
        n = len(counts) + 1
        self.counts = np.append(counts, max(tokens - counts.sum(), 0) + 1)
        upto = np.append(0, np.cumsum(self.counts))
        self.total = upto[-1]
        depth, levels = np.zeros(n, np.int64), []
        low, high = np.zeros(min(n - 1, 1), np.int64), np.full(min(n - 1, 1), n)
        while len(low):
            levels.append((low, high))
            middle = np.clip(np.searchsorted(upto, (upto[low] + upto[high]) / 2), low + 1, high - 1)
            low, high = np.stack([low, middle], axis=1).ravel(), np.stack([middle, high], axis=1).ravel()
            more = high - low > 1
            depth[low[~more]] = len(levels)
            low, high = low[more], high[more]
        self.depth, self.start = depth[:-1], np.cumsum(depth) - depth
        self.first, self.words = np.empty(depth.sum(), np.int32), np.empty(depth.sum(), np.float32)
        for step, (low, high) in enumerate(levels):
            at = self.start[_stretches(low, high - low)] + step
            self.first[at] = np.repeat(low, high - low)
            self.words[at] = np.repeat(upto[high] - upto[low], high - low)


def _behind(values: np.ndarray, last: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each value's next one; ``last`` follows those at ``ends``."""
    out = np.empty_like(values)
    out[:-1] = values[1:]
    out[ends] = last
    return out


class Followers:
    """What followed each word in the corpus, for the pairs of a bucket, sorted by first and second word.

    Followers that the bucket doesn't have are taken to be spread like words in general.
    """

    def __init__(self, halves: Halves, before: np.ndarray, word: np.ndarray, counts: np.ndarray, of_before: np.ndarray):
        self.halves, self.before, self.word, self.counts = halves, before, word, counts
        #: Where the pairs of each first word begin, and the end of the last ones.
        self.groups = np.append(np.flatnonzero(np.diff(before, prepend=-1)), len(before))
        followed = np.diff(np.append(0, np.cumsum(counts))[self.groups])
        self.others = np.maximum(of_before - np.repeat(followed, np.diff(self.groups)), 0) + 1

    def _followed(self, pairs: np.ndarray, depth: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often the first word was followed by any word of each node on the way to the second one."""
        before, start, counts = self.before[pairs], self.halves.start[self.word[pairs]], self.counts[pairs].astype(np.float32)
        out, step = np.repeat(counts, depth), 0
        going = np.arange(len(pairs))
        while len(going):
            node, own = self.halves.first[start + step], np.ones(len(going), bool)
            own[1:] = (node[1:] != node[:-1]) | (before[1:] != before[:-1])
            first = np.flatnonzero(own)
            n = np.diff(first, append=len(going))
            out[at[going] + step] = np.repeat(np.add.reduceat(counts, first), n)
            step += 1
            # a pair that is alone in its node stays so
            more = np.flatnonzero(np.repeat(n > 1, n) & (depth[going] > step))
            going, before, start, counts = going[more], before[more], start[more], counts[more]
        return out

    def guesses(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both predictors' probabilities of the right answers to each pair's questions, and their weight sets.

        The second array has what they would be had the pair occurred once less. ``pairs`` are
        all those of some first words, in order.
        """
        halves, word = self.halves, self.word[pairs]
        depth = halves.depth[word]
        ends = np.cumsum(depth)
        followed = self._followed(pairs, depth, ends - depth)
        words = halves.words.take(_stretches(halves.start[word], depth))
        others = np.repeat((self.others[pairs] / halves.total).astype(np.float32), depth)
        own = _behind(words, halves.counts[word], ends - 1)
        found, among = _behind(followed, self.counts[pairs], ends - 1) + others * own, followed + others * words
        out, less = (np.empty((2, len(words)), np.float32).T for _ in range(2))
        out[:, 0], out[:, 1] = found / among, own / words
        others += 1
        less[:, 0] = (found - others) / np.maximum(among - others, 1e-9)
        less[:, 1] = (own - 1) / np.maximum(words - 1, 1)
        return out, less, np.minimum(np.log2(followed + 1), SETS - 2).astype(np.int8)


def _logits(guesses: np.ndarray) -> np.ndarray:
    guesses = np.clip(guesses, 1e-6, 1 - 1e-6)
    return np.log(guesses / (1 - guesses))


class Trust:
    """Weights of the predictors' logits in each set, learned online from right answers' guesses."""

    def __init__(self):
        self.weights = np.full((SETS, 2), 0.5)
        self._bend = np.tile(np.eye(2) * TRUST, (SETS, 1, 1))

    def learn(self, guesses: np.ndarray, sets: np.ndarray, often: np.ndarray) -> None:
        logits, sets = [_logits(own) for own in guesses.T], sets.astype(np.int64)
        right = 1 / (1 + np.exp(-sum(weight.take(sets) * own for weight, own in zip(self.weights.T.astype(np.float32), logits, strict=True))))
        slope = often * (1 - right)
        bend = slope * right
        slopes = np.stack([np.bincount(sets, slope * own, SETS) for own in logits], axis=1)
        for i, j in ((0, 0), (0, 1), (1, 1)):
            self._bend[:, i, j] += np.bincount(sets, bend * logits[i] * logits[j], SETS)
            self._bend[:, j, i] = self._bend[:, i, j]
        self.weights = np.clip(self.weights + np.linalg.solve(self._bend, slopes[:, :, None])[:, :, 0], 0.01, 2)


def _votes(guesses: np.ndarray, level: np.ndarray, trust: np.ndarray) -> list[np.ndarray]:
    """Each predictor's logits times its weight there."""
    return [weight.take(level) * _logits(own) for weight, own in zip(trust.T.astype(np.float32), guesses.T, strict=True)]


def _adapted_scores(votes: list[np.ndarray], start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each right answer, given those before it in its text.

    All texts advance together, in runs that double in length. After each one, a text's weights
    follow how much each predictor's logits helped there.
    """
    out, push = np.zeros(len(votes[0]), np.float32), np.zeros((len(votes), len(sizes)), np.float32)
    done, until = 0, FIRST_ANSWERS
    while (going := np.flatnonzero(sizes > done)).size:
        n = np.minimum(sizes[going], until) - done
        first = np.cumsum(n) - n
        at = _stretches(start[going] + done, n)
        own = [vote.take(at) for vote in votes]
        for vote, factor in zip(own, push, strict=True):
            vote *= np.repeat(np.exp(factor[going]), n)
        against = np.exp(-sum(own))
        out[at] = np.log1p(against)
        wrong = against / (1 + against)
        unsure = wrong * (1 - wrong)
        for vote, factor in zip(own, push, strict=True):
            slope, bend = np.add.reduceat(wrong * vote, first), np.add.reduceat(unsure * vote * vote, first)
            factor[going] = np.clip(factor[going] + slope / (bend + TRUST), -3, 1)
        done, until = until, 2 * until
    return out / -np.log(10)


def mixed_scores(guesses: np.ndarray, level: np.ndarray, trust: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each right answer, from the predictors' guesses and their weights in each set."""
    return _adapted_scores(_votes(guesses, level, trust), start, sizes)


def _known_or_new(asked: Tokens, of_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a new word after each word, by how often that one occurs, and after any word.

    A training word that occurs once was new when it came.
    """
    level = np.log2(of_words + 1).astype(np.int64)
    before, new = level[asked.before[asked.training]], of_words[asked.word[asked.training]] == 1
    came, were_new = np.bincount(before, minlength=64), np.bincount(before, new, 64)
    usual = (were_new.sum() + 0.5) / (came.sum() + 1)
    return ((were_new + usual) / (came + 1))[level], np.full(len(level), usual)


def text_answers(asked: Tokens, of_words: np.ndarray, of_pairs: np.ndarray, tokens: int) -> np.ndarray:
    """Log10 probability of each text's questions: all of its words, but for the spelling of new ones."""
    before, word = np.empty(len(of_pairs), np.int32), np.empty(len(of_pairs), np.int32)
    before[asked.pair], word[asked.pair] = asked.before, asked.word
    often = np.bincount(asked.pair[asked.training], minlength=len(of_pairs))
    known = of_words > 0
    leaf = np.cumsum(known) - 1
    halves = Halves(of_words[known], tokens)
    use = np.flatnonzero(known[word])
    use = use[np.argsort(before[use] * np.int64(len(known)) + leaf[word[use]])]
    followers = Followers(halves, before[use], leaf[word[use]], of_pairs[use], of_words[before[use]])

    # questions of the tree lie in the order of ``use``; behind them, one for each pair asks whether its word is known
    depth, start = np.zeros(len(of_pairs), np.int64), np.zeros(len(of_pairs), np.int64)
    depth[use] = halves.depth[followers.word]
    start[use] = np.cumsum(depth[use]) - depth[use]
    n = depth.sum()
    guesses, sets = np.empty((2, n + len(depth)), np.float32).T, np.full(n + len(depth), SETS - 1, np.int8)
    for column, new in enumerate(_known_or_new(asked, of_words)):
        guesses[n:, column] = np.where(known[word], 1 - new[before], new[before])

    # a word that occurs once would be new without itself
    often = np.where(of_words[word] > 1, often, 0)[use].astype(np.float32)
    trust, first = Trust(), 0
    while first < len(use):
        last = followers.groups[np.searchsorted(followers.groups, min(first + PAIRS_AT_ONCE, len(use)))]
        own = use[first:last]
        place = slice(start[own[0]], start[own[-1]] + depth[own[-1]])
        guesses[place], less, sets[place] = followers.guesses(np.arange(first, last))
        trust.learn(less, sets[place], np.repeat(often[first:last], depth[own]))
        first = last
    del followers, halves, before, word, use, often
    for first in range(0, len(sets), VOTES_AT_ONCE):
        place = slice(first, first + VOTES_AT_ONCE)
        guesses[place, 0], guesses[place, 1] = _votes(guesses[place], sets[place], trust.weights)
    del sets

    out = np.empty(len(asked.sizes))
    ends = np.cumsum(asked.sizes)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(ends, asked.start[first] + TOKENS_AT_ONCE, "right")))
        pair = asked.pair[asked.start[first] : ends[last - 1]]
        sizes = depth[pair] + 1
        at = _stretches(start[pair] - 1, sizes)
        at[np.cumsum(sizes) - sizes] = n + pair
        of_text = np.add.reduceat(sizes, asked.start[first:last] - asked.start[first])
        begin = np.cumsum(of_text) - of_text
        out[first:last] = np.add.reduceat(_adapted_scores([own.take(at) for own in guesses.T], begin, of_text), begin, dtype=float)
        first = last
    return out


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document with its base score and the mixed model's, both log10 probabilities.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``. Documents whose ``crc32(doc_id) % 5`` is 1 are held out: nothing is
    learned from them. Tokens are lower-cased words and one end per text, so a null or empty
    text has one token. The base score smooths word counts by one half. Equal rows are scored,
    and learned from, as often as they come; a null id is never held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs, parts = in_buckets(docs, finer=1)
    by_bucket = docs.withColumn("held_out", held_out).groupBy("bucket")

    def questions(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        asked = Tokens(own, parts)
        ends = np.searchsorted(asked.part, np.arange(parts + 1, dtype=np.uint64))
        some = [(p, slice(ends[p], ends[p + 1])) for p in range(parts) if ends[p] < ends[p + 1]]
        return pa.table(
            {
                "part": pa.array([p for p, _ in some], pa.int32()),
                "bucket": pa.array([key[0].as_py()] * len(some), pa.int32()),
                "keys": pa.array([_planes(asked.keys[own]) for _, own in some], pa.binary()),
                "counts": pa.array([_planes(asked.counts[own]) for _, own in some], pa.binary()),
                "words": pa.array([asked.known_in(own) for _, own in some], pa.binary()),
            }
        )

    counted = by_bucket.applyInArrow(questions, "part int, bucket int, keys binary, counts binary, words binary").groupBy("part")
    counted = store(counted.applyInArrow(_corpus_counts, "part int, bucket int, counts binary, known long, tokens long, words binary"))
    sums = counted.groupBy("part").agg(F.first("known").alias("known"), F.first("tokens").alias("tokens"))
    known, tokens = (x or 0 for x in sums.agg(F.sum("known"), F.sum("tokens")).first())
    lists = counted.where("words is not null").select("words")
    table = docs.sparkSession.sparkContext.broadcast(spelling_tables(lists))
    weights = spelling_weights(lists, table)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        asked = Tokens(own, parts)
        counts = [_from_planes(x.as_buffer()) for x in answers.sort_by("part")["counts"]]
        words_known, pairs_known = asked.answered(np.concatenate(counts))
        spelled = np.zeros(len(words_known))
        new = words_known == 0
        if new.any():
            spelled[new] = word_scores(table.value, weights, *asked.spelling(np.flatnonzero(new)))

        base = np.log10((words_known + 0.5) / (tokens + 0.5 * (known + 1)))[asked.word]
        asked.forget_questions()
        base, mixed, n_known = (np.add.reduceat(x, asked.start) for x in (base, spelled[asked.word], (~new).astype(np.int64)[asked.word]))
        mixed += text_answers(asked, words_known, pairs_known, tokens)
        return pa.table(
            {
                "doc_id": own["doc_id"], "held_out": own["held_out"], "n_tokens": asked.sizes, "n_known": n_known,
                "train_tokens": np.full(len(base), tokens, np.int64), "base_score": base, "score": mixed,
                "bits_per_byte": -mixed / np.log10(2) / asked.n_bytes,
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, bits_per_byte double"
    )
    return by_bucket.cogroup(counted.select("bucket", "part", "counts").groupBy("bucket")).applyInArrow(score, schema)
