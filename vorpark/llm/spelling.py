"""Spelling variants: words one edit apart, found by pivotal grams.

One edit destroys at most one of two bigrams that don't overlap. So of a word's two pivots,
one is still in a word that is one edit away, at most one place further left or right. Pivots
are chosen among the word's rarest bigrams, its prefix; of two near words, the one whose prefix
ends with the rarer bigram has a pivot in the other's prefix. Only words that meet that way
are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.frames import id_and_text, store

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One occurrence in so many loses a letter.
DAMAGE = 199
#: A bigram further left in the frequency order may fill the prefix: two pivots need three places.
PREFIX = 3
PIVOTS = 2
#: Length of the other word minus the own one, and how far a surviving bigram moves then.
SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))
GRAMS = pa.schema([("word", pa.string()), ("size", pa.int32()), ("last", pa.int32()), ("gram", pa.int32()),
                   ("place", pa.int32()), ("pivot", pa.bool_())])


def damaged_words(docs: DataFrame) -> DataFrame:
    """``word`` for every run of letters, lower-cased; where a checksum says so, a letter is missing.

    The checksum is taken of the document's id and the run, so about one occurrence in ``DAMAGE``
    is misspelt, and all occurrences in one document alike. Null texts have no words.
    """
    runs = id_and_text(docs).select(
        "doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))).alias("run"))
    code = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    runs = runs.withColumn("code", code)
    at = F.pmod("code", F.char_length("run")).cast("int")
    without = F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.char_length("run")))
    return runs.select(F.when(F.col("code") % DAMAGE == 0, without).otherwise(F.col("run")).alias("word"))


def prefix_of(word: str, rarity: dict[str, int]) -> list[tuple[int, int]]:
    """``(rank, place)`` of the rarest bigrams; the last one's other places too, so that ties aren't cut."""
    grams = sorted((rarity[word[i : i + 2]], i) for i in range(len(word) - 1))
    return [gram for gram in grams if gram[0] <= grams[min(PREFIX, len(grams)) - 1][0]]


def pivots_of(prefix: list[tuple[int, int]], cost: list[int]) -> list[tuple[int, int]]:
    """The cheapest ``PIVOTS`` bigrams that don't overlap, by dynamic programming over their places.

    ``best[k]`` is the cheapest choice of ``k`` bigrams that ends before the current place.
    """
    best: list[tuple[int, list]] = [(0, [])] + [(1 << 62, [])] * PIVOTS
    ended = [best]
    grams = sorted(prefix, key=lambda gram: gram[1])
    for i, (rank, place) in enumerate(grams):
        free = i - (i > 0 and grams[i - 1][1] == place - 1)
        best = [ended[i][0]] + [
            min(ended[i][k], (ended[free][k - 1][0] + cost[rank], [*ended[free][k - 1][1], (rank, place)]))
            for k in range(1, PIVOTS + 1)
        ]
        ended.append(best)
    return best[PIVOTS][1]


def _gram_counts(words: DataFrame) -> list[tuple[str, int]]:
    """How many words each bigram stands in, rarest first; letters bound it to about 8,000 rows."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select(F.explode(F.array_distinct(F.transform(places, lambda i: F.col("word").substr(i, F.lit(2))))).alias("gram"))
    return sorted((tuple(row) for row in grams.groupBy("gram").count().collect()), key=lambda row: (row[1], row[0]))


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, other)`` for each two of the distinct ``words`` that are one edit apart, in both directions.

    Words have at least four letters, so that two of their bigrams don't overlap.
    """
    counts = _gram_counts(words)
    rarity, cost = {gram: rank for rank, (gram, _) in enumerate(counts)}, [n for _, n in counts]

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                prefix = prefix_of(word, rarity)
                pivots = set(pivots_of(prefix, cost))
                rows += [(word, len(word), prefix[-1][0], *gram, gram in pivots) for gram in prefix]
            if rows:
                columns = zip(GRAMS.types, zip(*rows, strict=True), strict=True)
                yield pa.record_batch([pa.array(own, kind) for kind, own in columns], schema=GRAMS)

    posted = store(words.select("word").mapInArrow(grams, "word string, size int, last int, gram int, place int, pivot boolean"))
    shifts = F.array(*[F.struct(F.lit(n).alias("size"), F.lit(at).alias("place")) for n, at in SHIFTS])
    sought = posted.where("pivot").select("word", "last", "gram", "size", "place", F.explode(shifts).alias("by"))
    sought = sought.select(
        F.col("word").alias("other"), F.col("last").alias("other_last"), "gram",
        (F.col("size") + F.col("by.size")).alias("size"), (F.col("place") + F.col("by.place")).alias("place"))
    close = F.levenshtein("word", "other", 1) == 1
    met = posted.join(sought, ["gram", "size", "place"]).where((F.col("other_last") <= F.col("last")) & close)
    pairs = met.select("word", "other")
    return pairs.union(pairs.select("other", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms ends. Every step doubles what one lookup skips.

    Counts grow along a chain by a factor, so chains are short and have no circles.
    """
    roots = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Group spelling variants of the given occurrences (``word``, one row each).

    Words are the distinct ones of at least ``least_length`` letters (4 or more) that occur at least
    ``least_count`` times. Two are near when one inserted, deleted or replaced letter turns one into
    the other. A word's ``form`` is its near word that occurs most often (ties: the smallest), if
    that is at least ``factor`` times as often as the word. Returns ``word, form, root, n, n_near,
    form_n``; ``root`` ends the chain of forms and is the word itself where it has none. Null words
    don't count; an empty table gives no rows.
    """
    if least_length <= PREFIX:
        raise ValueError(f"words need more than {PREFIX} letters")
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = store(counted.where(F.col("n") >= least_count))
    other = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_pairs(counted).join(other, "other").groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    found = counted.join(near, "word", "left")
    formed = -F.col("best.less") >= factor * F.col("n")
    found = store(found.select(
        "word", F.when(formed, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
