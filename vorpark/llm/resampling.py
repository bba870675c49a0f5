"""Choosing documents that look like good ones: importance weights and Gumbel top-k sampling.

Two generative models draw hashed words and word pairs: one fitted to documents labelled
good, one to the whole corpus. A document's weight is the ratio of its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.arrays import Block, blocks, windows, words
from vorpark.llm.frames import id_and_text, store

WORD_FEATURES = 1 << 18
PAIR_FEATURES = 1 << 16
FEATURES = WORD_FEATURES + PAIR_FEATURES
FIT_LABELS = 20_000
SMOOTHING = 0.5


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of neighbours, and which text each belongs to."""
    found = words(block, fold=True)
    pairs, at = windows(found.hash, found.of, 2)
    of = np.repeat(np.arange(block.n), np.diff(found.of))
    single = found.hash % np.uint64(WORD_FEATURES)
    pairs = pairs % np.uint64(PAIR_FEATURES) + np.uint64(WORD_FEATURES)
    return np.concatenate([single, pairs]).astype(np.int64), np.concatenate([of, of[at]])


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of a partition: those of all texts and those of good ones."""
    total = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        is_good = np.array(batch.column("good").fill_null(False).to_pylist(), bool)
        for block in blocks(batch.column("text")):
            feature, of = _features(block)
            good = is_good[block.first + of]
            total[0] += np.bincount(feature, minlength=FEATURES)
            total[1] += np.bincount(feature[good], minlength=FEATURES)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *total[:, seen])], ["feature", "raw", "good"])


def log_ratios(docs: DataFrame, labels: DataFrame, fit_labels: int = FIT_LABELS) -> np.ndarray:
    """Log ratio of each feature's probability in good documents and in all.

    The good model is fitted to at most ``fit_labels`` good documents, chosen by a hash of their
    ids, which bounds the broadcast list; the raw model counts every document.
    """
    good = labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").cast("long").alias("of")).distinct()
    good = good.orderBy(F.xxhash64("of"), "of").limit(fit_labels).withColumn("good", F.lit(True))
    marked = docs.join(F.broadcast(good), F.col("doc_id") == F.col("of"), "left").select("text", "good")
    counts = marked.mapInArrow(_counts, "feature long, raw long, good long")
    counts = counts.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    total = np.full((2, FEATURES), SMOOTHING)
    total[0, counts["feature"]] += counts["raw"]
    total[1, counts["feature"]] += counts["good"]
    share = total / total.sum(1, keepdims=True)
    return np.log(share[1]) - np.log(share[0])


def smallest_kept(scores: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value of a long column, digit by digit from counts of 16 bits each."""
    prefix = 0
    for shift in (48, 32, 16, 0):
        digit = F.shiftrightunsigned(column, shift).bitwiseAND(0xFFFF) if shift < 48 else F.shiftright(column, 48)
        counts = scores.groupBy(digit.alias("digit")).count().orderBy(F.desc("digit")).collect()
        for row in counts:
            if k <= row["count"]:
                break
            k -= row["count"]
        prefix += row["digit"] << shift
        scores = scores.where(digit == row["digit"])
    return prefix


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, n_features, log_weight, gumbel_key, kept``.

    Keeps the ``share`` of documents with the largest sum of log weight and Gumbel noise: a
    sample without replacement in proportion to the weights. By default the share is that
    of good ones among the labelled. The noise depends on seed and doc_id alone; documents
    at the last kept key are all kept. Null and empty texts have weight 1.
    """
    docs = id_and_text(docs)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, labels))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                feature, of = _features(block)
                weight = np.bincount(of, ratios.value[feature], block.n)
                n = np.bincount(of, minlength=block.n)
                ids = batch.column("doc_id").slice(block.first, block.n)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array(weight)], ["doc_id", "n_features", "log_weight"])

    if share is None:
        good = F.avg(F.expr("cast(quality = 1 and toxic = 0 as double)"))
        share = labels.agg(good).first()[0]
        share = 1.0 if share is None else share
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    scores = docs.mapInArrow(weigh, "doc_id long, n_features long, log_weight double")
    scores = store(scores.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))))
    k = round(share * scores.count())
    order = F.round(F.col("gumbel_key") * 1e6).cast("long")
    least = smallest_kept(scores.select(order.alias("key")), "key", k) if k else None
    return scores.withColumn("kept", order >= least if k else F.lit(False))
