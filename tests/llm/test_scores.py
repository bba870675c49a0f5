"""Language-model scores, license scan and resampling."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, fold, some_documents, words_of
from vorpark.llm import exchange, license_scan, lm_score, resampling


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 20_000])
def test_base_scores(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(exchange, "BUCKET_BYTES", bucket_bytes)
    rows = some_documents()
    tokens = {r[0]: [*words_of(fold(r[1] or "")), None] for r in rows}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 5 == 1 for doc in tokens}
    counts = Counter(t for doc, own in tokens.items() if not held_out[doc] for t in own)
    n, v = sum(counts.values()), len(counts)
    got = lm_score.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        want = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(own), sum(counts[t] > 0 for t in own), n
        )
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.score < 0 and r.bits_per_byte > 0
    # texts that weren't learned from are still far likelier than random bytes
    assert np.mean([r.bits_per_byte for r in got if r.held_out and r.n_tokens > 20]) < 5


def test_word_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    table = rng.integers(0, 50, (lm_score.ORDERS, 2, lm_score.SLOTS)).astype(np.float32)
    weights = rng.random((lm_score.LEVELS**2, lm_score.ORDERS))
    scores = lm_score.word_scores(table, weights, np.arange(256).astype(np.uint8), np.ones(256, np.int64))
    assert math.isclose((10**scores).sum(), 1, rel_tol=1e-5)


def test_fluent_texts_are_likelier_than_shuffled_ones(spark):
    rng = random.Random(5)
    after = {f"w{i}": [f"w{rng.randrange(200)}" for _ in range(3)] for i in range(200)}
    rows = []
    for doc in range(600):
        text = [f"w{rng.randrange(200)}"]
        while len(text) < 60:
            text.append(rng.choice(after[text[-1]]))
        rows += [(doc, " ".join(text))]
        if zlib.crc32(str(doc).encode()) % 5 == 1:
            twin = next(i for i in range(10_000 + 10 * doc, 10**6) if zlib.crc32(str(i).encode()) % 5 == 1)
            rows += [(twin, " ".join(rng.sample(text, len(text))))]
    got = [r for r in lm_score.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out]
    fluent, shuffled = ([r.score for r in got if (r.doc_id < 600) == own] for own in (True, False))
    assert max(shuffled) < min(fluent)
    # what follows a word is one of three: far fewer bits than its place among 200
    assert np.mean(fluent) > 0.6 * np.mean([r.base_score for r in got])


def test_weights_follow_the_predictor_that_is_right_in_a_text():
    guesses = np.tile([[0.5, 0.01, 0.01]], (2000, 1))
    level, trust = np.zeros(2000, np.int64), np.full((32, 3), 1 / 3)
    scores = lm_score.mixed_scores(guesses, level, trust, np.array([0, 1000]), np.array([1000, 1000]))
    assert np.allclose(scores[:1000], scores[1000:])
    assert scores[0] < scores[40] < scores[999] < math.log10(0.5)


def test_answers_are_mixed_by_their_logits():
    guesses, sets, weights = np.array([[0.9, 0.8]]), np.zeros(1, np.int64), np.array([[1.0, 0.5]])
    score = lm_score.mixed_scores(guesses, sets, weights, np.array([0]), np.array([1]))[0]
    # odds of 9 and 4 to the weights' powers
    assert math.isclose(10**score, 18 / 19, rel_tol=1e-5)


def test_probabilities_of_the_words_after_a_word_add_up_to_one():
    rng = np.random.default_rng(2)
    counts, pairs = rng.integers(1, 90, 50).astype(float), rng.integers(0, 4, 50).astype(float)
    halves = lm_score.Halves(counts, int(counts.sum()))
    before, word = np.full(50, 7), np.arange(50)
    guesses, _, _ = lm_score.Followers(halves, before, word, pairs, np.full(50, pairs.sum() + 20)).guesses(word)
    first = np.cumsum(halves.depth) - halves.depth
    odds = (guesses / (1 - guesses)) ** [0.7, 0.4]
    mixed = odds.prod(axis=1) / (1 + odds.prod(axis=1))
    total = np.multiply.reduceat(mixed, first).sum()
    # what is missing is left for words that these texts don't have
    assert 0.95 < total < 1
    # the predictors alone give what they counted
    assert np.allclose(np.multiply.reduceat(guesses[:, 1], first), counts / (counts.sum() + 1), rtol=1e-4)


def test_followers_are_counted_in_every_node_on_the_way_to_a_word():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 60, 80)
    halves = lm_score.Halves(counts.astype(float), int(counts.sum()) + 9)
    pairs = np.unique(rng.integers(0, 12 * 80, 400))
    before, word = pairs // 80, pairs % 80
    often, of_before = rng.integers(1, 7, len(pairs)).astype(float), np.full(len(pairs), 300.0)
    guesses, _, _ = lm_score.Followers(halves, before, word, often, of_before).guesses(np.arange(len(pairs)))
    at = 0
    for first, second in zip(before, word, strict=True):
        own = before == first
        others = (300 - often[own].sum() + 1) / halves.total
        low = [*halves.first[halves.start[second] :][: halves.depth[second]], second]
        size = [*halves.words[halves.start[second] :][: halves.depth[second]], counts[second]]
        upto = np.append(0, np.cumsum(halves.counts))
        high = [np.searchsorted(upto, upto[a] + n) for a, n in zip(low, size, strict=True)]
        seen = [often[own & (word >= a) & (word < b)].sum() + others * n for a, b, n in zip(low, high, size, strict=True)]
        assert np.allclose(guesses[at : at + len(low) - 1, 0], np.divide(seen[1:], seen[:-1]), rtol=1e-4)
        at += len(low) - 1
    assert at == len(guesses)


def test_spelling_is_learned_from_each_known_word_once():
    # two buckets of texts made up for the test; the last text is held out
    texts = [["One two  two", "THREE one"], ["two\tfour é", None, "new one"]]
    rows = []
    for bucket, own in enumerate(texts):
        held_out = [text == "new one" for text in own]
        asked = lm_score.Tokens(pa.table({"text": pa.array(own, pa.string()), "held_out": held_out}), 1)
        every = slice(0, len(asked.keys))
        rows.append((0, bucket, lm_score._planes(asked.keys), lm_score._planes(asked.counts), asked.known_in(every)))
    table = pa.table(dict(zip(("part", "bucket", "keys", "counts", "words"), map(list, zip(*rows, strict=True)), strict=True)))
    lists = [x for x in lm_score._corpus_counts(table)["words"].to_pylist() if x is not None]
    assert len(lists) == 1
    assert sorted(zlib.decompress(lists[0]).decode().split()) == ["four", "one", "three", "two", "é"]


def test_scores_of_no_texts_and_of_a_very_long_one(spark):
    schema = "doc_id long, text string, bucket string, part int, counts int"
    assert lm_score.score_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "many words " * 300_000, "x", 1, 1), (2, "z" * 9000, None, None, None), (2, "z" * 9000, None, None, None)]
    got = lm_score.score_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(1, 600_001), (2, 2), (2, 2)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_phrases_and_notices(spark):
    notice = " ".join(license_scan.NOTICES["mit"].split())
    changed = notice.replace("free of charge,", "").replace("to deal in", "and also to deal gladly in")
    rows = [
        (1, f"Some words. CC-BY, cc by; é all  rights\nReserved {'x ' * 50}"), (2, None), (3, ""), (4, "cc byte acc by"),
        (5, f"{'own words here ' * 40} {notice.upper()} {'and more ' * 40}"), (6, f"/* {changed} */"),
        (7, "permission is hereby granted to go home"), (8, "GENERAL PUBLIC LICENSE"), (None, "cc by"), (8, "GENERAL PUBLIC LICENSE"),
    ]
    rows += [(row[0] + 10_000, row[1]) for row in some_documents()]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for doc, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))
        at = {
            (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        places = [i for i, _ in at]
        want = (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))
        assert tuple(found[doc])[1:6] == want, text
    assert {doc: r.labels for doc, r in found.items() if r.labels} == {
        1: "cc-by,reserved", 5: "mit", 6: "mit", 8: "gpl", None: "cc-by"
    }
    assert found[5].score == 1.0 and 0.6 < found[6].score < 1 and found[7].score == 0


def test_resampling_keeps_documents_like_the_good_ones(spark):
    rng = random.Random(3)
    good, bad = [f"good{i}" for i in range(60)], [f"bad{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(good + bad * (i % 4 == 0), k=80))) for i in range(400)] + [(1000, None), (None, "good1")]
    labels = [(i, int(i % 4 != 0), 0) for i in range(0, 400, 3)] + [(1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in resampling.resample(docs, labels, share=0.75, seed=1).collect()}
    assert len(got) == len(rows) and sum(r.kept for r in got.values()) == round(0.75 * len(rows))
    assert np.mean([got[i].kept == (i % 4 != 0) for i in range(400)]) > 0.98
    assert resampling.resample(docs.limit(0), labels.limit(0)).count() == 0


def test_kth_largest(spark):
    values = [random.Random(i).randint(-(10**12), 10**12) for i in range(300)] + [5, 5, 5, -1, 0]
    rows = spark.createDataFrame([(v,) for v in values], "key long")
    for k in (1, 2, 150, 305):
        assert resampling.smallest_kept(rows, "key", k) == sorted(values, reverse=True)[k - 1]
