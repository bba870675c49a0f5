"""Repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, some_documents, words_of
from vorpark.llm import bwt, exchange, substring_dedup, suffix_dedup


def passages(seed: int = 5) -> list[tuple]:
    """The documents of the other tests, and some that share passages of 30 to 80 words."""
    rng = random.Random(seed)
    rows = some_documents(80, seed)
    shared = [rng.choices(words_of(rows[20][1]), k=n) for n in (30, 34, 35, 36, 80)]
    for i in range(40):
        own = [f"own{i}x{k}" for k in range(50)]
        part = rng.choice(shared)
        at = rng.randint(0, 50)
        text = own[:at] + part[rng.choice([0, 0, 1]) :] + own[at:] + (part if i % 9 == 0 else [])
        rows.append((5000 - i, rng.choice([" ", "\n", "  "]).join(text), *[None] * 6))
    return rows


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 20_000])
def test_words_in_repeated_windows_go(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(exchange, "BUCKET_BYTES", bucket_bytes)
    rows = passages()
    found = Counter(tuple(w[i : i + 35]) for w in (words_of(r[1]) for r in rows) for i in range(len(w) - 34))
    want = set()
    for doc, text, *_ in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - 34) if found[tuple(words[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.add((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_no_documents(spark):
    assert substring_dedup.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def without_earlier_strings(rows: list[tuple]) -> set[tuple]:
    seen, want = set(), set()
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        want.add((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return want


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 20_000])
def test_bytes_of_earlier_strings_go(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(exchange, "BUCKET_BYTES", bucket_bytes)
    rows = passages(6)
    got = suffix_dedup.drop_earlier_strings(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert {tuple(r) for r in got} == without_earlier_strings(rows) and len(got) == len(rows)


def test_lines_repeated_within_one_text_go(spark):
    rng = random.Random(7)
    rows = [
        (100 * n + times, ("".join(rng.choices("abcdefgh ", k=n - 1)) + "\n") * times, *[None] * 6)
        for n in (67, 68, 69, 70, 71, 138) for times in (2, 3, 4, 9)
    ]
    got = suffix_dedup.drop_earlier_strings(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert {tuple(r) for r in got} == without_earlier_strings(rows)


def test_no_part_gathers_the_edges_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 200_000)
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz "
    shared = "".join(rng.choices(letters, k=300))
    rows = [
        (i, "".join(rng.choices(letters, k=150)) + shared + "".join(rng.choices(letters, k=150)), *[None] * 6)
        for i in range(2000)
    ]
    repeated_strings = suffix_dedup._repeated_strings

    def bounded(stretches):
        together = Counter(x["anchor"] for x in stretches.to_pylist() if x["body"] is not None)
        assert max(together.values(), default=0) < 800
        return repeated_strings(stretches)

    monkeypatch.setattr(suffix_dedup, "_repeated_strings", bounded)
    got = suffix_dedup.drop_earlier_strings(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert {tuple(r) for r in got} == without_earlier_strings(rows)


def test_merged_transforms_are_in_suffix_order():
    rng = random.Random(2)
    shards = [["".join(rng.choices("ab", k=rng.randint(1, 30))).encode() for _ in range(9)] for _ in range(3)]
    shards = [sorted(set(texts)) for texts in shards]
    texts = [t for own in shards for t in own]
    begin = [sum(len(t) + 1 for t in texts[:i]) for i in range(len(texts))]
    suffixes, interval = bwt.merge([bwt.transform(own) for own in shards], 6)
    whole = {b + i: t[i : i + 6] for t, b in zip(texts, begin, strict=True) for i in range(len(t) - 5)}
    found = [(whole[s], interval[i]) for i, s in enumerate(suffixes.tolist()) if s in whole]
    assert found == sorted(found) and len(found) == len(whole)
    assert len(set(found)) == len(set(whole.values())) == len({i for _, i in found})


@pytest.mark.parametrize("depth", [1, 13, 100])
def test_merges_deepen_by_several_symbols_a_pass(monkeypatch, depth):
    rng = random.Random(depth)
    shared = bytes(rng.randrange(1, 256) for _ in range(150))
    shards = [[shared[i : i + 120] + bytes(rng.choices(range(1, 256), k=i)) for i in range(k, 30, 3)] for k in range(3)]
    transforms = [bwt.transform(own) for own in shards]
    sorts, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *args, **kinds: sorts.append(1) or argsort(*args, **kinds))
    suffixes, interval = bwt.merge(transforms, depth)
    assert len(sorts) <= depth / 2 + 3
    rotations = [t[i:] + b"\0" + t[:i] for own in shards for t in own for i in range(len(t) + 1)]
    found = [rotations[i][:depth] for i in suffixes.tolist()]
    assert found == sorted(found)
    assert [a == b for a, b in zip(found, found[1:])] == (interval[1:] == interval[:-1]).tolist()
