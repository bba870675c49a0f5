"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tests.llm.rows import fold
from vorpark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: Counter) -> set[tuple]:
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    best = {w: min(own, key=lambda o: (-n[o], o)) for w, own in near.items() if own}
    form = {w: o for w, o in best.items() if n[o] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abc", k=rng.randint(5, 9))) for _ in range(150)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "ababababa", "é" * 7, "é" * 6 + "a", "ß÷àabc", "z" * 3000, "z" * 2999]
    chain = {"chains": 3200, "chainso": 640, "chainsof": 128, "chainsofw": 25, "chainsofwo": 5, "chainsofwor": 4}
    counts = Counter({w: rng.choice([4, 5, 6, 30, 200]) for w in words} | chain)
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9
    rng.shuffle(rows)
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    want = plain_groups(counts)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert next(r.root for r in got if r.word == "chainsofwo") == "chains"


def test_damaged_words(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcDEÉéßÀ÷-1\n", k=9)) for _ in range(300)) for _ in range(40)]
    rows = [(i, text, 7) for i, text in enumerate([*texts, None, "", "Ÿ1", texts[0]])]
    want: Counter = Counter()
    damaged = 0
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", fold(text or "")):
            code = zlib.crc32(f"{i}:{run}".encode())
            damaged += code % 199 == 0
            want[run if code % 199 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    got = spelling.damaged_words(spark.createDataFrame(rows, "doc_id long, text string, run int"))
    assert damaged > 20 and Counter(r.word for r in got.collect()) == want


def test_pivots_are_the_cheapest_pair_that_fits():
    rng = random.Random(8)
    for _ in range(300):
        cost = [rng.randint(1, 9) for _ in range(12)]
        prefix = [(rng.randrange(12), place) for place in rng.sample(range(12), rng.randint(3, 7))]
        (a, i), (b, j) = spelling.pivots_of(prefix, cost)
        assert abs(i - j) >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, p in prefix for y, q in prefix if q - p >= 2)


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.damaged_words(empty)).count() == 0
