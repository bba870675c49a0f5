"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tests.llm.rows import SCHEMA, fold, some_documents, words_of
from vorpark.llm import exact_dedup, near_dedup
from vorpark.llm.components import connected_components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(fold(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(rows: list[tuple]) -> dict[int, int]:
    sets = {row[0]: shingles(row[1]) for row in rows}
    component = {doc: doc for doc in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_are_those_of_all_pairs(spark, seed):
    rows = some_documents(seed=seed)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    want = smallest_reachable(rows)
    assert len(set(want.values())) < len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (row[0], len(shingles(row[1])), want[row[0]], want[row[0]] == row[0]) for row in rows
    }
    assert len(got) == len(rows)


def test_large_near_duplicate_groups_are_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_ROWS", 3)
    monkeypatch.setattr(near_dedup, "SET_ROWS", 3)
    rows = some_documents(seed=3)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(139, 50), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 50 for i in (50, *range(100, 140))}}


def best_copies(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        key = hashlib.sha256("".join(words_of(text)).encode()).hexdigest()
        groups[key].append((-len(text or ""), doc))
    return {
        (doc, min(group)[1], len(group), doc == min(group)[1], key) for key, group in groups.items() for _, doc in group
    }


@pytest.mark.parametrize("trie_bytes", [1 << 26, 500])
def test_exact_duplicates(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", trie_bytes)
    rows = some_documents()
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == best_copies(rows)
    assert len(got) == len(rows)


def test_trie_joins_equal_strings_only():
    trie = exact_dedup.PatriciaTrie()
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b"", b"abcde", b"abc"]
    for i, text in enumerate(texts):
        trie.insert(text, (1, -i), 1, text)
    found = {key: (owner, count) for owner, count, key in trie.spill(0)}
    assert found == {t: ((1, -texts.index(t)), texts.count(t)) for t in set(texts)}
    assert trie.bytes == 0


def test_no_rows_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, "a b c d e f", *[None] * 6), (3, "a b c d e f", *[None] * 6)], SCHEMA)
    assert near_dedup.near_duplicates(empty).count() == exact_dedup.exact_duplicates(empty).count() == 0
    assert {tuple(r) for r in near_dedup.near_duplicates(odd).collect()} == {(None, 2, None, True), (3, 2, 3, True)}
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(odd).collect()} == {
        (None, 3, False), (3, 3, True)
    }


def test_repeated_rows_stay_as_many(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (3, None), (3, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in near_dedup.near_duplicates(rows).collect())
    assert got == [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True), (3, 0, 3, True)]


def test_sets_that_are_not_wanted_stay_behind(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text")
    wanted = docs.where("doc_id % 100 = 0").selectExpr("doc_id as id")
    passed = {r.id: len(r.shingles) for r in near_dedup._sets_of(docs, wanted).collect()}
    assert all(passed[i] == 8 for i in range(0, 20_000, 100)) and len(passed) < 2000
