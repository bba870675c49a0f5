"""Source mixing, packing and quality rules against brute force and their own promises."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, some_documents, words_of
from vorpark.llm import mixing, packing, quality


def test_budgets_go_to_siblings_first(spark):
    leaves = [("web", "en", "a", 100), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("book", "en", "d", 50)]
    leaves = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = {r.source: r.budget for r in mixing.leaf_budgets(leaves, {("web",): 3.0}, 1000, 1).collect()}
    # book can give 50 of its 250, so web gets 950 and each language 475; a gives its 100, b the rest
    assert got == {"a": 100, "b": 375, "c": 475, "d": 50}
    got = {r.source: r.budget for r in mixing.leaf_budgets(leaves, {}, 1e9, 2).collect()}
    assert got == {"a": 200, "b": 2000, "c": 2000, "d": 100}


def test_each_leaf_gives_the_prefix_that_fills_its_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_ROWS", 5)
    rows = some_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    domain = F.when(F.col("source") == "hot", "hot").otherwise("cold")
    got = mixing.mix_sources(docs, domain, {("hot",): 3.0}, share=1.0, epochs=3, seed=4).collect()
    supply, taken, budget = Counter(), defaultdict(list), {}
    for doc, text, lang, source, *_ in rows:
        supply["hot" if source == "hot" else "cold", lang or "", source or ""] += len(words_of(text))
    for r in got:
        taken[r.domain, r.lang, r.source].append((r.epoch, r.doc_id, r.tokens))
        budget[r.domain, r.lang, r.source] = r.budget
    assert abs(sum(budget.values()) - sum(supply.values())) <= len(budget)
    for leaf, chosen in taken.items():
        assert len({x[:2] for x in chosen}) == len(chosen)
        full = sum(x[2] for x in chosen) - budget[leaf]
        assert 0 <= full < max(x[2] for x in chosen)
        for epoch in range(budget[leaf] // supply[leaf]):
            assert sum(x[2] for x in chosen if x[0] == epoch) == supply[leaf]
    again = mixing.mix_sources(docs.repartition(3), domain, {("hot",): 3.0}, share=1.0, epochs=3, seed=4).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in again}


def test_pieces_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    rows = some_documents()
    odd = ["a   b", "a  ", " \n \n x", "  lead", "it's  I'll\n\n go ", "tab\t \tx", "x   y", "end \n", "1 000  000"]
    rows += [(2000 + i, text, *[None] * 6) for i, text in enumerate(odd)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path).collect()
    want = {}
    for doc, text, *_ in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        ends = list(range(len(ids), 0, -2048))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            want[doc, piece] = (start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    assert len(got) == len(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert len(sequences) <= -(-sum(r.length for r in got) // 2048) + 1


def test_new_words_are_encoded_together():
    ids_of = packing.TextIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, given = ids_of.encoder, []

    class Counted:
        def encode_batch_fast(self, texts, **kinds):
            given.extend(texts)
            return encoder.encode_batch_fast(texts, **kinds)

    ids_of.encoder = Counted()
    texts = [" ".join(f"w{i * k}x" for i in range(300)) for k in range(1, 6)]
    texts += ["it's 'll a\nb \tc d\n e\u00a0 f \u2003g \x1ch", "x<|endoftext|>y <|endoftext|> z", "", " ", " a", "a ", "\u0120 \u0120b"]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in ids_of(texts)]
        assert found == [encoder.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(given) < 100


@pytest.mark.parametrize(
    "sizes, bins",
    [
        ([9, 5, 3], [[0], [1], [2]]),  # moves
        ([9, 7, 6, 5, 3], [[0, 3], [1, 2], [4]]),  # 3 for nothing can't go: 9+6 and 7+5+3 need a swap
        ([6, 6, 4, 5, 9], [[0, 1], [2, 3], [4]]),
    ],
)
def test_swaps_empty_bins(sizes, bins):
    sizes = np.array(sizes)
    better = packing.swap_search(sizes, bins, 15)
    assert sorted(i for b in better for i in b) == list(range(len(sizes)))
    assert len(better) == 2 and max(sizes[b].sum() for b in better) <= 15


def test_random_pieces_are_packed_nearly_full():
    sizes = np.random.default_rng(3).integers(1, 1500, 3000)
    bins = packing.swap_search(sizes, packing.best_fit(sizes, 2048), 2048)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(sizes[b].sum() for b in bins) <= 2048 and len(bins) <= 1.01 * sizes.sum() / 2048


def measures(text: str | None) -> tuple:
    text = text or ""
    words = words_of(text)
    found = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if found[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if words_of(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_text_measures(spark):
    rows = some_documents()
    rows += [(3000, "a b c d e f a b c d e g h # |<\n\na\n\x0b\na\n", *[None] * 6), (3001, "a b c d e " * 3, *[None] * 6)]
    got = quality.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {row[0]: measures(row[1]) for row in rows}
    assert len(got) == len(rows) and not any(r.kept and r.base_failed for r in got)


def line(i: int, n: int = 12) -> str:
    return " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + k)}" for k in range(n))


def test_lines_on_many_pages_of_a_host_are_removed(spark):
    menu = "Home | About   us | page {} of our very own web site with more words\nAll rights, and wrongs, are ours"
    rows = [(i, f"{menu.format(i)}\n{line(i)}\n{line(i + 300)}", "x") for i in range(60)]
    rows += [(100, f"{menu.format(7)}\nfew words", "x"), (101, f"{menu.format(7)}\nfew words", "y")]
    rows += [(200 + i, f"{line(700)}\n{line(701)}\n{line(702)}", "x") for i in range(100)]  # copies aren't furniture
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.quality_rules(docs).where("kept").collect()}
    assert kept == {row[0] for row in rows} - {100}
    texts = {r.doc_id: r.text for r in quality.clean(docs).collect()}
    assert texts[5] == f"{line(5)}\n{line(305)}" and texts[101] == rows[61][1] and texts[203] == rows[70][1]


def test_pages_that_share_several_lines_count_one_by_one(spark):
    menu = "\n".join(line(i) for i in range(30))
    rows = [(i, f"{menu}\n{line(100 + i)}", "x") for i in range(60)] + [(100, menu, "x"), (101, menu, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert quality.common_lines(docs, 59).count() == 30 and quality.common_lines(docs, 61).count() == 0
    got = {r.doc_id: (r.removed_lines, r.kept) for r in quality.quality_rules(docs).collect()}
    assert got == {row[0]: (30, False) for row in rows[:-1]} | {101: (0, True)}


@pytest.mark.parametrize("job", ["quality", "mixing", "packing"])
def test_empty_table(spark, job):
    docs = spark.createDataFrame([], SCHEMA)
    run = {
        "quality": lambda: quality.quality_rules(docs),
        "mixing": lambda: mixing.mix_sources(docs, F.lit("x"), {}),
        "packing": lambda: packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    }[job]
    assert run().count() == 0


def test_a_source_of_weight_0_gives_nothing(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", f"s{i % 3}") for i in range(30)], "doc_id long, text string, lang string, source string")
    weights = {("x", "en", "s1"): 0, ("x", "en", "s2"): 3.0}
    taken = mixing.mix_sources(docs, F.lit("x"), weights, share=0.5).groupBy("source").count().collect()
    assert {r["source"] for r in taken} == {"s0", "s2"}
    assert mixing.mix_sources(docs, F.lit("x"), {("x",): 0}).count() == 0
