"""Quality rules: per-document counts, and lines that too many documents of one host carry.

Everything is a built-in expression, aggregate or join; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

LEAST_DOCUMENTS = 20
LEAST_SHARE = 0.005
LEAST_LEFT = 0.3


def _words(text: Column) -> Column:
    """Words of a text: runs of other characters than ``[\\x20\\x09-\\x0D]``."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.

    The optimizer may move an expression into the places that use it, and inside a lambda it
    would then be computed for every element.
    """
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in 5-word windows that ``words`` holds twice or more.

    Windows are sorted by hash within their own row, and only in rows that repeat any.
    """

    def count(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def starts(pairs: Column) -> Column:
        def repeated(pair: Column, i: Column) -> Column:
            return pair.h.eqNullSafe(F.get(pairs, i - 1).h) | pair.h.eqNullSafe(F.get(pairs, i + 1).h)

        return F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair.i))

    def of_hashes(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, F.lit(0)).otherwise(_with(_with(pairs, starts), count))

    def of_words(own: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(own) - WINDOW)
        return _with(F.transform(at, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(WINDOW)])), of_hashes)

    return _with(words, lambda own: F.when(F.size(own) <= WINDOW, F.lit(0)).otherwise(of_words(own))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, chars, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).cast("long").alias("chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _with(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _words(text).alias("words"),
    ).select(
        "doc_id", "chars",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines",
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def _line_key(line: Column) -> Column:
    """Hash of a line without case, digits' values and spacing."""
    line = F.btrim(F.regexp_replace(F.lower(line), SPACE, " "))
    return F.xxhash64(F.regexp_replace(line, "[0-9]+", "0"))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, host, keys``: one struct of key and length for each line that has a word."""
    lines = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda line: line.rlike(NOT_SPACE))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.transform(lines, lambda x: F.struct(_line_key(x).alias("key"), F.char_length(x).alias("chars"))).alias("keys"),
    )


def common_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """``host, key`` of lines in more than both ``least_documents`` and ``least_share`` of a host's documents.

    Documents of a host whose lines have the same set of keys (copies of one text) count as one
    document for these lines. So a text that was copied a thousand times isn't taken for page
    furniture.
    """
    own = _lines(docs).select("host", F.expr("array_sort(array_distinct(keys.key))").alias("keys"))
    hosts = own.groupBy("host").agg(F.count("*").alias("documents"))
    return (
        own.distinct().select("host", F.explode("keys").alias("key"))
        .groupBy("host", "key").agg(F.count("*").alias("rows")).where(F.col("rows") > least_documents)
        .join(hosts, "host").where(F.col("rows") > least_share * F.col("documents"))
        .select("host", "key")
    )


def _removed(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Every common line of every document: ``doc_id, key, chars``."""
    lines = _lines(docs).select("doc_id", "host", F.explode("keys").alias("line")).select("doc_id", "host", "line.*")
    return lines.join(common, ["host", "key"]).select("doc_id", "key", "chars")


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over 20 % of them in repeated 5-word windows.
    Other documents are kept unless removing common lines leaves less than ``LEAST_LEFT`` of
    their characters. A null text counts as empty, a null source as a host of its own.
    """
    removed = _removed(docs, common_lines(docs)).groupBy("doc_id").agg(
        F.sum("chars").alias("removed_chars"), F.count("*").alias("removed_lines")
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        text_measures(docs).join(removed, "doc_id", "left")
        .na.fill(0, ["removed_chars", "removed_lines"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("chars") - F.col("removed_chars") >= LEAST_LEFT * F.col("chars")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "removed_lines", "removed_chars",
        )
    )


def clean(docs: DataFrame) -> DataFrame:
    """The documents that are kept, in their own columns, without their common lines."""
    verdicts = quality_rules(docs).where("kept").select(F.col("doc_id").alias("_id"))
    common = _removed(docs, common_lines(docs)).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("key").alias("_common"))
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_common", _line_key(line)))
    text = F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    kept = docs.join(verdicts.join(common, F.col("_id") == F.col("_of"), "left"), F.col("doc_id") == F.col("_id"))
    kept = kept.withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)
