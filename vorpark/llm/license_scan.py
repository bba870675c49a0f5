"""License notices found by votes on diagonals between a document's words and a template's.

Everything is a built-in expression, aggregate or join; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorpark.llm.frames import store

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals this close are one match: words were added to the notice or left out.
NEIGHBOURS = 4
LEAST_SHARE = 0.6

#: Short statements and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening sentences of widely used license notices.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution International License",
}


def license_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), NOT_WORD), "")


def _starts(words: Column, phrase: str) -> Column:
    """Places where the words of ``phrase`` follow each other; most texts are settled by one search."""
    parts = phrase.split()
    padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def here(own: Column, i: Column) -> Column:
        found = F.get(own, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(own, i + k) == part, F.lit(False))
        return found

    def places(own: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(own) - 1), lambda i: here(own, i))

    found = F.transform(F.array(words), places)[0]
    return F.when(padded.contains(f" {phrase} "), found).otherwise(F.array().cast("array<int>"))


def _grams(words: Column) -> Column:
    def of(own: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(own) - GRAM), lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(GRAM)])
        )
        return F.when(F.size(own) >= GRAM, hashes)

    return F.transform(F.array(words), of)[0]


def matching_spans(rows: DataFrame, notices: dict[str, str]) -> DataFrame:
    """``doc_id, text_key, label, share``: spans of ``rows`` that hold enough of a notice.

    ``rows`` has ``doc_id, text_key, words``. All rolling grams are joined to the places they
    have in the notices; hits with one offset lie on a diagonal. The broadcast side is the
    notices' own grams.
    """
    templates = rows.sparkSession.createDataFrame(list(notices.items()), "label string, notice string")
    templates = templates.select("label", license_words(F.col("notice")).alias("notice"))
    places = templates.select("label", F.posexplode(_grams(F.col("notice"))).alias("place", "gram"))
    grams = rows.select("doc_id", "text_key", F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
    hits = grams.join(F.broadcast(places), "gram").select("doc_id", "text_key", "label", "at", "place").distinct()

    one = ["doc_id", "text_key", "label"]
    diagonals = hits.groupBy(*one, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    order = Window.partitionBy(*one).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS, F.lit(True))
    diagonals = diagonals.withColumn("apart", apart.cast("int")).withColumn("match", F.sum("apart").over(order))
    spans = store(
        diagonals.groupBy(*one, "match").agg(F.min("first").alias("first"), (F.max("last") + GRAM).alias("end"))
        .join(F.broadcast(templates), "label")
        .where(F.col("end") - F.col("first") >= LEAST_SHARE * F.size("notice"))
    )
    words = rows.select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "words")
    span = F.slice("words", F.col("first") + 1, F.col("end") - F.col("first"))
    share = F.size(F.array_intersect("notice", span)) / F.size(F.array_distinct("notice"))
    return (
        spans.join(words, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")))
        .select(*one, share.alias("share")).where(F.col("share") >= LEAST_SHARE)
    )


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document: word count, places of the phrases, labels and a score.

    ``n_base, first_word, last_word, base_labels`` tell where the words of ``PHRASES`` stand one
    after the other. ``labels`` adds the notices found (``NOTICES`` by default); ``score`` is the
    largest share of a notice's words in its span, or 1 where a phrase stands. A null
    text counts as empty: no words, no labels, score 0.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_key"),
        license_words(F.col("text")).alias("words"),
    )
    found = matching_spans(rows, notices or NOTICES).groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share")
    )
    found = found.select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "found", "share")
    starts = [_starts(F.col("words"), phrase) for phrase in PHRASES]
    named = [F.when(F.size(f"places_{i}") > 0, label) for i, label in enumerate(PHRASES.values())]
    places = F.concat(*[f"places_{i}" for i in range(len(PHRASES))])
    none = F.array().cast("array<string>")
    return (
        rows.select("doc_id", "text_key", F.size("words").alias("n_words"), *[x.alias(f"places_{i}") for i, x in enumerate(starts)])
        .select("doc_id", "text_key", "n_words", places.alias("places"), F.array_compact(F.array(*named)).alias("named"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places").cast("long").alias("first_word"),
            F.array_max("places").cast("long").alias("last_word"),
            F.array_join(F.array_sort("named"), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("named", F.coalesce("found", none))), ",").alias("labels"),
            F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
