"""The corpus pipeline end to end on a few documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import some_documents
from vorpark.session import read_table


def test_stages_hand_on_documents(spark, scratch):
    rows = [row[:5] for row in some_documents(150)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    docs = read_table(spark, scratch, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.dtypes == read_table(spark, scratch, "documents").dtypes, name
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 3 and counts[-1] > 20
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
