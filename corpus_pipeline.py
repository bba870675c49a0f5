"""From raw documents to packed training sequences: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from vorpark.session import Versions, read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ids are chosen; rows that share an id, or have none, share its fate."""
    chosen = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules, and take common lines out of the others."""
    return quality.clean(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, near_dedup.near_duplicates(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw 90 % of the tokens by the sources' target weights, each document once at most."""
    return _only(docs, mixing.mix_sources(docs, queries.domain_of_source(), queries.MIXTURE, share=0.9, seed=17))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each written as Parquet and read again.

    What a stage kept is removed once the next one is written.
    """
    docs, versions = read_table(spark, sf_dir, "documents"), Versions()
    for _, stage in STAGES:
        docs = versions.store(stage(spark, docs, sf_dir))
    return docs
