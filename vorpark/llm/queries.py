"""Each corpus operator over the whole tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.llm import (
    exact_dedup,
    license_scan,
    lm_score,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    resampling,
    spelling,
    substring_dedup,
    suffix_dedup,
    vector_codes,
)
from vorpark.session import read_table

#: Documents of these sources come from crawls, all others from edited collections.
CRAWLS = [f"src{i}" for i in range(10)]
#: Relative weights by path in the domain-language-source tree.
MIXTURE = {
    ("crawl",): 0.6, ("edited",): 0.4,
    ("crawl", "en"): 0.5, ("crawl", "de"): 0.2, ("crawl", "es"): 0.15, ("crawl", "fr"): 0.15,
    ("crawl", "en", "src0"): 2.0,
}
#: Skips what is unlikely to hold a neighbour; recall was above 0.99 over 50,000 vectors.
NEIGHBOUR_RELAX = 4.0


def domain_of_source():
    return F.when(F.col("source").isin(CRAWLS), "crawl").otherwise("edited")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture of 90 % of the corpus' tokens, with up to four epochs of a scarce source."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, domain_of_source(), MIXTURE, share=0.9, epochs=4, seed=17)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return substring_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lm_score.score_texts(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suffix_dedup.drop_earlier_strings(read_table(spark, tables_dir, "documents")).drop("kept")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many documents as the labels say are good, those most like the good ones first."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return resampling.resample(docs, labels, seed=23)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_rules(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, relax=NEIGHBOUR_RELAX)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling.group_variants(spelling.damaged_words(read_table(spark, tables_dir, "documents")))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
