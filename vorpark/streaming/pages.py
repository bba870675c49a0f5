"""Continuous page landing: pages extracted as they arrive, landed under their run date.

Each micro-batch (``foreachBatch``):

1. parses its pages and appends them to a page store partitioned by endpoint
   and run date (a replayed batch only adds copies of page ids already stored,
   which readers drop);
2. recomputes the current pages of every (endpoint, run_date) the batch
   touched from the store, and replaces exactly those landing partitions.

A late retry therefore lands under its old run date however late it comes,
a re-delivered page changes nothing, and the final landing equals the batch
job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.session import new_run_dir, read_table, stream_source
from vorpark.sources import feeds, lake

STORED = ("page_id long, page_no int, fetched_at timestamp, has_table boolean, header array<array<string>>, "
          "rows array<array<string>>, endpoint string, run_date date")


def store_batch(batch: DataFrame, store: str) -> None:
    """Parse a micro-batch's successful pages and append them to the page store."""
    parsed = feeds.parse_pages(batch.where(F.col("status") == 200), keep=feeds.PAGE_META)
    parsed.write.mode("append").partitionBy("endpoint", "run_date").parquet(store)


def current_rows_from_store(spark: SparkSession, store: str, touched: DataFrame) -> DataFrame:
    """Current page rows of the touched (endpoint, run_date) pairs, from every stored batch."""
    keys = touched.collect()
    pages = spark.read.schema(STORED).parquet(store).where(
        F.col("endpoint").isin(*{r["endpoint"] for r in keys})
        & F.col("run_date").isin(*{r["run_date"] for r in keys}))
    pages = pages.join(F.broadcast(touched), ["endpoint", "run_date"], "left_semi")
    return feeds.page_rows(feeds.current_of_parsed(pages))


def land_touched(spark: SparkSession, batch: DataFrame, store: str, landing: str) -> None:
    touched = batch.select("endpoint", "run_date").distinct()
    touched = spark.createDataFrame(touched.collect(), touched.schema)
    rows = current_rows_from_store(spark, store, touched)
    lake.land(rows, landing, covered=touched)


def start(spark: SparkSession, source: str, schema, root: str, trigger_once: bool = True,
          max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start the landing stream over parquet files under ``source``; returns the query.

    ``root`` holds ``checkpoint/``, ``store/`` and ``landing/``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    store, landing = f"{root}/store", f"{root}/landing"

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store_batch(batch, store)
        land_touched(spark, batch, store, landing)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The stream's landing read back."""
    return lake.read_landing(spark, f"{root}/landing")


LANDED_COLUMNS = ("endpoint", "load_date", "page_no", "row_idx", "columns", "cells")


def page_stream_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored pages table through the landing job and read the landing back."""
    root = root or new_run_dir(spark, "stream-pages")
    schema = read_table(spark, tables_dir, "feed_pages").schema
    query = start(spark, schema=schema, root=root, **stream_source(spark, tables_dir, "feed_pages"))
    query.awaitTermination()
    return landed(spark, root).select(*LANDED_COLUMNS)
