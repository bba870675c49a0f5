"""Continuous football history from the rankings feed read as a stream.

Each micro-batch appends its rows to a store partitioned by run date (a
replayed batch only adds copies, which the snapshot's ``distinct`` drops), then
recomputes the snapshot of every run date it touched
from all stored rows of that date — so a batch arriving days late replaces
exactly its own date's snapshot — and publishes those snapshots, empty ones
too. Re-delivered rows change nothing, and a restart from the
checkpoint gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.functions.keys import FOOTBALL_POSITIONS
from vorpark.plans import football as fb
from vorpark.plans.daily import FOOTBALL_HISTORY
from vorpark.session import new_run_dir, read_table, resolve_as_of, stream_source
from vorpark.sources.tables import Tables


def apply_batch(spark: SparkSession, batch: DataFrame, store: str, root: str) -> None:
    rows = batch.where(F.col("endpoint").isin(*FOOTBALL_POSITIONS))
    dates = [r[0] for r in rows.select("run_date").distinct().collect()]
    if not dates:
        return
    rows.write.mode("append").partitionBy("run_date").parquet(store)
    stored = spark.read.parquet(store).where(F.col("run_date").isin(*dates))
    tables = Tables(spark, root)
    tables.write_snapshots(FOOTBALL_HISTORY, fb.history_rows(fb.players_from_feed(stored)), dict.fromkeys(dates, ""))
    tables.publish()


def start(spark: SparkSession, source: str, schema, root: str, trigger_once: bool = True,
          max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start the history stream over parquet files under ``source``; returns the query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    store = f"{root}/store"

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        apply_batch(spark, batch, store, root)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def history_up_to(spark: SparkSession, root: str, as_of) -> DataFrame:
    return Tables(spark, root).snapshots(FOOTBALL_HISTORY, up_to=as_of)


def ranking_stream_history(spark: SparkSession, tables_dir: str, as_of=None,
                           root: str | None = None) -> DataFrame:
    """Stream the rankings feed table into the history and read it back up to ``as_of``."""
    feed = read_table(spark, tables_dir, "ranking_feed")
    d = resolve_as_of(feed, as_of)
    root = root or new_run_dir(spark, "stream-rankings")
    query = start(spark, schema=feed.schema, root=root, **stream_source(spark, tables_dir, "ranking_feed"))
    query.awaitTermination()
    return history_up_to(spark, root, d)
