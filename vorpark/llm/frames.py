"""What the corpus operators share: their input columns, stored steps and grouped Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.session import materialize


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns most operators read; whatever else the table has stays out of the way."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder: later steps and lost executors read the files."""
    return materialize(df)


def by_cell(df: DataFrame) -> DataFrame:
    """Rows of one ``cell`` next to each other by ``id``, in one partition."""
    return df.repartition(shuffle_partitions(df), "cell").sortWithinPartitions("cell", "id")


def whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that no cell is spread over two tables."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        cells = table["cell"].to_numpy()
        cut = int(cells.searchsorted(cells[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def in_cells(key: list[str], size: str, most: int):
    """Cells that let every two rows of a group meet, with at most about ``2 * most`` rows each.

    A group of up to ``most`` rows is one cell. A larger one is dealt into blocks, and each
    two blocks form a cell, so no task has to hold the group.
    """
    blocks = f"cast(ceil({size} / {most}) as int)"
    own = f"cast(pmod(xxhash64(id), {blocks}) as int)"
    pairs = f"transform(sequence(0, {blocks} - 1), b -> xxhash64({', '.join(key)}, least(b, {own}), greatest(b, {own})))"
    return F.explode(F.expr(pairs)).alias("cell")
