"""Session-level helpers: reading the input tables, the shared work folder and run dates."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "vorpark.workspace.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is; without one, executors could not read what others wrote, so that is an
    error. A bare local session (tests, a laptop) gets a fresh folder here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        current = tempfile.mkdtemp(prefix="vorpark-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for stored tables written by the jobs (landing, staging, history).

    ``vorpark.workspace.dir`` wins; otherwise a ``vorpark`` folder beside the
    shared checkpoint folder is used.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/vorpark"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the workspace for one job run."""
    return f"{workspace_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def latest_run_date(df: DataFrame, column: str = "run_date") -> dt.date | None:
    """Largest value of a date column (one small aggregate, answered from parquet stats)."""
    return df.agg(F.max(column)).first()[0]


def resolve_as_of(df: DataFrame, as_of, column: str = "run_date") -> dt.date | None:
    """``as_of`` as a date; the latest run date of ``df`` when not given."""
    if as_of is None:
        return latest_run_date(df, column)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that is there whole or not at all; an existing one is an error."""
    final, fs = _fs(spark, path)
    part, _ = _fs(spark, f"{path}-{uuid.uuid4().hex}")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(part, final):
        fs.delete(part, False)
        raise FileExistsError(f"{path} was written by another run")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """File names directly under a folder ([] when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str | None]:
    """Where a stream finds an input table: in its own folder, or as one file beside other tables."""
    folder, file = tables_dir.rstrip("/"), f"{name}.parquet"
    hpath, fs = _fs(spark, f"{folder}/{file}")
    if fs.getFileStatus(hpath).isDirectory():
        return {"source": f"{folder}/{file}", "file_glob": None}
    return {"source": folder, "file_glob": file}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as parquet under the shared checkpoint folder and read it back.

    Used where one intermediate (parsed pages, a recomputed history) feeds
    several branches of a plan: it is computed once, a lost executor re-reads
    the written files instead of recomputing the lineage, and filters and
    column pruning still reach the re-read scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/vorpark-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


class Versions:
    """A table rewritten step by step: each version is stored, and the one before it is removed.

    A computation that rewrites all its rows many times then needs room for two versions only.
    """

    def __init__(self):
        self._path = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may read the last one, and return it as read back."""
        spark = df.sparkSession
        path = f"{checkpoint_dir(spark).rstrip('/')}/vorpark-{uuid.uuid4().hex}"
        df.write.parquet(path)
        if self._path is not None:
            old, fs = _fs(spark, self._path)
            fs.delete(old, True)
        self._path = path
        return spark.read.parquet(path)
