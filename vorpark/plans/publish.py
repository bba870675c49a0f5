"""Models published as named catalogue tables, for SQL users and other jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.operators import history as hist_ops
from vorpark.plans import basketball as bb
from vorpark.plans import football as fb
from vorpark.plans import leagues
from vorpark.session import materialize, new_run_dir, read_table, resolve_as_of
from vorpark.sources.tables import Tables

#: The schema of each sport's tables; without one they go to the default schema.
SCHEMAS = {"basketball": "basketball", "football": "football"}


def basketball_models(spark: SparkSession, tables_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The four basketball models of one run date by table name, from one parse of its pages."""
    fp = read_table(spark, tables_dir, "feed_pages")
    d = resolve_as_of(fp, as_of)
    every = bb.players_once(fp, up_to=d)
    players, history = every.where(F.col("run_date") == F.lit(d)), bb.history_rows(every)
    benchmarks = materialize(bb.build_benchmarks(players))
    others = history.where(~F.col("projection_date").isin(*hist_ops.compared_dates(d, bb.DELTA_LAGS)))
    deltas = bb.projection_movement(history, lambda: others, d)
    return {
        "dim_basketball_players": players.drop("run_date"),
        "dim_basketball_benchmarks": benchmarks.drop("run_date"),
        "dim_basketball_players_history": history,
        "fct_basketball_valuations": bb.build_valuations(players, benchmarks, deltas),
    }


def football_models(spark: SparkSession, tables_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The five football models of one run date by table name."""
    rf = read_table(spark, tables_dir, "ranking_feed")
    d = resolve_as_of(rf, as_of)
    every = materialize(fb.players_from_feed(rf, up_to=d))
    players, history = every.where(F.col("run_date") == F.lit(d)), fb.history_rows(every)
    benchmarks = materialize(fb.build_benchmarks(players))
    others = history.where(~F.col("projection_date").isin(*hist_ops.compared_dates(d, fb.DELTA_LAGS)))
    deltas = fb.projection_movement(history, lambda: others, d)
    return {
        "dim_players": players.select(*fb.PLAYER_COLUMNS),
        "dim_fantasy_teams": leagues.football_teams(spark, tables_dir),
        "dim_benchmarks": benchmarks.drop("run_date"),
        "dim_players_history": history,
        "fct_valuations": fb.build_valuations(players, benchmarks, deltas),
    }


def _point(spark: SparkSession, name: str, location: str, df: DataFrame) -> None:
    """Let the table ``name`` read the files at ``location``; a table that isn't one of ours is an error."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is there already and holds its own files")
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)


def publish_models(spark: SparkSession, root: str, models: Mapping[str, Mapping[str, DataFrame]]) -> list[tuple[str, str]]:
    """Store ``{schema: {table: rows}}`` under ``root`` and let the named tables read them.

    All rows are written before the first name changes, so a write that fails leaves every table
    with its old rows. Returns each table's schema and name.
    """
    tables = Tables(spark, root)
    named = {(schema, name): tables.write(f"{schema}/{name}", df)
             for schema, own in models.items() for name, df in own.items()}
    tables.publish()
    for schema in models:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for (schema, name), df in named.items():
        _point(spark, f"`{schema}`.`{name}`", tables.location(f"{schema}/{name}"), df)
    return list(named)


def table_materialize(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None,
                      schemas: Mapping[str, str] = SCHEMAS) -> DataFrame:
    """Publish all nine models of one run date as named tables and count their rows by name."""
    models: dict[str, dict[str, DataFrame]] = {}
    for sport, build in (("basketball", basketball_models), ("football", football_models)):
        models.setdefault(schemas.get(sport) or "default", {}).update(build(spark, tables_dir, as_of))
    named = publish_models(spark, root or new_run_dir(spark, "models"), models)
    counts = [
        spark.table(f"`{schema}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(schema).alias("schema_name"), F.lit(name).alias("table_name"), "row_count")
        for schema, name in named
    ]
    return reduce(DataFrame.unionByName, counts)
