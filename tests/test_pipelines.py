"""Daily runs, backfills and streams agree with the direct models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vorpark.plans import basketball, daily, football
from vorpark.session import read_table
from vorpark.sources import feeds
from vorpark.sources.tables import Tables
from vorpark.streaming import pages as page_stream
from vorpark.streaming import rankings as ranking_stream


def same_rows(a, b):
    cols = [c for c in a.columns if c in b.columns]
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def everything(spark, root):
    """All published tables with their rows."""
    tables = Tables(spark, root)
    read = {name: tables.snapshots(name) if "dates" in entry else tables.read(name)
            for name, entry in tables.entries.items()}
    return {name: sorted(map(repr, df.collect())) for name, df in read.items()}


def test_basketball_daily_equals_valuations_and_rerun_is_idempotent(spark, sf0001, scratch):
    out = daily.basketball_daily(spark, sf0001, root=scratch)
    same_rows(out, basketball.basketball_valuations(spark, sf0001))
    first = everything(spark, scratch)
    assert {"models/basketball_players", "models/basketball_benchmarks", daily.BASKETBALL_HISTORY} <= set(first)
    assert any(name.startswith(("staging/", "quarantine/")) for name in first)
    assert sum("non_empty" in row for row in first["checks/source_checks"]) == 13
    fp, reg = (read_table(spark, sf0001, name) for name in ("feed_pages", "field_registry"))
    daily.basketball_daily_run(spark, fp, reg, scratch, daily.run_dates(fp)[-1])
    assert everything(spark, scratch) == first


def test_a_daily_run_that_fails_keeps_all_tables(spark, sf0001, scratch, monkeypatch):
    rf, fp, docs, reg = (read_table(spark, sf0001, name)
                         for name in ("ranking_feed", "feed_pages", "league_docs", "field_registry"))
    dates = daily.run_dates(rf)
    daily.football_daily_run(spark, rf, fp, docs, reg, scratch, dates[-2])
    before = everything(spark, scratch)

    def fail(*args):
        raise RuntimeError("lost")

    monkeypatch.setattr(daily.fb, "build_valuations", fail)
    with pytest.raises(RuntimeError, match="lost"):
        daily.football_daily_run(spark, rf, fp, docs, reg, scratch, dates[-1])
    assert everything(spark, scratch) == before


def test_feeds_that_vanish_change_nothing(spark, sf0001, scratch):
    rf, fp, docs, reg = (read_table(spark, sf0001, name)
                         for name in ("ranking_feed", "feed_pages", "league_docs", "field_registry"))
    d = daily.run_dates(rf)[-1]
    daily.football_daily_run(spark, rf, fp, docs, reg, scratch, d)
    before = everything(spark, scratch)
    with pytest.raises(ValueError, match="league rosters"):
        daily.football_daily_run(spark, rf, fp, docs.limit(0), reg, scratch, d)
    with pytest.raises(ValueError, match="rankings"):
        daily.football_daily_run(spark, rf.limit(0), fp, docs, reg, scratch, d)
    with pytest.raises(ValueError, match="no basketball rows"):
        daily.basketball_daily_run(spark, fp.limit(0), reg, scratch, d)
    assert everything(spark, scratch) == before


def test_backfill_resumes_after_interruption(spark, sf0001, scratch):
    fp = read_table(spark, sf0001, "feed_pages")
    d = daily.run_dates(fp)[-1]
    daily.basketball_backfill(spark, fp, scratch, d, stop_after=3)
    assert len(Tables(spark, scratch).snapshot_dates(daily.BASKETBALL_HISTORY)) == 3
    out = daily.basketball_backfill(spark, fp, scratch, d)
    same_rows(out, basketball.basketball_history(spark, sf0001))


def test_backfill_writes_dates_after_the_last_stored_and_changed_ones(spark, sf0001, scratch):
    fp = read_table(spark, sf0001, "feed_pages")
    dates = daily.run_dates(fp)[:4]
    retried = feeds.current_pages(fp.where((fp.run_date == dates[0]) & (fp.endpoint == "overall"))).first()["page_id"]
    daily.basketball_backfill(spark, fp.where(fp.page_id != retried), scratch, dates[3])

    def folders():
        stored = Tables(spark, scratch).entries[daily.BASKETBALL_HISTORY]["dates"]
        return [stored[d.isoformat()]["folder"] for d in dates]

    before = folders()
    out = daily.basketball_backfill(spark, fp, scratch, dates[3], last_stored=dates[2])
    assert [old != new for old, new in zip(before, folders(), strict=True)] == [True, False, False, True]
    same_rows(out, basketball.basketball_history(spark, sf0001, dates[3]))
    before = folders()
    daily.basketball_backfill(spark, fp, scratch, dates[3])
    assert folders() == before


def test_football_backfill_rebuilds_dates_with_late_batches(spark, sf0001, scratch):
    rf = read_table(spark, sf0001, "ranking_feed")
    late = rf.groupBy("endpoint", "run_date").agg(F.max("fetched_at").alias("t"))
    cutoff = late.agg(F.expr("percentile_approx(t, 0.5)")).first()[0]
    early = rf.where(F.col("fetched_at") <= F.lit(cutoff))
    daily.football_backfill(spark, early, scratch, daily.run_dates(early)[-1])
    out = daily.football_backfill(spark, rf, scratch, daily.run_dates(rf)[-1])
    same_rows(out, football.football_history(spark, sf0001))


def test_same_day_reruns_keep_players_missing_from_later_runs(spark, sf0001):
    merged, hist = daily.snapshot_upsert(spark, sf0001), football.football_history(spark, sf0001)
    d = hist.agg({"projection_date": "max"}).first()[0]
    same_rows(merged.where(merged.projection_date < d), hist.where(hist.projection_date < d))
    today, current = (df.where(df.projection_date == d) for df in (merged, hist))
    assert current.exceptAll(today).isEmpty()


def split_into_files(spark, table, folder, order, pieces):
    """Write a table as several single parquet files, in arrival order, to feed a stream."""
    import glob
    import shutil

    from pyspark.sql import Window

    df = table.withColumn("_o", F.row_number().over(Window.orderBy(*order)))
    n = df.count()
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    files = []
    for i in range(pieces):
        part = df.where((F.col("_o") > bounds[i]) & (F.col("_o") <= bounds[i + 1])).drop("_o")
        part.coalesce(1).write.parquet(f"{folder}/w{i:03d}")
        (written,) = glob.glob(f"{folder}/w{i:03d}/part-*.parquet")
        files.append(shutil.copy(written, f"{folder}/arrival-{i:03d}.parquet"))
    return files


@pytest.mark.parametrize("restart", [False, True])
def test_page_stream_matches_batch_landing(spark, sf0001, scratch, restart):
    from vorpark.plans import landing

    import os
    import shutil

    fp = read_table(spark, sf0001, "feed_pages")
    src = f"{scratch}/arrivals"
    os.makedirs(src)
    files = split_into_files(spark, fp, f"{scratch}/staged", ["fetched_at", "page_id"], 4)
    shutil.copy(files[0], src)
    root = f"{scratch}/stream"
    if restart:
        page_stream.start(spark, src, fp.schema, root, max_files_per_trigger=1,
                          file_glob="arrival-*.parquet").awaitTermination()
    for f in files[1:]:
        shutil.copy(f, src)
    page_stream.start(spark, src, fp.schema, root, max_files_per_trigger=1,
                      file_glob="arrival-*.parquet").awaitTermination()
    got = page_stream.landed(spark, root)
    same_rows(got, landing.page_landing(spark, sf0001, root=f"{scratch}/batch"))


def test_ranking_stream_matches_history(spark, sf0001, scratch):
    rf = read_table(spark, sf0001, "ranking_feed")
    src = f"{scratch}/arrivals"
    split_into_files(spark, rf, src, ["fetched_at"], 5)
    root = f"{scratch}/stream"
    ranking_stream.start(spark, src, rf.schema, root, max_files_per_trigger=1,
                         file_glob="arrival-*.parquet").awaitTermination()
    d = daily.run_dates(rf)[-1]
    same_rows(ranking_stream.history_up_to(spark, root, d), football.football_history(spark, sf0001))


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    for name in ("ranking_feed", "feed_pages"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    same_rows(ranking_stream.ranking_stream_history(spark, scratch, root=f"{scratch}/rankings"),
              football.football_history(spark, sf0001))
    same_rows(page_stream.page_stream_landing(spark, scratch, root=f"{scratch}/pages"),
              page_stream.page_stream_landing(spark, sf0001, root=f"{scratch}/of-one-file"))


def test_a_later_batch_without_owned_players_empties_its_date(spark, sf0001, scratch):
    rf = read_table(spark, sf0001, "ranking_feed")
    d = daily.run_dates(rf)[0]
    first = rf.where(F.col("run_date") == F.lit(d))
    ranking_stream.apply_batch(spark, first, f"{scratch}/store", scratch)
    assert not ranking_stream.history_up_to(spark, scratch, d).isEmpty()
    later = first.withColumns({"fetched_at": F.col("fetched_at") + F.expr("interval 9 days"), "player_owned_avg": F.lit(1.0)})
    ranking_stream.apply_batch(spark, later, f"{scratch}/store", scratch)
    assert ranking_stream.history_up_to(spark, scratch, d).isEmpty()
