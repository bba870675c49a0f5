"""First-table extraction: headers, spans, entities, padding and pages without tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests import html_reference
from vorpark.sources import feeds
from vorpark.sources.html import parse_first_table

TWO_LEVEL = """<html><body><p>intro</p><table><thead>
<tr><th></th><th colspan="2">PASSING</th><th>MISC</th></tr>
<tr><th>Player</th><th>ATT</th><th>YDS</th><th>FL</th></tr></thead>
<tbody><tr><td><a href="/p/1">Sam  Vale</a>
 KC</td><td>1,234.5</td><td>&amp;x&#39;y</td><td></td></tr>
<tr><td>Lee Roe SF</td><td colspan="2">9</td></tr>
<tr><td>Short</td></tr></tbody></table>
<table class="legend"><tr><td>DTD</td></tr></table></body></html>"""


def test_two_level_header_and_cells():
    header, rows = parse_first_table(TWO_LEVEL)
    assert header == [["Unnamed: 0_level_0", "Player"], ["PASSING", "ATT"], ["PASSING", "YDS"],
                      ["MISC", "FL"]]
    assert rows == [["Sam Vale KC", "1,234.5", "&x'y", None], ["Lee Roe SF", "9", "9", None],
                    ["Short", None, None, None]]


def test_no_table_and_empty_pages():
    assert parse_first_table("<html><body><h1>Service Unavailable</h1></body></html>") is None
    assert parse_first_table("") is None
    assert parse_first_table(None) is None


def test_header_without_body_and_th_body_cells():
    header, rows = parse_first_table(
        "<table><thead><tr><th>Rk</th><th>Player</th></tr></thead><tbody>"
        "<tr><th scope='row'>1</th><td>Ana</td></tr>"
        "<tr class='thead'><th>Rk</th><th>Player</th></tr></tbody></table>")
    assert header == [["Rk"], ["Player"]]
    assert rows == [["1", "Ana"], ["Rk", "Player"]]
    header, rows = parse_first_table("<table><thead><tr><th>A</th></tr></thead></table>")
    assert header == [["A"]] and rows == []


def test_nested_table_text_stays_in_cell():
    header, rows = parse_first_table(
        "<table><thead><tr><th>A</th><th>B</th></tr></thead><tbody>"
        "<tr><td>x<table><tr><td>in</td></tr></table></td><td>y</td></tr></tbody></table>")
    assert rows == [["xin", "y"]]


def test_spark_parse_keeps_keys(spark):
    pages = spark.createDataFrame(
        [(1, "qb", TWO_LEVEL), (2, "qb", "<p>down</p>"), (3, "qb", None)],
        "page_id bigint, endpoint string, html string")
    parsed = feeds.parse_pages(pages, keep=("endpoint",))
    got = {r["page_id"]: (r["has_table"], len(r["rows"] or [])) for r in parsed.collect()}
    assert got == {1: (True, 3), 2: (False, 0), 3: (False, 0)}
    rows = feeds.explode_rows(parsed)
    assert rows.count() == 3
    assert [r["row_idx"] for r in rows.orderBy("row_idx").collect()] == [0, 1, 2]


def feed_of(rows, spark):
    return spark.createDataFrame(rows, "page_id bigint, endpoint string, run_date date, page_no int, "
                                       "attempt int, fetched_at timestamp, status int, html string")


def test_a_page_copied_into_every_partition_counts_once(spark):
    # One page re-delivered 400 times beside 40 single pages, spread over 16 partitions.
    page = "<table><thead><tr><th>Player</th></tr></thead><tr><td>{}</td></tr><tr><td>x</td></tr></table>"
    d, t = dt.date(2026, 12, 1), dt.datetime(2026, 12, 1, 21, 0)
    rows = [(7, "pg", d, 1, 1, t, 200, page.format("hot"))] * 400
    rows += [(100 + i, "pg", d, 2 + i, 1, t, 200, page.format(f"p{i}")) for i in range(40)]
    feed = feed_of(rows, spark).repartition(16)
    for parsed in (feeds.all_table_pages(feed), feeds.current_parsed_pages(feed)):
        got = [(r["page_id"], r["rows"]) for r in parsed.collect()]
        assert len(got) == 41
        assert dict(got)[7] == [["hot"], ["x"]] and dict(got)[139] == [["p39"], ["x"]]


def test_no_html_is_shuffled(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/feed_pages.parquet")
    for parsed in (feeds.all_table_pages(feed), feeds.current_parsed_pages(feed)):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString().split("\n")
        parse = next(i for i, line in enumerate(plan) if "MapInPandas" in line)
        assert any("Aggregate" in line for line in plan[:parse])
        assert not any("Aggregate" in line or "Join" in line for line in plan[parse:])


def test_current_page_is_latest_successful_fetch(spark):
    t0 = dt.datetime(2026, 12, 1, 21, 0)
    page = "<table><thead><tr><th>Player</th></tr></thead><tbody><tr><td>{}</td></tr></tbody></table>"
    rows = [
        (1, "pg", dt.date(2026, 12, 1), 1, 1, t0, 200, page.format("first")),
        (2, "pg", dt.date(2026, 12, 1), 1, 2, t0 + dt.timedelta(hours=2), 200, page.format("rerun")),
        (3, "pg", dt.date(2026, 12, 1), 1, 2, t0 + dt.timedelta(hours=3), 503, None),
        (4, "pg", dt.date(2026, 12, 1), 2, 1, t0, 200, page.format("tie-low")),
        (5, "pg", dt.date(2026, 12, 1), 2, 1, t0, 200, page.format("tie-high")),
    ]
    fp = feed_of(rows, spark)
    got = sorted((r["page_no"], r["cells"][0]) for r in feeds.current_page_rows(fp).collect())
    assert got == [(1, "rerun"), (2, "tie-high")]


def test_extract_on_stored_pages(spark, sf0001):
    from vorpark.plans import pages

    ext = pages.html_table_extract(spark, sf0001)
    assert ext.where(F.size("cells") != F.size("header")).count() == 0
    assert ext.select("page_id", "row_idx").distinct().count() == ext.count()


TRICKY = [
    "<TABLE><THEAD><TR><TH>A<TH>B</THEAD><TBODY><TR><TD>1<TD>2<TR><TD>3</TABLE>",
    "<table><tr><td title='a>b'>x &lt; y &nbsp; z</td><td><!-- gone -->k</td></tr></table>",
    "<table><thead><tr><th colspan=3>G</th></tr><tr><th>a</th><th></th><th>c</th></tr></thead>"
    "<tbody><tr><td colspan='x'>1</td><td>2<br>3</td></tr></tbody><tfoot><tr><td>f</td></tr></tfoot></table>",
    "<p>no</p><tablet></tablet><table><tr><td><script>if (a<b) {}</script>s</td></tr></table>",
    "<table><tbody><tr><td>open",
    "<table><thead><tr><th>A</th></tr></thead><tbody><tr><td>1</td><td>extra</td></tr></tbody></table>",
    "<!-- <table><tr><td>old</td></tr></table> --><table><tr><td>new</td></tr></table>",
    "<script>var t = '<table><tr><td>old</td></tr></table>';</script><table><tr><td>new</td></tr></table>",
    "<div title='<table><tr><td>old</td></tr></table>'></div><table><tr><td>new</td></tr></table>",
    "<table><tr><td data-colspan='3' colspan=2>a</td><td title='colspan=4'>b</td><td COLSPAN = '2'>c</td></tr></table>",
    "<table><tr><td title=it's>a &amp;amp; b</td></tr></table>",
    "</table><table><tr><td>after a stray end</td></tr></table>",
    "<!-- only a comment: <table><tr><td>x</td></tr></table> -->",
]


def test_tokenizer_agrees_with_reference_parser():
    for page in TRICKY + [TWO_LEVEL]:
        assert parse_first_table(page) == html_reference.parse_first_table(page), page


def test_tables_that_are_none_do_not_count():
    for page in TRICKY[6:9]:
        assert parse_first_table(page)[1] == [["new"]]
    assert parse_first_table(TRICKY[9])[1] == [["a", "a", "b", "c", "c"]]
    assert parse_first_table(TRICKY[-1]) is None


def test_tokenizer_agrees_on_random_markup():
    pieces = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "<th colspan=2>", "<thead>", "</thead>", "<tbody>",
              "</tbody>", "<tfoot>", "<!-- <td>x -->", "<script>a < b</script>", "<b title=\"</td>\">", "</b>", "text", " &lt; ", "\n",
              "<br/>", "<TD class='a b'>", "<!doctype html>"]
    rng = random.Random(1)
    for _ in range(3000):
        page = "".join(rng.choices(pieces, k=rng.randint(1, 40)))
        assert parse_first_table(page) == html_reference.parse_first_table(page), page


def test_tokenizer_agrees_on_stored_pages(data_dir):
    import duckdb

    for scale in ("sf0.001", "odd"):
        rows = duckdb.sql(
            f"SELECT html FROM '{data_dir / scale}/feed_pages.parquet' WHERE html IS NOT NULL").fetchall()
        for (page,) in rows:
            assert parse_first_table(page) == html_reference.parse_first_table(page)


def test_capital_dotted_i_before_and_in_the_table():
    page = (
        "<p>\u0130\u0130\u0130</p><table><thead><tr><th>Player</th></tr></thead>"
        "<tbody><tr><td>\u0130lkan<script>x</script></td></tr></tbody></table>"
    )
    plain = page.replace("\u0130", "I")
    assert parse_first_table(page) == _with_dots(parse_first_table(plain))


def _with_dots(value):
    if isinstance(value, str):
        return value.replace("Ilkan", "\u0130lkan")
    if isinstance(value, (list, tuple)):
        return type(value)(_with_dots(x) for x in value)
    return value


def test_wide_colspan_fills_all_its_places():
    page = "<table><thead><tr><th colspan=1500>A</th></tr></thead><tbody><tr><td>1</td></tr></tbody></table>"
    header, rows = parse_first_table(page)
    assert header == [["A"]] * 1500 and rows == [["1"] + [None] * 1499]


def test_few_pages_are_held_parsed_at_a_time(spark, monkeypatch):
    ids = [*range(99), None]
    pages = [f"<table><tr><td>{i}</td></tr></table>" if i else i and "" for i in ids]
    df = spark.createDataFrame(list(zip(ids, pages, strict=True)), "page_id long, html string")
    found = sorted(feeds.parse_pages(df).collect(), key=lambda r: (r.page_id is None, r.page_id))
    assert [r.rows for r in found] == [[[str(i)]] if i else None for i in ids]
    assert [r.has_table for r in found] == [bool(i) for i in ids]

    monkeypatch.setattr(type(df), "mapInPandas", lambda self, parse, schema: parse)
    parts = list(feeds.parse_pages(df)([df.toPandas()]))
    assert sum(map(len, parts)) == len(ids)
    assert max(map(len, parts)) <= 16
