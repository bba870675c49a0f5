"""Scalar column functions against worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vorpark.functions.numbers import parse_decimal, parse_integer, parse_trimmed_number
from vorpark.functions.scoring import BASKETBALL_SCORE_TERMS, weighted_score
from vorpark.functions.text import (
    ascii_fold,
    name_before_paren,
    name_token,
    split_last_space,
    strip_wrapper,
    team_in_paren,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_split_last_space(spark):
    df = spark.createDataFrame([("Sam Vale Jr. KC",), ("Solo",), ("a b ",), (None,)], "s string")
    name, team = split_last_space("s")
    got = [tuple(r) for r in df.select(name, team).collect()]
    assert got == [("Sam Vale Jr.", "KC"), ("Solo", None), ("a b", ""), (None, None)]


def test_name_and_team_from_player_cell(spark):
    cells = ["Ana Petrov (DEN - PF,C) DTD", "Lee Roe (FA)", "Solo", "X (A (B) - C)"]
    names = one_col(spark, cells, name_before_paren)
    teams = one_col(spark, cells, team_in_paren)
    assert names == ["Ana Petrov", "Lee Roe", "Solo", "X"]
    assert teams == ["DEN", "FA)", None, "A "]


def test_strip_wrapper(spark):
    got = one_col(spark, ["Player(Sam Vale)", "Player()", "short", None, "Player(Zoë)"], strip_wrapper)
    assert got == ["Sam Vale", "", "", None, "Zoë"]


def test_ascii_fold(spark):
    # Accented spellings invented for the test.
    words = ["Ilić", "Weiß", "Søren", "Æsa Œuvre", "Łukasz Đorđe", "plain", "Ærø ß", "Иван", "Þór"]
    got = one_col(spark, words, ascii_fold)
    assert got == ["Ilic", "Weiss", "Soren", "AEsa OEuvre", "Lukasz Dorde", "plain", "AEro ss",
                   "Иван", "Thor"]
    assert one_col(spark, got, ascii_fold) == got


def test_ascii_fold_covers_latin_ranges(spark):
    letters = [chr(c) for lo, hi in ((0xC0, 0xFF), (0x100, 0x17F)) for c in range(lo, hi + 1)
               if chr(c).isalpha() and chr(c) not in "ªºµ"]
    folded = one_col(spark, letters, ascii_fold)
    assert all(f.isascii() for f in folded), [x for x in folded if not x.isascii()]


def test_name_tokens(spark):
    df = spark.createDataFrame([("Sam Vale Jr.",), ("Sam",), ("a  b",)], "s string")
    got = [tuple(r) for r in df.select(name_token("s", 1), name_token("s", 2)).collect()]
    assert got == [("Sam", "Vale"), ("Sam", ""), ("a", "")]


@pytest.mark.parametrize("text,number,whole", [
    ("1,234.5", 1234.5, None), (".458", 0.458, None), ("12", 12.0, 12), ("12.0", 12.0, 12),
    ("-", None, None), ("", None, None), ("1e3", None, None), ("NaN", None, None),
    (" 7 ", 7.0, 7), ("+3.", 3.0, 3), (None, None, None),
])
def test_number_rules(spark, text, number, whole):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_decimal("s"), parse_integer("s")).first()
    assert got[0] == number
    assert got[1] == whole


def test_trimmed_number(spark):
    got = one_col(spark, [" 12.5 ", "-", "", None, "3"], parse_trimmed_number)
    assert got == [12.5, None, None, None, 3.0]


def test_weighted_score_example(spark):
    row = {"proj_pts": 25.0, "proj_3pm": 2.0, "proj_reb": 10.0, "proj_ast": 5.0, "proj_stl": 1.0,
           "proj_blk": 0.5, "proj_tov": 3.0, "proj_fga": 20.0, "proj_fgm": 10.0, "proj_fta": 8.0,
           "proj_ftm": 6.0}
    df = spark.createDataFrame([row])
    assert df.select(weighted_score(BASKETBALL_SCORE_TERMS)).first()[0] == 45.0
    with_null = spark.createDataFrame([{**row, "proj_blk": None}],
                                      ", ".join(f"{k} double" for k in row))
    assert with_null.select(weighted_score(BASKETBALL_SCORE_TERMS)).first()[0] is None
