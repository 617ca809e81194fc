"""Text cleaning and typed parsing of staged fields."""

from pyspark.sql import functions as F

from drawlab.functions import parse, text


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = _one(spark, ["  a\r\n\tb  ", "a \x01 b", "\xa0a\xa0b　", None, "a \x7f b"], text.normalize_text)
    assert got == ["a b", "a b", "a\xa0b", None, "a \x7f b"]


def test_normalize_twice_changes_nothing(spark):
    once = _one(spark, ["x\t\ty  　", " ﻿z "], text.normalize_text)
    twice = _one(spark, once, text.normalize_text)
    assert once == twice


def test_strip_control_chars(spark):
    got = _one(spark, ["﻿a\x00\tb", "a \x7f b", "x\r\ny", None], text.strip_control_chars)
    assert got == ["a\tb", "a  b", "x\r\ny", None]


def test_integer_text(spark):
    got = _one(spark, ["123", "0123", "123.0", " 123 ", "12a", "", None, "1.5", "99999999999999999999"],
               lambda c: parse.integer_text(c))
    assert got == [123, 123, 123, 123, None, None, None, None, None]


def test_draw_date(spark):
    import datetime as dt

    got = _one(spark, ["17/02/1999", "2014-04-16", "36208", "31/02/2020", "", "x"], parse.draw_date)
    assert got[:3] == [dt.date(1999, 2, 17), dt.date(2014, 4, 16), dt.date(1999, 2, 17)]
    assert got[3:] == [None, None, None]


def test_money(spark):
    from decimal import Decimal

    got = _one(spark, ["R$1.234,56", "1.234,56", "1234.56", "", "-", "abc", "R$35.242.337,41"], parse.money)
    assert got == [Decimal("1234.56"), Decimal("1234.56"), Decimal("1234.56"), None, None, None, Decimal("35242337.41")]


def test_leading_integer(spark):
    got = _one(spark, ["12abc", "1e3", "-3", " 25", "", None, "abc"], parse.leading_integer)
    assert got == [12, 1, -3, 25, None, None, None]
