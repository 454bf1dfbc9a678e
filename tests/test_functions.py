"""Column expressions against independent Python implementations."""

from __future__ import annotations

import calendar
import datetime as dt
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    band,
    calendar_age,
    clean_text,
    div_round_half_away,
    extract_int,
    full_name,
    leading_int,
    month_key,
    negate_between,
    scaled_fractional_age,
    strict_int,
)


def python_clean(text: str) -> str:
    """Independent cleaning with Python's ``re``: keep word characters, whitespace and
    ,.!? (Python's \\w is letters, digits and underscore of any script)."""
    return re.sub(r"[^\w\s,.!?]", "", text)


def test_clean_text_matches_python_on_mixed_scripts(spark):
    # review-like texts made up for the test
    samples = [
        "Great app!!! 👍👍", "Ça marche très bien, merci.", "Отличное приложение", "don't - can't",
        "line one\nline \"two\"", "   padded   ", "", "日本語のテキスト。", "emoji only 🎉🎉", "tab\tand\x0bvt",
        "é combining", "under_score & ampersand", "١٢٣ arabic digits",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == [python_clean(s) for s in samples]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("a-b 'c' 😀 d.",)], "t string")
    once = df.select(clean_text(F.col("t")).alias("t"))
    assert once.select(clean_text(F.col("t"))).first()[0] == once.first()[0] == "ab c  d."


@pytest.mark.parametrize("text,expected,ok", [
    (None, None, True), ("", None, True), ("34", 34, True), (" 34 ", 34, True), ("-7", -7, True),
    ("007", 7, True), ("34.5", None, False), ("#N/A", None, False), ("n/a", None, False),
    ("+5", None, False), ("2147483647", 2147483647, True), ("2147483648", None, False), (" ", None, False),
])
def test_strict_int(spark, text, expected, ok):
    value, good = strict_int(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(value.alias("v"), good.alias("ok")).first()
    assert (row["v"], row["ok"]) == (expected, ok)


def python_age(birth: dt.date, as_of: dt.date):
    borrow = 1 if as_of.day < birth.day else 0
    months = 12 * (as_of.year - birth.year) + (as_of.month - birth.month) - borrow
    days = as_of.day - birth.day + borrow * calendar.monthrange(birth.year, birth.month)[1]
    years = int(months / 12)
    return years, months - 12 * years, days


def test_calendar_age_matches_python(spark):
    rnd = random.Random(7)
    as_of = dt.date(2024, 6, 30)
    births = [dt.date(2000, 2, 29), dt.date(1999, 1, 31), dt.date(2024, 6, 30), dt.date(1980, 12, 31)]
    births += [dt.date(1950, 1, 1) + dt.timedelta(days=rnd.randrange(0, 27000)) for _ in range(300)]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    rows = df.select("b", calendar_age(F.col("b"), F.lit(as_of)).alias("a"),
                     scaled_fractional_age(F.col("b"), F.lit(as_of)).alias("s")).collect()
    for r in rows:
        y, m, d = python_age(r["b"], as_of)
        assert (r["a"]["years"], r["a"]["months"], r["a"]["days"]) == (y, m, d)
        assert Fraction(r["s"], 4380) == y + Fraction(m, 12) + Fraction(d, 365)


def test_div_round_half_away_is_exact(spark):
    pairs = [(5, 2), (-5, 2), (7, 2), (1, 3), (2, 3), (-2, 3), (4380 * 41 + 2190, 4380), (0, 9)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(div_round_half_away("n", "d")).collect()]

    def ref(n, d):
        q = Fraction(n, d)
        whole = int(abs(q) + Fraction(1, 2))
        return whole if q >= 0 else -whole
    assert got == [ref(n, d) for n, d in pairs]


def test_month_key_formats(spark):
    df = spark.createDataFrame([("6/8/2022",), ("06/08/2022",), ("2/30/2022",), ("2022-06-08",), ("006/8/2022",), ("6/8/+12022",),
                                ("6/8/22",), ("6/8/2022\n",), (None,)], "d string")
    assert [r[0] for r in df.select(month_key("d")).collect()] == ["2022-06", "2022-06"] + [None] * 7


def test_leading_int_and_extract(spark):
    df = spark.createDataFrame([("Room #12",), ("Room #2",), ("no number",), ("A #x #5",), (None,)], "n string")
    assert [r[0] for r in df.select(leading_int("n").cast("long")).collect()] == [12, 2, None, None, None]
    w = spark.createDataFrame([("$25.9 Billion",), ("$-3 Billion",), ("25",)], "w string")
    assert [r[0] for r in w.select(extract_int("w", r"^\$([0-9]+)")).collect()] == [25, None, None]


def test_band_edges(spark):
    ages = [15, 16, 35, 36, 70, 71, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(band(F.col("age"), [16, 35, 70, 100], ["young", "adult", "retiree"], "else")).collect()]
    assert got == ["else", "young", "young", "adult", "adult", "retiree", "retiree", "else", "else"]


def test_negate_between_and_full_name(spark):
    df = spark.createDataFrame([(float(v),) for v in range(10)] + [(None,)], "v double")
    got = [r[0] for r in df.select(negate_between("v", 3, 8)).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, -4.0, -5.0, -6.0, -7.0, 8.0, 9.0, None]
    names = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in names.select(full_name("f", "l")).collect()] == ["A B", " B", "A "]
