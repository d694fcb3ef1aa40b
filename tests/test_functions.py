import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import clean_review_text, parse_review_timestamp, squeeze_whitespace
from shelfwise.functions.text import WHITESPACE_CHARS


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_squeeze_whitespace_cases(spark):
    # Made-up names with deliberately messy spacing.
    values = [" Ada  \t Byron\n", "   ", None, "　kana\u001fname\r\n", "a​b"]
    assert _one(spark, squeeze_whitespace, values) == [
        "Ada Byron", "", None, "kana name", "a​b"]


def test_whitespace_set_is_python_isspace():
    assert set(WHITESPACE_CHARS) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE_CHARS) + list("abéカ")),
                        max_size=12), min_size=1, max_size=8))
def test_squeeze_matches_python_split(spark, texts):
    got = _one(spark, squeeze_whitespace, texts)
    assert got == [" ".join(t.split()) for t in texts]
    assert _one(spark, squeeze_whitespace, got) == got


def test_clean_review_text(spark):
    values = ["one\ntwo  three", "a\r\nb", " \n ", None, "x　\ty"]
    assert _one(spark, clean_review_text, values) == ["onetwo three", "a b", "", None, "x y"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parse_review_timestamp_wall_clock(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _one(spark, parse_review_timestamp, ["Tue Feb 11 18:08:25 -0800 2020"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2020, 2, 11, 18, 8, 25)]


def test_parse_review_timestamp_lenient_layout(spark):
    values = [" Xxx  feb 1 8:8:5 junk 2020 extra", "SAT  MAY 11 16:42:27 +0000 2024"]
    assert _one(spark, parse_review_timestamp, values) == [
        dt.datetime(2020, 2, 1, 8, 8, 5), dt.datetime(2024, 5, 11, 16, 42, 27)]


def test_parse_review_timestamp_malformed_gives_null(spark):
    # Deliberately malformed date texts, made up for the test.
    values = ["Sun Feb 30 10:00:00 +0000 2020", "bad", None, "", "Jul 18 2022",
              "Mon Jan 1 24:00:00 +0000 2020", "Mon Jan 1 10:60:00 +0000 2020",
              "Mon Jan 1 10:00:60 +0000 2020", "Mon Jam 1 10:00:00 +0000 2020",
              "Mon Jan x1 10:00:00 +0000 2020", "Mon Jan 1 10:00 +0000 2020"]
    assert _one(spark, parse_review_timestamp, values) == [None] * len(values)


def test_parse_review_timestamp_reads_numbers_like_integers(spark):
    values = ["Mon Jan 001 10:00:00 +0000 2020", "Mon Jan 1 10:00:00 +0000 0020",
              "Mon Jan 1 10:00:00 +0000 20201", "Mon Jan 1 10:00:00 +0000 0"]
    assert _one(spark, parse_review_timestamp, values) == [
        dt.datetime(2020, 1, 1, 10), dt.datetime(20, 1, 1, 10), None, None]
