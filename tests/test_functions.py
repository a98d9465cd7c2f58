"""Column expressions: the lenient duration and date rules and the salted hash."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerofare.functions.dates import date_text_problem, lenient_date
from aerofare.functions.duration import duration_minutes, duration_problem
from aerofare.functions.hashing import salted_bucket, salted_fraction, salted_hash

DURATIONS = [
    ("PT10H30M", 630.0),
    ("PT5H", 300.0),
    ("PT45M", 45.0),
    ("P1D", 1440.0),
    ("P1DT2H5M", 1565.0),
    ("P1DT15M", 1455.0),
    ("PT90M", 90.0),
    ("PT1H30M45S", 90.0),
    ("PT45S", 0.0),
    ("P", 0.0),
    ("PT", 0.0),
    ("Pizza", 0.0),
    ("P1W", 0.0),
    ("P1M", 0.0),
    ("P1Y2D", 0.0),
    ("PT1.5H", 0.0),
    ("P2H", 0.0),
    ("PT30M2H", 30.0),
    ("PT2Hxyz", 120.0),
    ("P0DT6H", 360.0),
    ("PT4H20M05S", 260.0),
]
UNREADABLE = [("pt1h", "no leading P"), ("-PT1H", "no leading P"), (" PT3H5M", "no leading P"), ("", "no leading P"), ("2:45", "no leading P"), (None, "null")]


def test_duration_minutes(spark):
    rows = [(t,) for t, _ in DURATIONS] + [(t,) for t, _ in UNREADABLE]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: (r["m"], r["p"]) for r in df.select("t", duration_minutes("t").alias("m"), duration_problem("t").alias("p")).collect()}
    for text, minutes in DURATIONS:
        assert got[text] == (minutes, None), text
    for text, problem in UNREADABLE:
        assert got[text] == (None, problem), text


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 40), st.integers(0, 99), st.integers(0, 999), st.booleans(), st.booleans())
def test_duration_round_trip(spark, days, hours, minutes, with_days, with_time):
    text = "P" + (f"{days}D" if with_days else "") + (f"T{hours}H{minutes}M" if with_time else "")
    expected = (days * 1440 if with_days else 0) + ((hours * 60 + minutes) if with_time else 0)
    got = spark.createDataFrame([(text,)], "t string").select(duration_minutes("t")).first()[0]
    assert got == float(expected)


DATES = [
    ("2024-12-31", dt.date(2024, 12, 31), None),
    ("2026-4-7", dt.date(2026, 4, 7), None),
    ("2026-04-17T23:10:00", dt.date(2026, 4, 17), None),
    ("2026-04-17 anything", dt.date(2026, 4, 17), None),
    ("04/17/2026", None, "malformed"),
    ("17.04.2026", None, "malformed"),
    ("", None, "malformed"),
    ("x", None, "malformed"),
    ("2026-04-17x", None, "malformed"),
    (" 2026-04-17", None, "malformed"),
    ("2026-02-29", None, "impossible"),
    ("2026-06-31", None, "impossible"),
    ("2026-13-01", None, "impossible"),
    (None, None, "null"),
]


def test_lenient_dates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "t string")
    got = [tuple(r) for r in df.select("t", lenient_date("t"), date_text_problem("t")).collect()]
    assert got == [tuple(x) for x in DATES]


def test_day_of_year_examples(spark):
    df = spark.createDataFrame([("2024-12-31",), ("2026-4-7",), ("2026-04-17T23:10:00",)], "t string")
    assert [r[0] for r in df.select(F.dayofyear(lenient_date("t"))).collect()] == [366, 97, 107]


def _h(salt: str, key: str) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize("salt", ["42", "fold", "tv"])
def test_salted_hash_matches_md5(spark, salt):
    keys = [hashlib.sha1(str(i).encode()).hexdigest()[:32] for i in range(200)] + ["", "ümlaut"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", salted_hash("k", salt), salted_fraction("k", salt), salted_bucket("k", salt, 3)).collect()
    for k, h, frac, bucket in rows:
        assert h == _h(salt, k)
        assert frac == _h(salt, k) / 2**32
        assert bucket == _h(salt, k) % 3
