"""Column functions on small hand-written values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.functions.dates import age_years, parse_dayfirst_date, parse_dotted_date, parse_iso_prefix, whole_units
from cohortkit.functions.ids import coerce_id
from cohortkit.functions.text import matches, snippet, strip_unicode


def one_col(spark, values, expr, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_coerce_id_rounds_half_to_even(spark):
    values = ["12", "12.0", "2.5", "3.5", " 7 ", " 8\t", "n/a", "", None, "123.5", "1.2.3", "-4", "12d"]
    got = one_col(spark, values, coerce_id)
    assert got == [12, 12, 2, 4, 7, 8, None, None, None, 124, None, -4, None]


def test_coerce_id_keeps_long_ids(spark):
    assert one_col(spark, ["11643032674.0", "11265951899.4"], coerce_id) == [11643032674, 11265951899]


def test_iso_dates_need_two_digits_and_a_real_time(spark):
    values = ["1990-1-5", "1990-01-5", "1990-01-05 99:99", "1990-01-05 24:00", "1990-01-05 7:30", "1990-01-05T07:30:59.5"]
    assert one_col(spark, values, parse_dayfirst_date) == [None] * 5 + [dt.date(1990, 1, 5)]


def test_dayfirst_dates(spark):
    values = [
        "19/02/1971", "27/7/67", "5/3/14", "1/1/29", "31/1/30", "1944-11-22 00:00:00", " 17-3-1987 ",
        "31/02/85", "7/9/962", "1/1/005", "", None, "2024-04-27", "17-3-87", "hello",
    ]
    got = one_col(spark, values, parse_dayfirst_date)
    assert got == [
        dt.date(1971, 2, 19), dt.date(1967, 7, 27), dt.date(2014, 3, 5), dt.date(2029, 1, 1), dt.date(1930, 1, 31),
        dt.date(1944, 11, 22), dt.date(1987, 3, 17), None, None, None, None, None, dt.date(2024, 4, 27), None, None,
    ]


def test_iso_prefix_and_dotted_dates(spark):
    assert one_col(spark, ["2024-01-05", "2022-04-15 15:10:48", "2024-02-30", "x", None], parse_iso_prefix) == [
        dt.date(2024, 1, 5), dt.date(2022, 4, 15), None, None, None,
    ]
    assert one_col(spark, ["31.01.1950", "5.3.1990", "31.02.1990", "1930-07-27", "", None], parse_dotted_date) == [
        dt.date(1950, 1, 31), dt.date(1990, 3, 5), None, None, None, None,
    ]


def test_age_counts_completed_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
         (dt.date(1990, 6, 15), dt.date(2026, 1, 1)), (None, dt.date(2026, 1, 1))],
        "b DATE, t DATE",
    )
    assert [r[0] for r in df.select(age_years("b", "t")).collect()] == [0, 1, 35, None]


def test_whole_minutes_truncate_toward_zero(spark):
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    pairs = [(base, base + dt.timedelta(minutes=5, seconds=59)), (base, base - dt.timedelta(minutes=2)),
             (base, base - dt.timedelta(minutes=5, seconds=59)), (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))]
    df = spark.createDataFrame(pairs, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    got = df.select(whole_units("MINUTE", "a", "b"), whole_units("DAY", "a", "b")).collect()
    assert [tuple(r) for r in got] == [(5, 0), (-2, 0), (-5, 0), (120, 0)]


def test_text_helpers(spark):
    assert one_col(spark, ["\t a b  ", "　x", None], strip_unicode) == ["a b", "x", None]
    assert one_col(spark, ["No DIABÈTIC", "diabetis", None, "diab"], lambda c: matches(c, "diab[eè]t")) == [
        True, True, False, False,
    ]
    long_text = "é" * 1500
    assert one_col(spark, [long_text, None], lambda c: snippet(c, 1000)) == ["é" * 1000, None]


def test_wall_clock_arithmetic_ignores_session_time_zone(spark):
    from cohortkit.functions.dates import time_of_day

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:39 on 2021-03-14 does not exist in New York; wall-clock values must not be shifted.
        df = spark.createDataFrame(
            [(dt.datetime(2021, 3, 14, 0, 40, 31), dt.datetime(2021, 3, 14, 2, 39, 49))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
        )
        row = df.select(whole_units("MINUTE", "a", "b"), time_of_day(F.col("b"))).first()
        assert tuple(row) == (119, "02:39:49")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
