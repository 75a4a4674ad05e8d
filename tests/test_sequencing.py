"""Bucketed ordered scans agree with the plain single-window versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.operators.sequencing import BUCKET_COL, hour_bucket, number_within_groups, running
from tests.conftest import rows_of

DDL = "g BIGINT, t TIMESTAMP_NTZ, v BIGINT"


def _rows(spark):
    # Small made-up rows: a hot group spread over many hours and days, hour boundaries, NULL times,
    # rows tied on the time, and a group with a single row.
    base = dt.datetime(2024, 3, 31, 22, 0)
    rows = [(1, base + dt.timedelta(minutes=17 * i), i) for i in range(60)]
    rows += [(1, None, 100), (1, None, 101), (1, base, 102)]
    rows += [(2, dt.datetime(2024, 1, 1, 0, 59, 59), 5), (2, dt.datetime(2024, 1, 1, 1, 0), 6), (2, None, 7)]
    rows += [(3, dt.datetime(1969, 12, 31, 23, 30), 8)]
    return spark.createDataFrame(rows, DDL)


def test_hour_bucket_is_monotone_and_maps_nulls_to_the_ends(spark):
    df = _rows(spark).select("t", hour_bucket("t").alias("lo"), hour_bucket("t", nulls_last=True).alias("hi"))
    got = df.collect()
    real = [r for r in got if r.t is not None]
    for r in real:
        assert r.lo == r.hi == (r.t.date() - dt.date(1970, 1, 1)).days * 24 + r.t.hour
    nulls = [r for r in got if r.t is None]
    assert nulls and all(r.lo < min(x.lo for x in real) and r.hi > max(x.hi for x in real) for r in nulls)


def test_numbering_matches_row_number(spark):
    df = _rows(spark)
    order = [F.asc_nulls_last("t"), F.col("v")]
    got = number_within_groups(df, ["g"], order, hour_bucket("t", nulls_last=True), "seq")
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert rows_of(got.select("g", "t", "v", F.col("seq").cast("bigint"))) == rows_of(
        expected.select("g", "t", "v", F.col("seq").cast("bigint"))
    )


def test_running_sum_and_max_match_plain_windows(spark):
    df = _rows(spark).withColumn(BUCKET_COL, hour_bucket("t"))
    order = [F.col("t"), F.col("v")]
    plain = Window.partitionBy("g").orderBy(*order)
    summed = running(df, ["g"], order, F.col("v"), "sum", "s").drop(BUCKET_COL)
    before = running(df, ["g"], order, F.col("v"), "max", "m", include_current=False).drop(BUCKET_COL)
    exp_sum = df.drop(BUCKET_COL).withColumn("s", F.sum("v").over(plain.rowsBetween(Window.unboundedPreceding, 0)))
    exp_max = df.drop(BUCKET_COL).withColumn("m", F.max("v").over(plain.rowsBetween(Window.unboundedPreceding, -1)))
    assert rows_of(summed.select("g", "t", "v", "s")) == rows_of(exp_sum.select("g", "t", "v", "s"))
    assert rows_of(before.select("g", "t", "v", "m")) == rows_of(exp_max.select("g", "t", "v", "m"))
