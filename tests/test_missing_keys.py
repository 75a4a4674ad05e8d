"""Rows whose group key is missing, and rows that differ only in their load stamp, keep their place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators import clinical, quality, stays
from cohortkit.operators.sequencing import BUCKET_COL, hour_bucket, running

DAY = dt.datetime(2024, 1, 1)


def test_running_sum_keeps_rows_without_a_group(spark):
    df = spark.createDataFrame([(None, DAY, 1), (None, DAY + dt.timedelta(hours=3), 2), (1, DAY, 5)], "g BIGINT, t TIMESTAMP_NTZ, v INT")
    out = running(df.withColumn(BUCKET_COL, hour_bucket("t")), ["g"], [F.col("t")], F.col("v"), "sum", "s")
    assert sorted((r["v"], r["s"]) for r in out.collect()) == [(1, 1), (2, 3), (5, 5)]


def test_spells_of_a_missing_patient(spark):
    rows = [(None, 1, "EM", DAY, DAY), (None, 2, "HOSP", DAY + dt.timedelta(hours=5), None)]
    eps = spark.createDataFrame(rows, "patient_ref BIGINT, episode_ref BIGINT, episode_type_ref STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ")
    assert [(r["spell_no"], r["spell_episodes"]) for r in stays.care_spells(eps).collect()] == [(1, 2), (1, 2)]


def test_pivot_does_not_count_a_missing_patient(spark):
    rows = [(1, "12", "A1", DAY), (None, "12", "A1", DAY)]
    df = spark.createDataFrame(rows, "patient_ref BIGINT, catalog STRING, code STRING, start_date TIMESTAMP_NTZ")
    assert clinical.category_year_pivot(df, {"a": ("A",)}, 2024, 2024).first()["2024"] == 1


def test_rows_with_another_load_stamp_are_no_repeats(spark):
    ddl = "patient_ref BIGINT, episode_ref BIGINT, episode_type_ref STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, load_date TIMESTAMP_NTZ"
    row = (1, 1, "EM", DAY, None, DAY)
    eps = spark.createDataFrame([row, row, (*row[:5], DAY + dt.timedelta(days=1))], ddl)
    accepted, rejected = quality.validate_episodes(eps, spark.createDataFrame([(1,)], "patient_ref BIGINT"))
    assert accepted.columns == eps.columns and accepted.count() == 2
    assert [r["reason"] for r in rejected.collect()] == ["repeated"]


def test_every_fact_table_has_a_row(spark):
    ddl = "patient_ref BIGINT, episode_ref BIGINT"
    facts = {"full": spark.createDataFrame([(1, 1), (1, None), (2, 1), (1, 9)], ddl), "empty": spark.createDataFrame([], ddl)}
    out = quality.orphan_references(spark.createDataFrame([(1, 1)], ddl), facts)
    assert sorted(map(tuple, out.collect())) == [("empty", 0, 0, 0, 0), ("full", 4, 1, 1, 1)]
