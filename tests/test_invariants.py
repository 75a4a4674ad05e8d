"""Invariants of the cohort extracts that hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.codesets import STATUS_WINDOWS
from cohortkit.operators.temporal import anchor_window_join
from cohortkit.plans import cohort
from cohortkit.sources.warehouse import read_table
from tests.conftest import rows_of


def test_ct_extract_keeps_every_windowed_patient(spark, sf001):
    extract = cohort.ct_extract_frame(spark, sf001)
    prepared = cohort.status_cohort(spark, sf001).where(F.col("status").isin(list(STATUS_WINDOWS)))
    assert {r[0] for r in extract.select("nhc").distinct().collect()} == {r[0] for r in prepared.select("sap").collect()}
    empty = extract.where(F.col("prestacion").isNull()).groupBy("nhc").count().where("count > 1").count()
    assert empty == 0


def test_anchor_join_same_with_and_without_bounds(spark, sf001):
    cleaned, _ = cohort.cleaned_sheet(spark, sf001)
    cases = cohort.anchor_cases(cleaned)
    studies = cohort.imaging_studies(read_table(spark, sf001, "provisions"))
    args = ("data_donacio", "nhc", "patient_ref", "start_date", 6, 6)
    with_bounds = anchor_window_join(cases, studies, *args, prefilter_bounds=True)
    without = anchor_window_join(cases, studies, *args, prefilter_bounds=False)
    assert rows_of(with_bounds) == rows_of(without)
    assert with_bounds.count() > 0


def test_timeline_numbers_each_patient_from_one(spark, sf001):
    timeline = cohort.patient_timeline(spark, sf001)
    per_patient = timeline.groupBy("nhc").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n"))
    assert per_patient.where("lo <> 1 OR hi <> n").count() == 0


def test_timeline_is_the_same_without_broadcast_joins(spark, sf0001):
    expected = rows_of(cohort.patient_timeline(spark, sf0001))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_of(cohort.patient_timeline(spark, sf0001)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
