"""Physical-plan checks: no Python UDFs, no Cartesian products or nested-loop joins, one fact scan where
one is enough, and filters that reach the Parquet scan."""

from __future__ import annotations

import pytest

from cohortkit.plans import clinical, cohort, notes, stays
from tests.test_against_sql import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

LAZY_JOBS = [job for job, _ in CASES if job.__module__.startswith("cohortkit.plans")] + [
    cohort.ct_extract_frame, cohort.anchor_imaging_frame,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_slow_operators(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def scans_of(text: str, table: str) -> int:
    return text.count(f"{table}.parquet]")


def test_flagship_reads_provisions_once_with_pushdown(spark, sf001):
    text = plan_text(cohort.ct_extract_frame(spark, sf001))
    assert scans_of(text, "provisions") == 1
    assert "PushedFilters: [IsNotNull(category), IsNotNull(level_1_ref)" in text


def test_category_pivot_reads_procedures_once(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = plan_text(clinical.category_year_pivot(spark, sf001))
    assert scans_of(text, "procedures") == 1
    assert "StringStartsWith" in text


def test_stay_scans_split_by_episode_and_day(spark, sf001):
    text = plan_text(stays.stay_metrics(spark, sf001))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("_b#" in line.split("windowspecdefinition(")[1].split(",")[1] or
                           "_b#" in line.split("windowspecdefinition(")[1] for line in windows)
    assert "hashpartitioning(episode_ref" in text


def test_note_counts_do_not_read_text(spark, sf001):
    text = plan_text(notes.report_type_counts(spark, sf001))
    assert "sections" not in text.split("ReadSchema:")[1].split("\n")[0]
