"""Edge cases of the extracts, joins and stay rules on rows built for the test."""

from __future__ import annotations

import datetime as dt

from cohortkit.functions.dates import split_wall_clock_text
from cohortkit.operators.clinical import category_year_pivot, surgery_detail
from cohortkit.operators.stays import sessionize_stays, stay_metrics, ward_stay_report
from cohortkit.operators.temporal import anchor_window_join, interval_exists_join, interval_join
from cohortkit.plans.cohort import build_ct_extract, coverage
from cohortkit.schemas import table_schema

D = dt.datetime


def provisions(spark, rows):
    """Rows of (patient, code, start); the other provision columns are filled for the test."""
    full = [
        (p, 50, "M", code, f"Study {code}", "DIM", "Imaging", "039", "CT", "ABD", "Abdomen", 6, start, start,
         f"RX{i:06d}", "M", None, None)
        for i, (p, code, start) in enumerate(rows)
    ]
    return spark.createDataFrame(full, table_schema("provisions"))


def test_split_wall_clock_text(spark):
    df = spark.createDataFrame([("2024-07-01T00:30:00+02:00",), ("2024-07-01",)], "t STRING")
    got = [tuple(r) for r in df.select(*split_wall_clock_text("t")).collect()]
    assert got == [(dt.date(2024, 7, 1), "00:30:00"), (dt.date(2024, 7, 1), None)]


def test_anchor_window_clamps_month_ends(spark):
    cases = spark.createDataFrame([("C1", 1, dt.date(2024, 8, 31))], "codi_cas STRING, nhc BIGINT, data_donacio DATE")
    ev = provisions(spark, [(1, "8410", D(2024, 2, 29)), (1, "8410", D(2024, 2, 28, 23, 59, 59)),
                            (1, "8410", D(2025, 2, 28, 23, 59)), (1, "8410", D(2025, 3, 1))])
    got = sorted(r["start_date"] for r in anchor_window_join(cases, ev, "data_donacio", "nhc", "patient_ref", "start_date").collect())
    assert got == [D(2024, 2, 29), D(2025, 2, 28, 23, 59)]


def test_two_cases_of_one_patient_near_one_study(spark):
    cases = spark.createDataFrame([("C1", 1, dt.date(2024, 5, 1)), ("C2", 1, dt.date(2024, 6, 1))],
                                  "codi_cas STRING, nhc BIGINT, data_donacio DATE")
    ev = provisions(spark, [(1, "8410", D(2024, 5, 20))])
    assert anchor_window_join(cases, ev, "data_donacio", "nhc", "patient_ref", "start_date").count() == 2


def test_interval_end_is_out_for_placement_and_in_for_existence(spark):
    iv = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 2))], "patient_ref BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ")
    pts = spark.createDataFrame([(1, D(2024, 1, 2))], "patient_ref BIGINT, t TIMESTAMP_NTZ")
    assert interval_join(pts, iv, "patient_ref", "t").count() == 0
    assert interval_exists_join(iv, pts, ["patient_ref"], "t", "start_date", "end_date").count() == 1


def test_ct_extract_keeps_patients_without_window_studies(spark):
    cohort = spark.createDataFrame([(1, "CRC"), (2, "LynchP"), (3, "Control")], "sap BIGINT, status STRING")
    demo = spark.createDataFrame([(1, dt.date(1950, 1, 1), 1, None, None, None, None, D(2024, 1, 1))], table_schema("demographics"))
    ev = provisions(spark, [(1, "8410", D(2010, 3, 4, 10, 0)), (2, "8410", D(2019, 12, 31, 23, 0)), (2, "9999", D(2021, 1, 1))])
    extract = build_ct_extract(cohort, demo, ev)
    rows = {(r["nhc"], r["prestacion"], r["hora_prueba"], r["sexo"]) for r in extract.collect()}
    assert rows == {(1, "8410", "10:00:00", "Hombre"), (2, None, None, None)}
    cov = {r["status"]: tuple(r)[1:] for r in coverage(extract).collect()}
    assert cov == {"CRC": (1, 1, 1), "LynchP": (0, 0, 1)}


def test_category_pivot_counts_a_patient_once_per_year(spark):
    rows = [(1, 10, "U", "M", "12", code, "Hip", None, None, None, "P", start, start)
            for code, start in (("81.51", D(2020, 3, 1)), ("0SR9", D(2020, 6, 1)))]
    procs = spark.createDataFrame(rows, table_schema("procedures"))
    out = category_year_pivot(procs, {"Hip replacement": ("81.51", "0SR9")}, 2019, 2021).collect()
    assert [tuple(r) for r in out] == [("Hip replacement", 0, 1, 0)]


def test_surgery_team_times_events(spark):
    surgery = spark.createDataFrame([(7, 1)], "surgery_ref BIGINT, patient_ref BIGINT")
    team = spark.createDataFrame([(7, "A"), (7, "B")], "surgery_ref BIGINT, member STRING")
    events = spark.createDataFrame([(7, "in"), (7, "cut"), (7, "out")], "surgery_ref BIGINT, event STRING")
    assert surgery_detail(surgery, team, events).count() == 6


def movement_rows(spark, rows):
    full = [(1, ep, s, e, 10, "M", "M", unit, unit, "WARD", "F", s, 1) for ep, s, e, unit in rows]
    return spark.createDataFrame(full, table_schema("movements"))


def test_gaps_and_overlaps(spark):
    t = D(2024, 4, 1, 8)
    def m(minutes):
        return t + dt.timedelta(minutes=minutes)

    rows = [
        (1, m(0), m(60), "G7E"),
        (1, m(58), m(120), "G7E"),      # -2:00 overlap: same stay
        (1, m(110), m(180), "G7E"),     # -10:00 overlap: new stay
    ]
    out = sessionize_stays(movement_rows(spark, rows), ("G7E",), D(2024, 1, 1), D(2024, 12, 31, 23, 59, 59))
    assert [r["stay_id"] for r in out.orderBy("start_date").collect()] == [1, 1, 2]


def test_closed_then_open_is_not_still_admitted_and_stays_need_a_prescription(spark):
    t = D(2024, 4, 1, 8)
    rows = [(1, t, t + dt.timedelta(hours=5), "G7E"), (1, t + dt.timedelta(hours=5), None, "G7E"),
            (2, t, t + dt.timedelta(hours=1), "G7E")]
    stays = sessionize_stays(movement_rows(spark, rows), ("G7E",), D(2024, 1, 1), D(2024, 12, 31, 23, 59, 59))
    metrics = stay_metrics(stays, 2024, ("G7E",))
    assert {r["episode_ref"]: r["still_admitted"] for r in metrics.collect()} == {1: "No", 2: "No"}
    demo = spark.createDataFrame([], table_schema("demographics"))
    deaths = spark.createDataFrame([], table_schema("exitus"))
    rx = spark.createDataFrame([(1, 1, t + dt.timedelta(hours=2))], "patient_ref BIGINT, episode_ref BIGINT, start_drug_date TIMESTAMP_NTZ")
    report = ward_stay_report(metrics, demo, deaths, rx).collect()
    assert [(r["episode_ref"], r["sex"], r["exitus_during_stay"]) for r in report] == [(1, "Not reported", "No")]
