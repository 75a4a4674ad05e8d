"""Note operators on reports built for the test (the texts and names are made up), plus estimates."""

from __future__ import annotations

from cohortkit.operators import notes as ops
from cohortkit.plans import notes as note_jobs
from cohortkit.plans.notes_sql import MONTHLY_MENTIONS_SQL
from cohortkit.schemas import table_schema
from tests.conftest import sql_rows

# Identifying fields made up for the test.
PERSON = ("Anna", "Puig", "Soler", "CIP1", "600000000", "Carrer 1", "a@example.org", "0000000T", "SS1", "P1")


def report(id_, version, created, type_, sections, patient="7", episode="9", birth="05.03.1990"):
    return (id_, version, created, type_, patient, episode, PERSON, (birth, "08001", "2", "ES"), sections)


def reports(spark, rows):
    return spark.createDataFrame(rows, table_schema("clinical_reports"))


def sec(section_id, index, text):
    return (section_id, index, text)


def sample(spark):
    return reports(spark, [
        report("A", "9", "2024-01-05", "INF_ALTA", [sec("MOTIU", 1, "Febre alta"), sec("ANTECED_PERS", 2, "DIABÈTIC tipus 2")]),
        report("A", "10", "2024-01-05", "INF_ALTA", [sec("ANTECED_PERS", 5, "No diabètic."), sec("MOTIU", 1, "Febre")]),
        report("B", "1", "2024-02-10 10:00:00", "INF_URG", [sec("DIAGNOSTIC", 3, None), sec("CONCLUSIO", 1, "diabetis")]),
        report("B", "x", "2024-02-11", "INF_URG", [sec("CONCLUSIO", 1, "res")]),
        report("C", "0", "bad-date", "NOTA_EVOL", None),
        report("D", "0", "2024-03-01", "NOTA_EVOL", []),
    ])


def test_latest_versions_use_numeric_order(spark):
    latest = {r["id"]: (r["version"], r["n_versions"]) for r in ops.latest_report_versions(sample(spark)).collect()}
    assert latest == {"A": ("10", 2), "B": ("1", 2), "C": ("0", 1), "D": ("0", 1)}


def test_search_and_negation(spark):
    df = sample(spark)
    hits = {(r["report_id"], r["section_id"]) for r in ops.search_notes(df, "diab[eè]t").collect()}
    assert hits == {("A", "ANTECED_PERS"), ("B", "CONCLUSIO")}
    kept = [r["section_snippet"] for r in ops.search_notes(df, "diab[eè]t", negation="no diab[eè]t").collect()]
    assert sorted(kept) == ["DIABÈTIC tipus 2", "diabetis"]
    latest = {r["section_snippet"] for r in ops.search_latest_reports(df, "diab[eè]t").collect()}
    assert latest == {"No diabètic.", "diabetis"}


def test_multi_section_and_joined_text(spark):
    df = sample(spark)
    groups = [r["report_id"] for r in ops.multi_section_match(
        df, [(("ANTECED_PERS",), "diab[eè]t"), (("MOTIU",), "febre")]).collect()]
    assert groups == ["A"]
    text = {r["report_id"]: r["relevant_sections_text"] for r in ops.matching_section_text(
        df, "diab[eè]t|febre", ("MOTIU", "ANTECED_PERS")).collect()}
    # Array position first, then version text ("10" sorts before "9"), never the stored index.
    assert text["A"] == (
        "[ANTECED_PERS] No diabètic.\n[MOTIU] Febre alta\n[MOTIU] Febre\n[ANTECED_PERS] DIABÈTIC tipus 2"
    )


def test_sections_positions_and_privacy(spark):
    df = sample(spark)
    pos = {(r["id"], r["version"], r["section_pos"]): r["section_index"] for r in ops.report_sections(df).collect()}
    assert pos[("A", "10", 1)] == 5 and ("C", "0", 1) not in pos and len(pos) == 7
    private = ops.privacy_projection(df, 4)
    assert "identifiable_data" not in private.columns
    texts = {r["id"] + r["version"]: r["sections"] for r in private.collect()}
    assert texts["A9"][1]["section_text"] == "DIAB" and texts["C0"] is None and texts["D0"] == []


def test_validation_and_age(spark):
    accepted, rejected = ops.validate_reports(sample(spark))
    assert [r["reject_reason"] for r in rejected.collect()] == ["bad_creation_date"]
    summary = {r["id"] + r["version"]: (r["n_sections"], r["n_chars"]) for r in ops.report_summary(accepted).collect()}
    assert summary["D0"] == (0, 0) and summary["B1"] == (2, 8)
    ages = {r["age_years"] for r in ops.report_patient_age(sample(spark)).collect()}
    assert ages == {35}


def test_approximate_mentions_within_five_percent(spark, sf001, duck):
    _, exact = sql_rows(duck, MONTHLY_MENTIONS_SQL)
    est = {r["month"]: r for r in note_jobs.approx_monthly_mentions(spark, sf001).collect()}
    assert set(est) == {row[0] for row in exact}
    for month, patients, episodes, reports_ in exact:
        for value, name in ((patients, "patients_est"), (episodes, "episodes_est"), (reports_, "reports_est")):
            assert abs(est[month][name] - value) <= 0.05 * value


def test_preview_returns_existing_rows(spark, sf001):
    rows = note_jobs.preview_reports(spark, sf001).collect()
    table = {tuple(r) for r in note_jobs._reports(spark, sf001).select("id", "version", "type", "creation_date").collect()}
    assert len(rows) == min(100, len(table)) or len(rows) == 100
    assert all(tuple(r) in table for r in rows)


def test_approximate_category_cells_within_five_percent(spark, sf001, duck):
    from cohortkit.plans import clinical
    from cohortkit.plans.clinical_sql import CATEGORY_YEAR_PATIENTS_SQL

    _, exact = sql_rows(duck, CATEGORY_YEAR_PATIENTS_SQL)
    est = {(r["category"], r["year"]): r["patients_est"] for r in clinical.approx_category_year_patients(spark, sf001).collect()}
    assert set(est) == {(c, y) for c, y, _ in exact}
    for category, year, value in exact:
        assert abs(est[(category, year)] - value) <= 0.05 * value
