"""Ward stays, care-level runs, emergency links and care spells on rows built for the test,
checked against brute-force versions where the definition allows one."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from cohortkit.operators.stays import (
    care_level_runs,
    care_spells,
    emergency_to_admission,
    predominant_unit,
    sessionize_stays,
    stay_metrics,
)
from cohortkit.schemas import table_schema
from cohortkit.sources.warehouse import read_table

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
P0, P1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def movements(spark, rows):
    """Rows of (episode, start, end, unit, care level type); other columns filled so that equal rows repeat exactly."""
    full = [
        (1, ep, s, e, 10, "M", "M", unit, unit, clt or "WARD", "F", s, rows.index((ep, s, e, unit, clt)))
        for ep, s, e, unit, clt in rows
    ]
    return spark.createDataFrame(full, table_schema("movements"))


def test_gap_tolerance(spark):
    rows = [
        (1, at(0), at(60), "G7E", None),
        (1, at(60 + 5 + 59 / 60), at(120), "G7E", None),   # 5:59 gap continues
        (1, at(126), at(180), "G7W", None),                 # 6:00 gap starts a new stay
        (1, at(174), at(240), "G7W", None),                 # 6:00 overlap starts a new stay
        (1, at(240), None, "G7W", None),                    # open, touching
        (2, at(0), at(30), "G7E", None),
        (2, at(0), at(45), "G7W", None),                    # 30 min overlap opens a stay; equal starts share the id
    ]
    out = sessionize_stays(movements(spark, rows), ("G7E", "G7W"), P0, P1).orderBy("episode_ref", "start_date", "effective_end")
    got = [(r["episode_ref"], r["is_new_stay"], r["stay_id"]) for r in out.collect()]
    assert got == [(1, 1, 1), (1, 0, 1), (1, 1, 2), (1, 1, 3), (1, 0, 3), (2, 1, 2), (2, 1, 2)]


def test_each_kept_movement_in_exactly_one_stay(spark, sf001):
    m = read_table(spark, sf001, "movements")
    stays = sessionize_stays(m, ("G7E", "G7W"), P0, P1)
    kept = m.where(F.col("ou_loc_ref").isin("G7E", "G7W") & F.col("place_ref").isNotNull()).count()
    assert stays.where(F.col("stay_id").isNull()).count() == 0
    assert stays.count() <= kept
    assert stays.repartition(7).groupBy("episode_ref").agg(F.min("stay_id")).where("`min(stay_id)` <> 1").count() == 0


def test_predominant_ties_and_flags(spark):
    rows = [
        (1, at(0), at(30), "G7W", None),
        (1, at(30), at(60), "G7E", None),   # equal minutes: G7W entered first wins
        (2, at(0), None, "G7E", None),
        (2, at(0), None, "G7W", None),
    ]
    m = sessionize_stays(movements(spark, rows), ("G7E", "G7W"), P0, P1)
    pred = {r["episode_ref"]: r["assigned_unit"] for r in predominant_unit(m).collect()}
    assert pred[1] == "G7W"
    assert pred[2] == "G7E"
    metrics = {r["episode_ref"]: r for r in stay_metrics(m, 2024, ("G7E", "G7W")).collect()}
    assert metrics[1]["still_admitted"] == "No" and metrics[1]["has_open_movement"] is False
    assert metrics[1]["minutes_G7E"] == 30 and metrics[1]["minutes_G7W"] == 30
    assert metrics[2]["still_admitted"] == "Yes" and metrics[2]["discharge_date"] is None


def test_care_level_runs(spark):
    rows = [
        (1, at(0), at(10), "G7E", "WARD"),
        (1, at(10), at(20), "ICU1", "ICU"),
        (1, at(20), at(30), "ICU2", "ICU"),
        (1, at(30), None, "G7E", "WARD"),
        (1, at(30), None, "G7E", "WARD"),   # exact repeat counts once
    ]
    runs = [(r["run_no"], r["care_level_type_ref"], r["num_movements"], r["run_end"])
            for r in care_level_runs(movements(spark, rows)).orderBy("run_no").collect()]
    assert runs == [(1, "WARD", 1, at(10)), (2, "ICU", 2, at(30)), (3, "WARD", 1, None)]


def episodes_df(spark, rows):
    return spark.createDataFrame(
        [(p, e, t, s, end, s) for p, e, t, s, end in rows], table_schema("episodes")
    )


def test_emergency_link_matches_brute_force(spark, sf001):
    eps = read_table(spark, sf001, "episodes")
    got = {r["em_episode_ref"]: r["adm_episode_ref"] for r in emergency_to_admission(eps).collect()}
    rows = eps.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date").distinct().collect()
    as_of, gap = dt.datetime(2026, 1, 1), dt.timedelta(hours=24)
    expected = {}
    for em in (r for r in rows if r["episode_type_ref"] == "EM"):
        limit = (em["end_date"] or as_of) + gap
        cands = [a for a in rows if a["episode_type_ref"] in ("HOSP", "HOSP_IQ") and a["patient_ref"] == em["patient_ref"]
                 and em["start_date"] <= a["start_date"] <= limit]
        best = min(cands, key=lambda a: (a["start_date"], a["episode_ref"]), default=None)
        expected[em["episode_ref"]] = best["episode_ref"] if best else None
    assert got == expected


def spells_brute_force(rows, gap=dt.timedelta(hours=24), as_of=dt.datetime(2026, 1, 1)):
    """Connected components of the link relation, by repeated merging of linked pairs."""
    eff = {r[1]: (r[4] or as_of) for r in rows}
    group = {r[1]: r[1] for r in rows}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0] and a[3] <= eff[b[1]] + gap and b[3] <= eff[a[1]] + gap:
            group[find(a[1])] = find(b[1])
    return {r[1]: find(r[1]) for r in rows}


def test_care_spells_match_components(spark):
    d = dt.datetime(2024, 5, 1)
    rows = [
        (1, 10, "EM", d, d + dt.timedelta(hours=5)),
        (1, 11, "HOSP", d + dt.timedelta(hours=20), d + dt.timedelta(days=3)),
        (1, 12, "HAH", d + dt.timedelta(days=3, hours=23), d + dt.timedelta(days=9)),
        (1, 13, "EM", d + dt.timedelta(days=30), d + dt.timedelta(days=30, hours=2)),
        (1, 14, "HOSP", d + dt.timedelta(days=1), d + dt.timedelta(days=40)),   # bridges 13 into the spell
        (2, 20, "EM", d, None),
        (2, 21, "AM", d, d),                                                  # type not chained
        (3, 30, "HOSP", d, d - dt.timedelta(days=1)),                         # ends before it starts: left out
    ]
    out = {r["episode_ref"]: r for r in care_spells(episodes_df(spark, rows)).collect()}
    assert set(out) == {10, 11, 12, 13, 14, 20}
    kept = [r for r in rows if r[2] != "AM" and r[1] != 30]
    comp = spells_brute_force(kept)
    for a, b in itertools.combinations(kept, 2):
        same = comp[a[1]] == comp[b[1]]
        assert same == ((out[a[1]]["patient_ref"], out[a[1]]["spell_no"]) == (out[b[1]]["patient_ref"], out[b[1]]["spell_no"]))
    assert out[10]["spell_episodes"] == 5 and out[20]["spell_no"] == 1


def test_care_spells_on_tables_match_components(spark, sf001):
    eps = read_table(spark, sf001, "episodes")
    out = {r["episode_ref"]: (r["patient_ref"], r["spell_no"]) for r in care_spells(eps).collect()}
    rows = [tuple(r) for r in eps.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date")
            .distinct().where("episode_type_ref IN ('EM','HOSP','HOSP_IQ','HAH')")
            .where("end_date IS NULL OR end_date >= start_date").collect()]
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[0], []).append(r)
    for patient_rows in by_patient.values():
        comp = spells_brute_force(patient_rows)
        for a, b in itertools.combinations(patient_rows, 2):
            assert (comp[a[1]] == comp[b[1]]) == (out[a[1]] == out[b[1]])


def test_stays_survive_repartitioning(spark, sf001):
    from tests.conftest import rows_of

    m = read_table(spark, sf001, "movements")
    plain = stay_metrics(sessionize_stays(m, ("G7E", "G7W"), P0, P1), 2024, ("G7E", "G7W"))
    shuffled = stay_metrics(sessionize_stays(m.repartition(13), ("G7E", "G7W"), P0, P1), 2024, ("G7E", "G7W"))
    assert rows_of(plain) == rows_of(shuffled)
