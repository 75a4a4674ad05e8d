"""What leaves the warehouse in a release, and what doesn't; nearest matches and censuses on rows built for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from cohortkit.operators.census import daily_census
from cohortkit.operators.nearest import nearest_by_date
from cohortkit.operators.release import release_tables


def test_release_keeps_links_but_no_numbers(spark, tmp_path):
    people = spark.createDataFrame([(10**6 + i, i % 5) for i in range(40)], "patient_ref long, age int")
    events = spark.createDataFrame(
        [(10**6 + i % 50, 10**9 + i % 70 if i % 7 else None, f"e{i % 90}") for i in range(300)], "patient_ref long, episode_ref long, what string"
    )
    chosen = people.where("age < 3").select("patient_ref")
    out, keys = str(tmp_path / "out"), str(tmp_path / "keys")
    counts = {r["table_name"]: r for r in release_tables({"people": people, "events": events}, chosen, out, keys).collect()}
    assert sorted(os.listdir(out)) == ["events", "people"] and (counts["people"]["rows"], counts["people"]["episodes"]) == (24, 0)
    released = spark.read.parquet(f"{out}/events")
    assert released.columns == events.columns
    assert released.agg(F.max("patient_ref"), F.max("episode_ref")).first()[0] <= 24
    back = released
    for name, key in (("patients", "patient_ref"), ("episodes", "episode_ref")):
        numbers = spark.read.parquet(f"{keys}/{name}")
        assert numbers.agg(F.min("number"), F.max("number"), F.count_distinct("number")).first() == (1, numbers.count(), numbers.count())
        back = back.join(numbers.withColumnRenamed("number", key), key, "left").drop(key).withColumnRenamed("ref", key)
    want = events.join(chosen, "patient_ref", "left_semi").distinct()
    assert back.select(*events.columns).exceptAll(want).isEmpty() and back.count() == want.count() == counts["events"]["rows"]
    assert glob.glob(f"{out}/people/*.parquet")


def test_release_of_nobody(spark, tmp_path):
    people = spark.createDataFrame([(1, 2)], "patient_ref long, episode_ref long")
    rows = release_tables({"people": people}, people.select("patient_ref").limit(0), str(tmp_path / "o"), str(tmp_path / "k")).collect()
    assert [tuple(r) for r in rows] == [("people", 0, 0, 0)]


def test_nearest_matches_with_ties_and_crowded_days(spark):
    day = lambda n: dt.date(1999, 12, 20) + dt.timedelta(days=n)
    candidates = [(1, day(10 * (i % 6)), i) for i in range(60, 0, -1)] + [(2, day(3), 99), (None, day(3), 98), (1, None, 97)]
    cases = [(1, day(n)) for n in (-400, -3, 0, 5, 25, 25, 53)] + [(2, day(0)), (3, day(0)), (None, day(3))]
    near = nearest_by_date(
        spark.createDataFrame(cases, "sex int, born date"), spark.createDataFrame(candidates, "sex int, born date, id long"), "sex", "born", "id", 12, 30
    ).collect()
    want = []
    for sex, born in set(cases):
        fits = sorted((abs((b - born).days), i, (b - born).days) for s, b, i in candidates if s == sex and s and b and abs((b - born).days) <= 30)
        want += [(sex, born, n, i, apart) for n, (_, i, apart) in enumerate(fits[:12], 1)]
    assert sorted(map(tuple, near)) == sorted(want)


def test_census_counts_overlaps_once(spark):
    t = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    rows = [
        (1, 5, "U", t(1, 8), t(4)), (1, 5, "U", t(2), t(6, 3)), (1, None, "V", t(2), t(3)), (2, 5, "U", t(3), t(3, 9)),
        (3, 6, "U", t(1, 8), t(1, 20)), (4, 6, "V", t(5), t(4)), (5, 7, "W", t(6), None), (None, 8, "W", t(6), t(7)),
    ]
    moves = spark.createDataFrame(rows + rows, "patient_ref long, place_ref long, ou_loc_ref string, start_date timestamp_ntz, end_date timestamp_ntz")
    got = daily_census(moves, dt.date(2024, 3, 2), dt.date(2024, 3, 7)).collect()
    day = lambda n: dt.date(2024, 3, n)
    assert sorted(map(tuple, got)) == [
        ("U", day(2), 1, 1), ("U", day(3), 2, 1), ("U", day(4), 1, 1), ("U", day(5), 1, 1), ("U", day(6), 1, 1),
        ("V", day(2), 1, 0), ("W", day(6), 1, 2), ("W", day(7), 1, 1),
    ]
