"""Cohort-sheet cleaning and status cohorts on a small sheet written for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators.cleaning import (
    clean_cohort,
    duplicate_ids,
    normalize_headers,
    prepare_cohort,
    profile_table,
    value_counts,
)

SHEET_DDL = "sap STRING, status STRING, date_of_birth STRING, data_donacio STRING, note STRING, empty STRING, fila BIGINT"

# Made-up sheet rows: dirty ids, padded labels, a whitespace-only row and an empty row.
SHEET = [
    ("101.0", " CRC\t", "19/02/1971", "12/10/2015", "a", None, 2),
    ("102", "LynchP", "27/7/67", "31/02/85", None, None, 3),
    ("101", "LynchP", "01/01/2014", None, None, None, 4),
    ("  ", "   ", None, None, None, None, 5),
    (None, None, None, None, None, None, 6),
    ("n/a", "CRC", None, None, None, None, 7),
    ("103.5", "crc", "5/3/14", "2024-04-27 00:00:00", None, None, 8),
    ("104", "", None, None, None, None, 9),
]


def sheet(spark):
    return spark.createDataFrame(SHEET, SHEET_DDL)


def test_headers_fold_and_suffix(spark):
    named = lambda *names: normalize_headers(spark.range(1).select(*[F.lit(1).alias(n) for n in names])).columns
    assert named("Date of Birth", "Número d'Història", "!!!") == ["date_of_birth", "numero_dhistoria", "column"]
    assert named("Nº", " a__b \t c ", "x-y", "½", "_id") == ["no", "a_b_c", "xy", "12", "_id"]
    assert named("SAP", "sap", "sap_2") == ["sap", "sap_2", "sap_2_2"]


def test_clean_cohort(spark):
    cleaned, dropped = clean_cohort(sheet(spark))
    assert dropped == ["empty"]
    rows = {r["fila"]: r for r in cleaned.collect()}
    assert sorted(rows) == [2, 3, 4, 5, 7, 8, 9]
    assert rows[2]["sap"] == 101 and rows[2]["status"] == "CRC"
    assert rows[2]["date_of_birth"] == dt.date(1971, 2, 19)
    assert rows[3]["data_donacio"] is None
    assert rows[5]["sap"] is None and rows[5]["status"] == ""
    assert rows[7]["sap"] is None
    assert rows[8]["sap"] == 104 and rows[8]["data_donacio"] == dt.date(2024, 4, 27)


def test_prepare_keeps_first_row_per_id(spark):
    cleaned, _ = clean_cohort(sheet(spark))
    prepared = {r["sap"]: r for r in prepare_cohort(cleaned).collect()}
    assert sorted(prepared) == [101, 102, 104]
    assert prepared[101]["status"] == "CRC" and prepared[101]["fila"] == 2
    # 103.5 rounds half to even into 104, so row 9 repeats that id and the first row (status crc) wins.
    assert prepared[104]["status"] == "crc" and prepared[104]["fila"] == 8


def test_duplicates_and_counts(spark):
    cleaned, _ = clean_cohort(sheet(spark))
    dups = sorted(tuple(r) for r in duplicate_ids(cleaned).collect())
    assert dups == [(101, 2, 1, 2), (104, 2, 1, 2)]
    counts = {r["status"]: (r["n"], r["rank"]) for r in value_counts(prepare_cohort(cleaned), "status").collect()}
    assert counts == {"CRC": (1, 1), "LynchP": (1, 2), "crc": (1, 3)}


def test_profile_shows_counts_only(spark):
    prof = {r["column_name"]: r for r in profile_table(sheet(spark), ignore_for_rows=("fila",)).collect()}
    assert prof["empty"]["populated"] is False
    assert prof["sap"]["filled"] == 6
    assert {r["nonempty_rows"] for r in prof.values()} == {6}
