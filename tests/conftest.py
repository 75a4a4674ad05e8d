"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection over them.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import duckdb
import pytest

from cohortkit.session import build_session

TABLES = (
    "cohort_sheet", "demographics", "exitus", "episodes", "movements", "provisions", "procedures", "labs", "rc",
    "prescriptions", "administrations", "clinical_reports", "microbiology", "surgeries", "pathology", "dic_lab_loinc",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {}
    session = build_session("cohortkit-tests", master="local[4]", shuffle_partitions=4, conf=conf)
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


def norm(v):
    """A comparable form of a value from Spark or DuckDB (floats rounded, structs as tuples)."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)
