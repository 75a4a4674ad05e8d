"""Sources and sinks: CSV round trips, nested JSON reports, year-partitioned extracts, row numbering."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.operators.sequencing import number_within_groups
from cohortkit.plans import clinical, notes
from cohortkit.sources.files import read_csv, read_reports_json, write_csv, write_one_csv
from cohortkit.sources.warehouse import read_table
from tests.conftest import rows_of


def test_csv_round_trip_keeps_codes_and_quotes(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out.csv"
    rows = [("039", 'say "hi", ok', dt.date(2024, 2, 29), None), ("0842", " padded ", None, 7)]
    df = spark.createDataFrame(rows, "code STRING, text STRING, day DATE, n BIGINT")
    write_one_csv(df.repartition(3), path, [F.col("code")])
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    assert text.splitlines()[0] == "code,text,day,n"
    assert '"say ""hi"", ok"' in text and "2024-02-29" in text
    back = read_csv(spark, path, "code STRING, text STRING, day DATE, n BIGINT").orderBy("code").collect()
    assert [tuple(r) for r in back] == [rows[0], rows[1]]
    write_csv(df, f"{path}-parts", order_by=[F.col("code")])
    assert [tuple(r) for r in read_csv(spark, f"{path}-parts", "code STRING, text STRING, day DATE, n BIGINT").orderBy("code").collect()] == rows


def test_reports_json_with_declared_schema(spark, sf001):
    folder = tempfile.mkdtemp(prefix="json-")
    reports = read_table(spark, sf001, "clinical_reports")
    reports.write.mode("overwrite").json(f"{folder}/reports")
    back = read_reports_json(spark, f"{folder}/reports", multi_line=False)
    assert back.schema == reports.schema
    assert back.count() == reports.count()
    expected = rows_of(notes.ingest_reports(spark, sf001))
    assert rows_of(notes.ingest_reports(spark, sf001, json_path=f"{folder}/reports", out_dir=f"{folder}/ingest")) == expected
    os.mkdir(f"{folder}/broken")
    with open(f"{folder}/broken/a.json", "w", encoding="utf-8") as fh:  # cut off on purpose
        fh.write('{"id": "1", "version": "0", "creation_date": "2024-01-01"}\n{"id": "2", "vers')
    assert notes.ingest_reports(spark, sf001, json_path=f"{folder}/broken", out_dir=f"{folder}/out").count() == 1
    kept = spark.read.parquet(f"{folder}/out/quarantine").select("reject_reason", "malformed_record").collect()
    assert [tuple(r) for r in kept] == [("malformed", '{"id": "2", "vers')]


def test_yearly_extract_writes_one_folder_per_year(spark, sf001):
    out = tempfile.mkdtemp(prefix="years-") + "/extract"
    first = clinical.yearly_partitioned_extract(spark, sf001, 2020, 2024, out_path=out)
    n = first.count()
    n_2022 = first.where("year = 2022").count()
    folders = sorted(d for d in os.listdir(out) if d.startswith("year="))
    assert folders == [f"year={y}" for y in range(2020, 2025)]
    second = clinical.yearly_partitioned_extract(spark, sf001, 2022, 2022, out_path=out)
    assert spark.read.parquet(out).count() == n
    assert second.count() == n_2022
    emptied = tempfile.mkdtemp(prefix="emptied-")
    read_table(spark, sf001, "provisions").where("year(start_date) != 2022").write.parquet(f"{emptied}/provisions.parquet")
    assert clinical.yearly_partitioned_extract(spark, emptied, 2022, 2023, out_path=out).where("year = 2022").isEmpty()
    assert spark.read.parquet(out).count() == n - n_2022


def test_numbering_matches_row_number_with_a_hot_group(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(hours=i % 97), float(i % 5)) for i in range(3000)]
    rows += [(p, base + dt.timedelta(days=p), None) for p in range(2, 40)]
    df = spark.createDataFrame(rows, "g BIGINT, t TIMESTAMP_NTZ, v DOUBLE")
    order = [F.col("t"), F.asc_nulls_last("v")]
    ours = number_within_groups(df, ["g"], order, F.to_date("t")).groupBy("g", "t", "v").agg(
        F.sort_array(F.collect_list("seq")).alias("s"))
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order))).groupBy(
        "g", "t", "v").agg(F.sort_array(F.collect_list("seq")).alias("s"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))
