"""Distinct counts stored by batch against counts over all rows, with a batch tried twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators.distinct_counts import add_batch, distinct_counts


def test_batches_merge_and_can_be_repeated(spark, tmp_path):
    rows = spark.range(4000).select(
        (F.col("id") % 7).alias("month"), F.when(F.col("id") % 11 > 0, F.col("id") * 10**6 % 1013).alias("patient"), (F.col("id") % 90).cast("string").alias("note")
    )
    path, counted = str(tmp_path / "store"), {"patients": "patient", "notes": "note"}
    groups = {"month": F.col("month"), "odd": F.col("month") % 2 == 1}
    for batch, low in (("a", 0), ("b", 3), ("b", 3), ("a", 0)):
        add_batch(rows.where(F.col("month").between(low, low + 3)), path, batch, groups, counted)
    for by in (["month"], ["odd"], []):
        want = rows.select("*", *[c.alias(n) for n, c in groups.items() if n != "month"]).groupBy(*by).agg(
            F.count_distinct("patient").alias("patients"), F.count_distinct("note").alias("notes"))
        assert sorted(map(tuple, distinct_counts(spark, path, by, list(counted)).collect())) == sorted(map(tuple, want.collect()))
