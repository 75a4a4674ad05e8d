"""Exact distinct counts that grow by batches: new rows are added without reading old ones again.

Every counted value gets a number of its own, once. A batch stores, for each group, a bitmap of the numbers it holds.
Bitmaps of different batches and groups merge, so counts by month, by type or in all come from one small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.sequencing import number_in_order
from cohortkit.session import run_folder

NUMBERS = "what STRING, value STRING, number BIGINT, batch STRING"


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored batches below ``path``; empty before the first one."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not there.getFileSystem(spark._jsc.hadoopConfiguration()).exists(there):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def add_batch(rows: DataFrame, path: str, batch: str, by: dict[str, Column], counted: dict[str, str]) -> None:
    """Store the distinct values of ``rows`` below ``path`` as ``batch``, replacing an earlier try of the same batch.

    ``by`` names the groups, ``counted`` maps each count to its column; NULLs aren't counted. A batch reads the list of
    values seen so far, but no earlier rows. Batches are added one at a time.
    """
    spark = rows.sparkSession
    each = F.explode(F.array(*(F.struct(F.lit(what).alias("what"), F.col(c).cast("string").alias("value")) for what, c in counted.items())))
    values = rows.select(*(c.alias(name) for name, c in by.items()), each.alias("v")).select(*by, "v.*").where("value is not null").distinct()
    known = _batches(spark, f"{path}/numbers", NUMBERS).where(F.col("batch") != batch)
    last = known.agg(F.max("number")).first()[0] or 0
    new = values.select("what", "value").distinct().join(known, ["what", "value"], "left_anti")
    new = number_in_order(new, [F.col("what"), F.col("value")], run_folder(spark, "distinct_counts"))
    new.withColumn("number", F.col("number") + last).write.mode("overwrite").parquet(f"{path}/numbers/batch={batch}")
    numbers = spark.read.schema(NUMBERS).parquet(f"{path}/numbers").select("what", "value", "number")
    bits = values.join(numbers, ["what", "value"]).groupBy(*by, "what", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    bits.write.mode("overwrite").parquet(f"{path}/bitmaps/batch={batch}")


def distinct_counts(spark: SparkSession, path: str, by: list[str], counted: list[str]) -> DataFrame:
    """The stored counts by any of the groups the batches were stored with; one row in all if ``by`` is empty."""
    bits = spark.read.parquet(f"{path}/bitmaps")
    merged = bits.groupBy(*by, "what", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    return merged.groupBy(*by).agg(*(F.coalesce(F.sum(F.when(F.col("what") == c, F.col("n"))), F.lit(0)).alias(c) for c in counted))
