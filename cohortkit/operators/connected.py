"""Connected groups of linked rows, computed without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import run_folder


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written below ``folder`` and read again, so later steps don't depend on how it was made."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every linked node but the smallest of each group.

    ``links`` has two long columns; ``component`` is the smallest node that can be reached. In each pass every
    node hangs its neighbours on the smallest one it knows: larger neighbours first, then smaller ones. The
    number of links never grows, and passes needed grow with the logarithm of the longest chain.
    """
    folder = run_folder(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    now = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), folder, "0")
    state, number = None, 0
    while True:
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        # Larger neighbours now hang on the smallest node; a node itself still keeps its own smallest one below.
        below = larger.where("node != other").distinct()
        least = below.groupBy("node").agg(F.min("other").alias("least"))
        smaller = below.join(least, "node")
        hung = smaller.select("node", F.col("least").alias("other")).unionByName(
            smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other")))
        number += 1
        now = saved(hung.distinct(), folder, str(number))
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component"))
