"""Tables for a research group, with release numbers in place of patient and episode numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.operators.sequencing import number_in_order


def release_numbers(refs: DataFrame, folder: str, name: str) -> DataFrame:
    """(``ref``, ``number``): the distinct values of a one-column table, numbered from 1 in random order.

    The order is drawn once and written, so neither a number nor its neighbours tell anything about the original.
    """
    drawn = saved(refs.toDF("ref").dropna().distinct().withColumn("draw", F.rand()), folder, f"{name}_draw")
    return saved(number_in_order(drawn, [F.col("draw"), F.col("ref")], f"{folder}/{name}_order").select("ref", "number"), folder, name)


def release_tables(tables: dict[str, DataFrame], patients: DataFrame, out_dir: str, keys_dir: str) -> DataFrame:
    """Write the distinct rows of ``patients`` (one column) from each table below ``out_dir``, and count them.

    ``patient_ref`` and ``episode_ref`` become release numbers, the same in all tables; other values don't change. The
    lists of numbers go to ``keys_dir``, apart from the release. Returns ``table_name``, ``rows``, ``patients`` and
    ``episodes``, with a row for each table.
    """
    spark = patients.sparkSession
    people = patients.toDF("patient_ref").dropna().distinct()
    own = {name: table.join(people, "patient_ref", "left_semi") for name, table in tables.items()}
    episodes = reduce(DataFrame.unionByName, [t.select("episode_ref").distinct() for t in own.values() if "episode_ref" in t.columns])
    numbers = {"patient_ref": release_numbers(people, keys_dir, "patients"), "episode_ref": release_numbers(episodes, keys_dir, "episodes")}
    counts = []
    for name, table in own.items():
        released = table.distinct()
        for key in [k for k in numbers if k in table.columns]:
            released = released.join(numbers[key].withColumnsRenamed({"ref": key, "number": f"_{key}"}), key, "left")
            released = released.select(*(F.col(f"_{key}").alias(key) if c == key else F.col(c) for c in released.columns if c != f"_{key}"))
        written = saved(released.select(*table.columns), out_dir, name)
        episodes = F.countDistinct("episode_ref") if "episode_ref" in table.columns else F.lit(0).cast("long")
        counts.append(written.agg(F.count("*").alias("rows"), F.countDistinct("patient_ref").alias("patients"), episodes.alias("episodes")).select(
            F.lit(name).alias("table_name"), "*"))
    return saved(reduce(DataFrame.unionByName, counts), keys_dir, "counts")
