"""Data-quality checks: episode validation, referential orphans and repeated loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.codesets import EPISODE_TYPES

def validate_episodes(
    episodes: DataFrame, demographics: DataFrame, types: tuple[str, ...] = EPISODE_TYPES
) -> tuple[DataFrame, DataFrame]:
    """Split episode rows into accepted rows and quarantined rows with the first check each fails.

    Checks, in order: ``end_before_start``, ``unknown_type``, ``unknown_patient`` and ``repeated`` (of k
    identical rows passing the earlier checks, k-1 fail). Identical rows are counted with an aggregate
    combined map-side, so a heavily repeated row never gathers its copies in one task; the surplus
    copies are regenerated from the count.
    """
    columns = episodes.columns
    known = demographics.select("patient_ref").distinct().withColumn("_known", F.lit(True))
    rows = episodes.join(known, "patient_ref", "left")
    reason = (
        F.when(F.col("end_date") < F.col("start_date"), "end_before_start")
        .when(F.col("episode_type_ref").isNull() | ~F.col("episode_type_ref").isin(list(types)), "unknown_type")
        .when(F.col("_known").isNull(), "unknown_patient")
    )
    tagged = rows.select(*columns, reason.alias("reason"))
    early = tagged.where(F.col("reason").isNotNull()).select(*columns, "reason")
    copies = tagged.where(F.col("reason").isNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    accepted = copies.select(*columns)
    repeated = copies.where(F.col("_n") > 1).select(
        *columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")
    ).select(*columns, F.lit("repeated").alias("reason"))
    return accepted, early.unionByName(repeated)


def orphan_references(episodes: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact table: rows, and rows with no episode, an unknown episode or another patient's episode.

    Each table is first reduced to counts per (patient, episode) pair, combined map-side; the pairs of
    all tables are stacked and checked against the episode keys with two joins in total.
    """
    pairs = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("patient_ref", "episode_ref").agg(F.count(F.lit(1)).alias("_n")).withColumn("table_name", F.lit(name))
            for name, df in facts.items()
        ],
    )
    ep_keys = episodes.select("episode_ref").distinct().withColumn("_ep_known", F.lit(True))
    ep_pairs = episodes.select("episode_ref", "patient_ref").distinct().withColumn("_pair_known", F.lit(True))
    # Rows without an episode need no look-up; left in, they would all meet in one task.
    keyed, bare = pairs.where("episode_ref is not null"), pairs.where("episode_ref is null")
    checked = keyed.join(ep_keys, "episode_ref", "left").join(ep_pairs, ["episode_ref", "patient_ref"], "left")
    names = pairs.sparkSession.createDataFrame([(name,) for name in facts], "table_name STRING")
    checked = checked.unionByName(bare, allowMissingColumns=True).unionByName(names, allowMissingColumns=True)
    n = F.coalesce("_n", F.lit(0))  # the row that every table has, also an empty one
    zero = F.lit(0)
    out = checked.groupBy("table_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("episode_ref").isNull(), n).otherwise(zero)).alias("null_episode"),
        F.sum(F.when(F.col("episode_ref").isNotNull() & F.col("_ep_known").isNull(), n).otherwise(zero)).alias(
            "unknown_episode"
        ),
        F.sum(F.when(F.col("_ep_known") & F.col("_pair_known").isNull(), n).otherwise(zero)).alias("other_patient"),
    )
    return out.select(*[F.col(c).cast("bigint").alias(c) if c != "table_name" else F.col(c) for c in out.columns])


def duplicate_load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, nested included, NULL equal to NULL) and surplus.

    Rows are grouped by every column with a count, combined map-side, so copies of one row never meet in a
    single task before being counted.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.withColumn("surplus", F.col("rows") - F.col("distinct_rows"))
