"""Nearest neighbours along an ordered axis, such as patients with almost the same birth date.

Cases are not compared with all candidates near them. Days on which candidates lie are numbered in order, so the
nearest days of a case are the few numbers before and after its own place, and each day keeps only as many candidates
as a case can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.sequencing import BUCKET_COL, running


def nearest_by_date(
    cases: DataFrame, candidates: DataFrame, group_col: str, date_col: str, id_col: str, k: int, max_days: int
) -> DataFrame:
    """(group, date, ``match_no``, ``match``, ``days_apart``): the ``k`` nearest candidates of each day with a case.

    A candidate fits if its group is equal and its date lies at most ``max_days`` away; ties go to the smaller id.
    ``days_apart`` is the candidate's date minus the case's. Rows without a group or date play no part.

    The places of days are running counts, split by year and carried from one year to the next, so no task holds a
    whole group. Of candidates with one date only the ``k`` smallest ids leave their task.
    """
    key = [group_col, date_col]
    smallest = Window.partitionBy(*key).orderBy(id_col)
    few = candidates.select(*key, id_col).dropna().withColumn("_rn", F.row_number().over(smallest)).where(F.col("_rn") <= k)
    days = few.groupBy(*key).agg(F.collect_list(id_col).alias("_ids"))
    wanted = cases.select(*key).dropna().distinct()
    # At equal dates the candidates' day comes first, so a case's place is that of the last day up to its own.
    both = days.withColumn("_case", F.lit(0)).unionByName(wanted.withColumn("_case", F.lit(1)), allowMissingColumns=True)
    both = both.withColumn(BUCKET_COL, F.year(date_col))
    placed = running(both, [group_col], [F.col(date_col), F.col("_case")], 1 - F.col("_case"), "sum", "_place").drop(BUCKET_COL)
    near = placed.where("_case = 1").select(*key, F.explode(F.sequence(F.col("_place") - k + 1, F.col("_place") + k)).alias("_place"))
    found = placed.where("_case = 0").select(group_col, F.col(date_col).alias("_date"), "_ids", "_place")
    apart = F.datediff("_date", date_col)
    matches = near.join(found, [group_col, "_place"]).where(F.abs(apart) <= max_days).select(
        *key, F.explode("_ids").alias("match"), apart.alias("days_apart")
    )
    order = F.array_sort(F.collect_list(F.struct(F.abs("days_apart").alias("far"), "match", "days_apart")))
    best = matches.groupBy(*key).agg(F.slice(order, 1, k).alias("_best")).select(*key, F.posexplode("_best").alias("_at", "_m"))
    return best.select(*key, (F.col("_at") + 1).alias("match_no"), "_m.match", "_m.days_apart")
