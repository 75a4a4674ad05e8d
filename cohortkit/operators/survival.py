"""Survival curves by the product-limit (Kaplan-Meier) method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(people: DataFrame, group_col: str, days_col: str, died_col: str) -> DataFrame:
    """(group, ``days``, ``at_risk``, ``deaths``, ``survival``) for each length of follow-up at which someone died.

    ``people`` has one row per person: days of follow-up, and whether it ended with death. People are counted by day
    first, so the running sums have at most one row for each day of follow-up.
    """
    days = people.groupBy(group_col, F.col(days_col).alias("days")).agg(F.count("*").alias("_n"), F.count_if(died_col).alias("deaths"))
    longest_first = Window.partitionBy(group_col).orderBy(F.desc("days"))
    steps = days.withColumn("at_risk", F.sum("_n").over(longest_first)).where("deaths > 0")
    so_far = Window.partitionBy(group_col).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(group_col, "days", "at_risk", "deaths", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival"))
