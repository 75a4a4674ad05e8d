"""Midnight census: how many patients and beds each unit holds, day by day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.codesets import AS_OF
from cohortkit.functions.dates import date_lit
from cohortkit.operators.temporal import effective_end


def first_midnight(t: Column) -> Column:
    """The date of the first midnight at or after a timestamp."""
    day = t.cast("date")
    return F.when(t == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def daily_census(movements: DataFrame, first: date, last: date, as_of: datetime = AS_OF) -> DataFrame:
    """(``ou_loc_ref``, ``day``, ``patients``, ``beds``) for each unit and day from ``first`` to ``last`` with anyone present.

    A movement is present at the midnights from its start until before its end; open ones run to ``as_of``. A patient
    or bed in several overlapping movements of a unit counts once.

    Movements are not written out day by day. Each adds one on its first day and takes one away after its last; sums
    by patient or bed show when someone comes or leaves, and sums of those changes by unit give the census. Both
    running sums have at most one row a day.
    """
    after = F.date_add(date_lit(last), 1)
    came = F.greatest(first_midnight(F.col("start_date")), date_lit(first))
    left = F.least(first_midnight(effective_end("end_date", as_of)), after)
    spans = movements.select("ou_loc_ref", "patient_ref", "place_ref", came.alias("came"), left.alias("left")).where("came < left")
    who = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("who")) for kind, c in (("patient", "patient_ref"), ("bed", "place_ref")))))
    change = F.explode(F.array(*(F.struct(F.col(c).alias("day"), F.lit(n).alias("n")) for c, n in (("came", 1), ("left", -1)))))
    steps = spans.select("ou_loc_ref", "came", "left", who.alias("w")).select("ou_loc_ref", "w.*", change.alias("c"))
    steps = steps.groupBy("ou_loc_ref", "kind", "who", "c.day").agg(F.sum("c.n").alias("n")).where("n != 0")
    one = Window.partitionBy("ou_loc_ref", "kind", "who").orderBy("day")
    now = F.sum("n").over(one)
    seen = steps.select("ou_loc_ref", "kind", "who", "day", F.signum(now).alias("in_now"), F.signum(now - F.col("n")).alias("in_before"))
    turn = F.col("in_now") - F.col("in_before")
    of = lambda kind: F.sum(F.when((F.col("kind") == kind) & F.col("who").isNotNull(), turn).otherwise(0))
    turns = seen.groupBy("ou_loc_ref", "day").agg(of("patient").alias("patients"), of("bed").alias("beds"), F.sum(turn).alias("present"))
    unit = Window.partitionBy("ou_loc_ref").orderBy("day")
    levels = turns.select("ou_loc_ref", "day", *(F.sum(c).over(unit).cast("long").alias(c) for c in ("patients", "beds", "present")),
                          F.lead("day").over(unit).alias("next"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return levels.where("present > 0").select("ou_loc_ref", days.alias("day"), "patients", "beds")
