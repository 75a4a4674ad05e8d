"""Microbiology: which antibiotics still work, and which patients may have infected each other."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.codesets import AS_OF
from cohortkit.operators.connected import components, saved
from cohortkit.operators.sequencing import BUCKET_COL, hour_bucket, running
from cohortkit.operators.temporal import effective_end
from cohortkit.session import run_folder


def antibiogram_report(cultures: DataFrame, tests: DataFrame) -> DataFrame:
    """Per year, microbe and antibiotic: cultures tested, those the antibiotic works against, and their share.

    A patient's first tested culture of a microbe counts for the year (ties go to the smaller antibiogram); an
    antibiotic that failed any test of that culture counts as resistant.
    """
    positive = cultures.where("positive = 'X' and micro_ref is not null").select("patient_ref", "antibiogram_ref", "micro_ref", "extrac_date")
    tested = tests.where("antibiotic_ref is not null and sensitivity in ('S', 'R')")
    tested = tested.groupBy("patient_ref", "antibiogram_ref", "antibiotic_ref").agg(F.bool_and(F.col("sensitivity") == "S").alias("works"))
    culture = F.struct("extrac_date", "antibiogram_ref")
    rows = positive.distinct().join(tested, ["patient_ref", "antibiogram_ref"]).withColumn("year", F.year("extrac_date"))
    # The first culture is the least one of each antibiotic or a still earlier one that didn't test it.
    key = ["patient_ref", "micro_ref", "year"]
    per_drug = rows.groupBy(*key, "antibiotic_ref").agg(F.min(culture).alias("culture"), F.min_by("works", culture).alias("works"))
    first = per_drug.groupBy(*key).agg(F.min("culture").alias("culture"))
    counted = per_drug.join(first, [*key, "culture"], "left_semi")
    n, ok = F.count("*"), F.count_if("works")
    return counted.groupBy("year", "micro_ref", "antibiotic_ref").agg(n.alias("tested"), ok.alias("susceptible"), (100.0 * ok / n).alias("pct_susceptible"))


def outbreaks(cultures: DataFrame, movements: DataFrame, within: timedelta = timedelta(days=14), as_of: datetime = AS_OF) -> DataFrame:
    """Groups of positive cultures of one microbe whose patients shared a unit shortly before, one row per culture.

    Two cultures are linked if at some moment, no later than either and at most ``within`` before each, both patients
    were in one unit; links carry on, and groups of a single patient are left out.

    Cultures aren't paired. Each one has the times at which its patient could have met another: stays cut to the days
    before it. In one unit, times that overlap form a chain, found in one ordered pass, and a chain links all its
    cultures to the first one.
    """
    spark = cultures.sparkSession
    folder = run_folder(spark, "outbreaks")
    found = cultures.where("positive = 'X' and micro_ref is not null").select("patient_ref", "micro_ref", "extrac_date").distinct()
    found = saved(found.withColumn("culture", F.monotonically_increasing_id()), folder, "cultures")
    stays = movements.select("patient_ref", "ou_loc_ref", "start_date", effective_end("end_date", as_of).alias("left")).where("start_date < left").distinct()
    since = F.greatest("start_date", F.col("extrac_date") - F.expr(f"INTERVAL {int(within.total_seconds())} SECONDS"))
    # A patient has left at the end of a stay, but is still there at the moment of the culture.
    until = F.least(F.col("left") - F.expr("INTERVAL 1 MICROSECOND"), "extrac_date")
    times = found.join(stays, "patient_ref").select("culture", "micro_ref", "ou_loc_ref", since.alias("since"), until.alias("until"))
    times = saved(times.where("since <= until").withColumn(BUCKET_COL, hour_bucket("since")), folder, "times")
    place, order = ["micro_ref", "ou_loc_ref"], [F.col("since"), F.col("until"), F.col("culture")]
    reached = running(times, place, order, F.col("until"), "max", "reached", include_current=False)
    opens = F.when(F.col("reached").isNull() | (F.col("since") > F.col("reached")), 1).otherwise(0)
    chains = running(reached.withColumn("opens", opens), place, order, F.col("opens"), "sum", "chain")
    chains = saved(chains.select("culture", *place, "chain").distinct(), folder, "chains")
    first = chains.groupBy(*place, "chain").agg(F.min("culture").alias("first"))
    links = chains.join(first, [*place, "chain"]).where("culture != first").select("culture", "first").distinct()
    groups = components(spark, links)
    named = found.join(groups, found["culture"] == groups["node"], "left").withColumn("cluster_id", F.coalesce("component", "culture"))
    clusters = named.groupBy("cluster_id").agg(
        F.countDistinct("patient_ref").alias("patients"), F.min("extrac_date").alias("first_culture"), F.max("extrac_date").alias("last_culture")
    ).where("patients > 1")
    return named.join(clusters, "cluster_id").select(
        "patient_ref", "micro_ref", "extrac_date", "cluster_id", "patients", "first_culture", "last_culture"
    )
