"""Hospital stays rebuilt from bed movements and episodes.

Ordered scans (previous movement, running counts) are split by (episode or patient, start hour), with
per-hour aggregates carrying values across hours, so one episode or patient holding a large share of the
rows does not end up in a single task. Picking "the best row of a group" is done with ``min``/``max`` over a struct, an aggregate that Spark
combines map-side, rather than with ``row_number``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.codesets import AS_OF, INPATIENT_TYPES, REPORT_SEX_DEFAULT, REPORT_SEX_LABELS
from cohortkit.functions.dates import age_years, ntz, whole_units
from cohortkit.operators.sequencing import BUCKET_COL, chain_flags, hour_bucket, join_groups, running
from cohortkit.functions.codes import decode
from cohortkit.operators.temporal import effective_end, interval_exists_join, overlapping

STAY_KEY = ["patient_ref", "episode_ref", "stay_id"]


def movements_in_period(
    movements: DataFrame,
    period_start: datetime,
    period_end: datetime,
    as_of: datetime = AS_OF,
    units: tuple[str, ...] | None = None,
) -> DataFrame:
    """Movements of positive length touching the closed period, open ones running to ``as_of``.

    Adds ``effective_end``. Exact repeats stay, as separate movements.
    """
    m = movements
    if units is not None:
        m = m.where(F.col("ou_loc_ref").isin(list(units)))
    m = m.where(overlapping("start_date", "end_date", period_start, period_end, as_of))
    return m.withColumn("effective_end", effective_end("end_date", as_of))


def sessionize_stays(
    movements: DataFrame,
    units: tuple[str, ...],
    period_start: datetime,
    period_end: datetime,
    as_of: datetime = AS_OF,
    tolerance_minutes: int = 5,
) -> DataFrame:
    """Chain each episode's movements in ``units`` into stays.

    Within an episode, movements are ordered by start, effective end and unit. The gap is the whole
    minutes (truncated toward zero) from the previous movement's effective end to this start; a stay
    starts at the first movement and wherever ``|gap| > tolerance_minutes``, so 5:59 of gap or overlap
    continues a stay and 6:00 starts one. ``stay_id`` counts stay starts at or before this start time,
    so movements starting together share it. Unit and period filters run before chaining.

    The chaining runs per (episode, start hour) in one pass, with each hour's first movement compared to
    the previous hour's last end and the stay count carried from a per-hour table, so an episode with a
    very long movement history is not chained in one task.
    """
    m = movements_in_period(movements, period_start, period_end, as_of, units).where(
        F.col("place_ref").isNotNull()
    ).withColumn(BUCKET_COL, hour_bucket("start_date"))
    # Ties on (start, effective end, unit) have no defined order; further columns break them so every scan
    # of the episode sees the same order.
    tie = [F.col("patient_ref"), F.asc_nulls_last("end_date"), F.asc_nulls_last("place_ref")]
    order = [F.col("start_date"), F.col("effective_end"), F.col("ou_loc_ref"), *tie]
    key = F.struct(
        "start_date", "effective_end", "ou_loc_ref", "patient_ref", F.col("end_date").isNull(), "end_date",
        F.col("place_ref").isNull(), "place_ref",
    )

    def gap_too_large(prev_end, get):
        return F.abs(whole_units("MINUTE", prev_end, get("start_date"))) > tolerance_minutes

    # stay_id counts stay starts with a start at or before this one (a RANGE over the start, ties together).
    stays = chain_flags(m, ["episode_ref"], order, key, "effective_end", ["start_date"], gap_too_large,
                        "is_new_stay", "stay_id", range_on="start_date")
    return stays.drop(BUCKET_COL)


def _unit_minutes(stays: DataFrame) -> DataFrame:
    """Per stay and unit: truncated minutes, first entry and the movement-level facts of the stay."""
    return stays.groupBy(*STAY_KEY, "ou_loc_ref").agg(
        F.sum(whole_units("MINUTE", F.col("start_date"), F.col("effective_end"))).alias("minutes"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("max_end"),
        F.max("effective_end").alias("max_eff_end"),
        F.count(F.lit(1)).alias("moves"),
        F.count("end_date").alias("closed_moves"),
    )


def _pick_unit(per_unit: DataFrame):
    """Aggregate expression choosing the unit with most minutes; earliest entry, then smaller code, wins."""
    return F.min(F.struct((-F.col("minutes")).alias("neg"), "first_start", "ou_loc_ref", "minutes"))


def predominant_unit(stays: DataFrame) -> DataFrame:
    """The unit with most truncated minutes in each stay, ties to the unit entered first, then the code."""
    per_unit = _unit_minutes(stays)
    best = per_unit.groupBy(*STAY_KEY).agg(_pick_unit(per_unit).alias("_best"))
    return best.select(
        *STAY_KEY,
        F.col("_best.ou_loc_ref").alias("assigned_unit"),
        F.col("_best.minutes").cast("bigint").alias("max_minutes"),
    )


def stay_metrics(stays: DataFrame, year: int, minute_units: tuple[str, ...]) -> DataFrame:
    """Per stay admitted in ``year``: span, length, movements, units and minutes per unit.

    ``still_admitted`` is ``Yes`` only when every movement is open; ``has_open_movement`` when any is.
    Minutes per unit add truncated movement minutes, while the stay length is measured end to end. Both
    aggregation levels group by keys containing the episode, so they reuse the sessionizing partitioning.
    """
    per_unit = _unit_minutes(stays)
    aggs = [
        _pick_unit(per_unit).alias("_best"),
        F.min("first_start").alias("admission_date"),
        F.max("max_end").alias("discharge_date"),
        F.max("max_eff_end").alias("effective_discharge_date"),
        F.sum("moves").alias("num_movements"),
        F.sum("closed_moves").alias("_closed"),
        F.count(F.lit(1)).alias("num_units_visited"),
    ]
    for unit in minute_units:
        aggs.append(
            F.coalesce(F.sum(F.when(F.col("ou_loc_ref") == unit, F.col("minutes"))), F.lit(0))
            .cast("bigint").alias(f"minutes_{unit}")
        )
    per_stay = per_unit.groupBy(*STAY_KEY).agg(*aggs)
    adm, dis = F.col("admission_date"), F.col("effective_discharge_date")
    out = per_stay.select(
        *STAY_KEY,
        F.col("_best.ou_loc_ref").alias("ou_loc_ref"),
        "admission_date",
        "discharge_date",
        "effective_discharge_date",
        whole_units("HOUR", adm, dis).alias("hours_stay"),
        whole_units("DAY", adm, dis).alias("days_stay"),
        whole_units("MINUTE", adm, dis).alias("minutes_stay"),
        F.when(F.col("_closed") == 0, "Yes").otherwise("No").alias("still_admitted"),
        (F.col("_closed") < F.col("num_movements")).alias("has_open_movement"),
        F.col("num_movements").cast("bigint").alias("num_movements"),
        F.col("num_units_visited").cast("bigint").alias("num_units_visited"),
        *[f"minutes_{u}" for u in minute_units],
    )
    return out.where((adm >= ntz(datetime(year, 1, 1))) & (adm < ntz(datetime(year + 1, 1, 1))))


def ward_stay_report(
    metrics: DataFrame,
    demographics: DataFrame,
    exitus: DataFrame,
    prescriptions: DataFrame,
) -> DataFrame:
    """Stays with age, sex, transfer and in-stay death, kept when a prescription started during the stay.

    The prescription test is a semi join with the range in its condition, so a stay with many
    prescriptions is neither repeated nor needs a DISTINCT. A patient with several distinct death dates
    gives one row per date.
    """
    adm, dis = F.col("admission_date"), F.col("effective_discharge_date")
    rx = prescriptions.select("patient_ref", "episode_ref", "start_drug_date")
    with_rx = interval_exists_join(
        metrics, rx, ["patient_ref", "episode_ref"], "start_drug_date", "admission_date", "effective_discharge_date"
    )
    demo = demographics.select("patient_ref", "birth_date", "sex")
    deaths = exitus.select("patient_ref", "exitus_date").distinct()
    sex = decode("sex", REPORT_SEX_LABELS, REPORT_SEX_DEFAULT)
    joined = with_rx.join(demo, "patient_ref", "left").join(deaths, "patient_ref", "left")
    died_in_stay = (F.col("exitus_date") >= adm.cast("date")) & (F.col("exitus_date") <= dis.cast("date"))
    return joined.select(
        *metrics.columns,
        F.when(F.col("num_units_visited") > 1, "Yes").otherwise("No").alias("had_transfer"),
        F.year(adm).cast("int").alias("year_admission"),
        age_years("birth_date", adm).alias("age_at_admission"),
        sex.alias("sex"),
        F.when(F.coalesce(died_in_stay, F.lit(False)), "Yes").otherwise("No").alias("exitus_during_stay"),
        F.col("exitus_date"),
    ).distinct()


def care_level_runs(movements: DataFrame) -> DataFrame:
    """Number the consecutive runs of one care level type in each episode (ward, ICU, ward is three).

    Movements are ordered by start, end (NULL last) and unit; exact repeats count once. A run's end is
    its last movement's end, NULL when that movement is open. The scan is split by start hour like the
    stay chaining; runs are then closed with an aggregate per (episode, run).
    """
    m = movements.distinct().select(
        "patient_ref", "episode_ref", "start_date", "end_date", "ou_loc_ref", "care_level_type_ref"
    )
    # Ties on (start, end, unit) have no defined order; the type and patient break them so every scan of
    # the episode sees the same order.
    order = [F.col("start_date"), F.asc_nulls_last("end_date"), F.col("ou_loc_ref"),
             F.asc_nulls_last("care_level_type_ref"), F.col("patient_ref")]
    m = m.withColumn(BUCKET_COL, hour_bucket("start_date")).withColumn("_type", F.struct("care_level_type_ref"))
    key = F.struct(
        "start_date", F.col("end_date").isNull(), "end_date", "ou_loc_ref",
        F.col("care_level_type_ref").isNull(), "care_level_type_ref", "patient_ref",
    )

    def level_changes(prev_type, get):
        return ~prev_type["care_level_type_ref"].eqNullSafe(get("care_level_type_ref"))

    runs = chain_flags(m, ["episode_ref"], order, key, "_type", ["care_level_type_ref"], level_changes,
                       "_chg", "run_no").withColumn("run_no", F.col("run_no").cast("int"))
    last_key = F.struct("start_date", F.col("end_date").isNull(), "end_date", "ou_loc_ref")
    return runs.groupBy("episode_ref", "run_no").agg(
        F.min("patient_ref").alias("patient_ref"),
        F.first("care_level_type_ref", ignorenulls=True).alias("care_level_type_ref"),
        F.min("start_date").alias("run_start"),
        F.max_by("end_date", last_key).alias("run_end"),
        F.count(F.lit(1)).alias("num_movements"),
    ).select("patient_ref", "episode_ref", "run_no", "care_level_type_ref", "run_start", "run_end", "num_movements")


def episode_hierarchy(episodes: DataFrame, movements: DataFrame) -> DataFrame:
    """One row per care level of an episode: its type, span and movements, with the episode's columns.

    Exact repeats of a row count once. Movements are aggregated per care level before the join, so only
    one row per care level crosses the join. A care level with any open movement has a NULL end.
    """
    levels = movements.distinct().groupBy("patient_ref", "episode_ref", "care_level_ref").agg(
        F.min("care_level_type_ref").alias("care_level_type_ref"),
        F.min("start_date").alias("care_level_start"),
        F.when(F.count("end_date") == F.count(F.lit(1)), F.max("end_date")).alias("care_level_end"),
        F.count(F.lit(1)).alias("num_movements"),
    )
    eps = episodes.select(
        "patient_ref", "episode_ref", "episode_type_ref",
        F.col("start_date").alias("episode_start"), F.col("end_date").alias("episode_end"),
    ).distinct()
    return eps.join(levels, ["patient_ref", "episode_ref"], "inner").select(
        "patient_ref", "episode_ref", "episode_type_ref", "episode_start", "episode_end",
        "care_level_ref", "care_level_type_ref", "care_level_start", "care_level_end", "num_movements",
    )


def emergency_to_admission(
    episodes: DataFrame,
    max_gap: timedelta = timedelta(hours=24),
    as_of: datetime = AS_OF,
    admission_types: tuple[str, ...] = INPATIENT_TYPES,
) -> DataFrame:
    """Link each emergency episode to the earliest admission of its patient that follows it.

    Candidates start at or after the emergency's start and no later than its end (or ``as_of``) plus
    ``max_gap``; ties go to the smaller episode. This is a forward as-of lookup done with one window per
    patient: scanning each patient's episodes from the latest start backwards, a running minimum keeps
    the earliest admission starting at or after each row, which is the only candidate worth testing.
    Work is linear in the patient's episodes, never a pairing of all their emergencies and admissions,
    and the scan is split by start hour so a patient with a very long history spreads over many tasks.
    """
    eps = episodes.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date").distinct()
    is_em = F.col("episode_type_ref") == "EM"
    is_adm = F.col("episode_type_ref").isin(list(admission_types))
    rows = eps.where(is_em | is_adm).withColumn("_kind", F.when(is_adm, 0).otherwise(1))
    adm = F.when(
        F.col("_kind") == 0,
        F.struct(F.col("start_date").alias("s"), F.col("episode_ref").alias("e"), F.col("episode_type_ref").alias("t")),
    )
    # Latest start first; at equal starts admissions come first, so an admission starting with the
    # emergency is inside its running frame. Days are scanned from the latest as well.
    back = [F.desc("start_date"), F.col("_kind"), F.col("episode_ref")]
    rows = rows.withColumn(BUCKET_COL, hour_bucket("start_date"))
    nxt = running(rows, ["patient_ref"], back, adm, "min", "_next", descending=True).where(F.col("_kind") == 1)
    limit = F.coalesce(F.col("end_date"), ntz(as_of)) + F.expr(f"INTERVAL {int(max_gap.total_seconds())} SECONDS")
    ok = F.col("_next").isNotNull() & (F.col("_next.s") <= limit)
    return nxt.select(
        F.col("episode_ref").alias("em_episode_ref"),
        "patient_ref",
        F.col("start_date").alias("em_start"),
        F.col("end_date").alias("em_end"),
        F.when(ok, F.col("_next.e")).alias("adm_episode_ref"),
        F.when(ok, F.col("_next.t")).alias("adm_type"),
        F.when(ok, F.col("_next.s")).alias("adm_start"),
        F.when(ok, whole_units("MINUTE", F.col("end_date"), F.col("_next.s"))).alias("gap_minutes"),
    )


def care_spells(
    episodes: DataFrame,
    types: tuple[str, ...] = ("EM", "HOSP", "HOSP_IQ", "HAH"),
    gap: timedelta = timedelta(hours=24),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Group each patient's episodes into continuous care spells.

    Two episodes are linked when each starts no later than the other's effective end plus ``gap``; a
    spell is a connected set of links. Sorted by start, an episode opens a new spell exactly when it
    starts after every earlier episode's effective end plus ``gap`` (the islands of a running maximum),
    so one ordered pass per patient finds the connected sets without pairing episodes. The pass is split
    by start hour, and spell totals come from an aggregate per (patient, spell).
    """
    eff = effective_end("end_date", as_of)
    eps = (
        episodes.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date").distinct()
        .where(F.col("episode_type_ref").isin(list(types)))
        .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        .withColumn("effective_end", eff)
    )
    order = [F.col("start_date"), F.col("effective_end"), F.col("episode_ref")]
    eps = eps.withColumn(BUCKET_COL, hour_bucket("start_date"))
    reached = running(eps, ["patient_ref"], order, F.col("effective_end"), "max", "_reach", include_current=False)
    gap_expr = F.expr(f"INTERVAL {int(gap.total_seconds())} SECONDS")
    opens = F.when(F.col("_reach").isNull() | (F.col("start_date") > F.col("_reach") + gap_expr), 1).otherwise(0)
    spells = running(reached.withColumn("_open", opens), ["patient_ref"], order, F.col("_open"), "sum", "spell_no")
    spells = spells.withColumn("spell_no", F.col("spell_no").cast("int"))
    stats = spells.groupBy("patient_ref", "spell_no").agg(
        F.min("start_date").alias("spell_start"),
        F.max("effective_end").alias("spell_end"),
        F.count(F.lit(1)).alias("spell_episodes"),
    )
    return join_groups(spells, stats, ["patient_ref", "spell_no"]).select(
        "patient_ref", "episode_ref", "spell_no", "spell_start", "spell_end", "spell_episodes"
    )


def readmissions(
    episodes: DataFrame, deaths: DataFrame, within: timedelta = timedelta(days=30), as_of: datetime = AS_OF,
    hospital_types: tuple[str, ...] = INPATIENT_TYPES,
) -> DataFrame:
    """Each completed hospital spell with the patient's next one and whether it began ``within`` the time after discharge.

    A hospital spell is a care spell with an inpatient episode. Spells with an open episode, and those whose patient
    had died by their end, give no row but can be the next one. ``readmitted`` is NULL while it is too early to tell.
    """
    kinds = episodes.select("patient_ref", "episode_ref", "episode_type_ref", "end_date").distinct()
    spells = care_spells(episodes, as_of=as_of).join(kinds, ["patient_ref", "episode_ref"])
    stays = spells.groupBy("patient_ref", "spell_no", "spell_start", "spell_end").agg(
        F.bool_or(F.col("episode_type_ref").isin(list(hospital_types))).alias("_hospital"), F.bool_or(F.col("end_date").isNull()).alias("_open")
    ).where("_hospital")
    following = F.lead("spell_start").over(Window.partitionBy("patient_ref").orderBy("spell_no"))
    died = deaths.groupBy("patient_ref").agg(F.min("exitus_date").alias("_died"))
    ended = stays.withColumn("next_start", following).where("not _open").join(died, "patient_ref", "left")
    ended = ended.where(F.coalesce(F.col("_died") > F.col("spell_end").cast("date"), F.lit(True)))
    limit = F.col("spell_end") + F.expr(f"INTERVAL {int(within.total_seconds())} SECONDS")
    readmitted = F.when(F.col("next_start") <= limit, True).when(limit > ntz(as_of), F.lit(None)).otherwise(False)
    return ended.select(
        "patient_ref", "spell_no", "spell_start", "spell_end", "next_start",
        whole_units("DAY", "spell_end", "next_start").alias("days_to_next"), readmitted.alias("readmitted"),
    )
