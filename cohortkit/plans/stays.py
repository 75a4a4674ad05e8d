"""Ward-stay jobs: movements chained into stays, their metrics, the yearly report and related views.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. The default stay parameters
are the G7E and G7W wards over 2024, with open movements running to ``AS_OF``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.codesets import ANTIBACTERIAL_ATC, AS_OF
from cohortkit.operators import stays as ops
from cohortkit.operators.census import daily_census
from cohortkit.operators.temporal import interval_join
from cohortkit.session import run_folder
from cohortkit.sources.warehouse import read_table

WARD_UNITS = ("G7E", "G7W")
PERIOD_START = datetime(2024, 1, 1, 0, 0, 0)
PERIOD_END = datetime(2024, 12, 31, 23, 59, 59)
STAY_YEAR = 2024
STAY_VITAL_CODES = ("PAS", "FCARD", "TEMP_AX", "SPO2")

SESSION_COLUMNS = [
    "patient_ref", "episode_ref", "ou_loc_ref", "start_date", "end_date", "effective_end", "is_new_stay", "stay_id",
]


def stay_movements(spark: SparkSession, data_dir: str, units=WARD_UNITS, as_of: datetime = AS_OF) -> DataFrame:
    """Movements of the units chained into stays (all movement columns plus gap flag and stay id)."""
    return ops.sessionize_stays(read_table(spark, data_dir, "movements"), units, PERIOD_START, PERIOD_END, as_of)


def sessionize_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward movements chained into stays per episode under a five-minute gap or overlap tolerance."""
    return stay_movements(spark, data_dir).select(*SESSION_COLUMNS)


def predominant_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit with the most minutes in each ward stay; the unit entered first wins ties."""
    return ops.predominant_unit(stay_movements(spark, data_dir))


def stay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward stay admitted in the year: span, length, movements, units and minutes per unit."""
    return ops.stay_metrics(stay_movements(spark, data_dir), STAY_YEAR, WARD_UNITS)


def ward_stay_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ward stays of the year with age, sex, transfer and in-stay death, kept when a prescription started
    during the stay. Writes the stay table (Parquet, replacing an earlier run's) and returns it read back.
    """
    out_path = out_path or f"{run_folder(spark, 'ward_stay_report')}/ward_stays"
    report = ops.ward_stay_report(
        ops.stay_metrics(stay_movements(spark, data_dir), STAY_YEAR, WARD_UNITS),
        read_table(spark, data_dir, "demographics"),
        read_table(spark, data_dir, "exitus"),
        read_table(spark, data_dir, "prescriptions"),
    )
    report.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(report.schema).parquet(out_path)


def movements_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of every unit whose interval touches the period, open ones running to ``AS_OF``."""
    m = ops.movements_in_period(read_table(spark, data_dir, "movements"), PERIOD_START, PERIOD_END, AS_OF)
    return m.select(
        "patient_ref", "episode_ref", "start_date", "end_date", "place_ref", "ou_loc_ref",
        "care_level_type_ref", "care_level_ref", "effective_end",
    )


def care_level_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive runs of one care level type within each episode."""
    return ops.care_level_runs(read_table(spark, data_dir, "movements"))


def episode_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per care level of an episode with its span and number of movements."""
    return ops.episode_hierarchy(read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "movements"))


def emergency_to_admission(spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Each emergency episode with the inpatient admission of the same patient that follows it."""
    return ops.emergency_to_admission(read_table(spark, data_dir, "episodes"), max_gap, AS_OF)


def episode_care_spells(spark: SparkSession, data_dir: str, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Emergency, inpatient and home-hospital episodes grouped into continuous care spells."""
    return ops.care_spells(read_table(spark, data_dir, "episodes"), gap=gap, as_of=AS_OF)


def stay_vitals_summary(spark: SparkSession, data_dir: str, codes=STAY_VITAL_CODES) -> DataFrame:
    """Per ward stay and vital sign: readings, numeric readings, minimum, maximum and mean value.

    Readings are placed in stays by patient and time (``admission <= result_date < effective discharge``);
    exact repeats of a reading count once. Readings are cut to the stays' patients before repeats are
    removed, and placed with the month-bucketed interval join.
    """
    stays = stay_metrics(spark, data_dir).select(
        *ops.STAY_KEY, F.col("admission_date").alias("_adm"), F.col("effective_discharge_date").alias("_dis")
    )
    patients = stays.select("patient_ref").distinct()
    rc = read_table(spark, data_dir, "rc").where(F.col("rc_sap_ref").isin(list(codes)))
    rc = rc.join(patients, "patient_ref", "left_semi").distinct().select(
        "patient_ref", "rc_sap_ref", "result_date", "result_num"
    )
    joined = interval_join(rc, stays, "patient_ref", "result_date", start="_adm", end="_dis", how="inner")
    return joined.groupBy(*ops.STAY_KEY, "rc_sap_ref").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("result_num").alias("n_num"),
        F.min("result_num").alias("min_value"),
        F.max("result_num").alias("max_value"),
        F.avg("result_num").alias("mean_value"),
    )


def stay_antibiotic_exposure(spark: SparkSession, data_dir: str, atc_prefix: str = ANTIBACTERIAL_ATC) -> DataFrame:
    """Per ward stay, antibacterial doses actually given during the stay (every stay, zero when none).

    Doses are cut to the stays' episodes before exact repeats are removed.
    """
    stays = stay_metrics(spark, data_dir).select(
        *ops.STAY_KEY, F.col("admission_date").alias("_adm"), F.col("effective_discharge_date").alias("_dis")
    )
    doses = read_table(spark, data_dir, "administrations").where(
        F.col("atc_ref").startswith(atc_prefix) & F.col("given").isNull()
    ).join(stays.select("patient_ref", "episode_ref").distinct(), ["patient_ref", "episode_ref"], "left_semi").distinct().select(
        F.col("patient_ref").alias("_d_patient"), F.col("episode_ref").alias("_d_episode"), "drug_ref", "administration_date"
    )
    joined = stays.join(
        doses,
        (stays["patient_ref"] == doses["_d_patient"])
        & (stays["episode_ref"] == doses["_d_episode"])
        & (doses["administration_date"] >= stays["_adm"])
        & (doses["administration_date"] <= stays["_dis"]),
        "left",
    )
    return joined.groupBy(*ops.STAY_KEY).agg(
        F.count("administration_date").alias("doses"),
        F.countDistinct("drug_ref").alias("drugs"),
        F.min("administration_date").alias("first_dose"),
        F.countDistinct(F.to_date("administration_date")).alias("dose_days"),
    )


def daily_unit_census(spark: SparkSession, data_dir: str, first: date = date(2015, 1, 1), last: date = date(2025, 12, 31)) -> DataFrame:
    """Patients and occupied beds of each unit at every midnight."""
    return daily_census(read_table(spark, data_dir, "movements"), first, last, AS_OF)


def hospital_readmissions(spark: SparkSession, data_dir: str, within: timedelta = timedelta(days=30)) -> DataFrame:
    """Completed hospital spells with the patient's next one and whether it came within 30 days."""
    return ops.readmissions(read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "exitus"), within, AS_OF)
