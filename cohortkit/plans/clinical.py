"""Structured clinical jobs over the warehouse: code search, labs, drugs, procedures and volumes.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; parameters default to the
values a routine run uses.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.codesets import (
    ANTIBACTERIAL_ATC,
    AS_OF,
    CT_LEVEL2,
    PROCEDURE_CATEGORIES,
    VITAL_SIGN_CODES,
)
from cohortkit.operators import clinical as ops
from cohortkit.operators.cleaning import rename_identifiers as rename_keys
from cohortkit.operators.infections import antibiogram_report, outbreaks
from cohortkit.operators.temporal import half_open
from cohortkit.session import run_folder
from cohortkit.sources.files import write_partitioned
from cohortkit.sources.warehouse import read_table

LOOKUP_TERMS = ("ectomia", "Trasplantament")
HIP_REPLACEMENT_PREFIXES = ("81.51", "0SR9", "0SRB")


def code_lookup(
    spark: SparkSession, data_dir: str, table: str = "procedures", code_col: str = "code",
    descr_col: str = "descr", terms=LOOKUP_TERMS,
) -> DataFrame:
    """Distinct code and description pairs whose description contains any term.

    Works on any table with a code and a description column (labs ``lab_sap_ref``/``lab_descr``, bedside
    records ``rc_sap_ref``/``rc_descr``, provisions ``prov_ref``/``prov_descr``).
    """
    return ops.code_lookup(read_table(spark, data_dir, table), code_col, descr_col, terms)


def procedure_patients(
    spark: SparkSession, data_dir: str, prefixes=HIP_REPLACEMENT_PREFIXES, term: str | None = None
) -> DataFrame:
    """Distinct patients, episodes and descriptions of procedures found by code prefix or text."""
    return ops.procedure_patients(read_table(spark, data_dir, "procedures"), prefixes, term)


def lab_results(
    spark: SparkSession, data_dir: str, lab_code: str = "LAB1102",
    start: datetime = datetime(2024, 1, 1), end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """All results of one lab parameter extracted in a period, numbered per patient in time order."""
    return ops.lab_results(read_table(spark, data_dir, "labs"), lab_code, start, end)


def recent_labs(spark: SparkSession, data_dir: str, days: int = 30, as_of: datetime = AS_OF) -> DataFrame:
    """Lab results extracted in the last ``days`` days before ``as_of``, with no upper bound."""
    return ops.recent_labs(read_table(spark, data_dir, "labs"), days, as_of)


def episodes_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct episodes with the patient's birth date, sex code and nationality."""
    return ops.episodes_with_demographics(read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "demographics"))


def drug_administrations(spark: SparkSession, data_dir: str, atc: str = ANTIBACTERIAL_ATC) -> DataFrame:
    """Administrations of treatments prescribed in an ATC class, joined on patient and treatment."""
    return ops.drug_administrations(
        read_table(spark, data_dir, "prescriptions"), read_table(spark, data_dir, "administrations"), atc
    )


def category_year_pivot(
    spark: SparkSession, data_dir: str, categories=PROCEDURE_CATEGORIES, first_year: int = 2015, last_year: int = 2025
) -> DataFrame:
    """Distinct patients per procedure category and year, one column per year, zero-filled."""
    return ops.category_year_pivot(read_table(spark, data_dir, "procedures"), categories, first_year, last_year)


def approx_category_year_patients(
    spark: SparkSession, data_dir: str, categories=PROCEDURE_CATEGORIES, first_year: int = 2015, last_year: int = 2025
) -> DataFrame:
    """Estimated distinct patients per procedure category and year, for very large histories."""
    return ops.approx_category_year_patients(read_table(spark, data_dir, "procedures"), categories, first_year, last_year)


def treatment_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescribed treatment with its products and its doses given and not given."""
    return ops.treatment_chain(read_table(spark, data_dir, "prescriptions"), read_table(spark, data_dir, "administrations"))


def monthly_episode_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, patients, open and backwards episodes per episode type and month of start."""
    return ops.monthly_episode_volume(read_table(spark, data_dir, "episodes"))


def imaging_extract(provisions: DataFrame, level2: str | None = None) -> DataFrame:
    """Performed imaging studies (category 6, level 1 ``DIM``), optionally of one modality."""
    cond = (F.col("category") == 6) & (F.col("level_1_ref") == "DIM")
    if level2 is not None:
        cond = cond & (F.col("level_2_ref") == level2)
    return provisions.where(cond)


def yearly_volume_audit(
    spark: SparkSession, data_dir: str, first_year: int = 2006, last_year: int = 2026, threshold: int = 1900
) -> DataFrame:
    """Rows per year of the CT extract over an inclusive range, empty years included, flagged at a threshold."""
    ct = imaging_extract(read_table(spark, data_dir, "provisions"), CT_LEVEL2)
    return ops.yearly_volume(ct, "start_date", first_year, last_year, threshold)


def yearly_partitioned_extract(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2024,
    out_path: str | None = None, threshold: int = 1900,
) -> DataFrame:
    """Extract imaging studies over a range of years into a table partitioned by year.

    A rerun replaces every year of the range, also those that have no rows any more, and no other year. Prints rows per year (as the yearly audit does)
    and returns the rows read back from the written table.
    """
    out_path = out_path or f"{run_folder(spark, 'yearly_partitioned_extract')}/imaging_by_year"
    rows = imaging_extract(read_table(spark, data_dir, "provisions")).where(
        half_open("start_date", datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1))
    ).select(
        "patient_ref", "episode_ref", "prov_ref", "level_2_ref", "start_date", "accession_number",
        F.year("start_date").cast("int").alias("year"),
    )
    found = {r["year"] for r in rows.select("year").distinct().collect()}
    write_partitioned(rows, out_path, ["year"])
    for year in set(range(first_year, last_year + 1)) - found:
        rows.where(F.lit(False)).drop("year").write.mode("overwrite").parquet(f"{out_path}/year={year}")
    written = spark.read.schema(
        "patient_ref BIGINT, episode_ref BIGINT, prov_ref STRING, level_2_ref STRING, "
        "start_date TIMESTAMP_NTZ, accession_number STRING, year INT"
    ).parquet(out_path).where(F.col("year").between(first_year, last_year))
    for row in ops.yearly_volume(written, "start_date", first_year, last_year, threshold).orderBy("year").collect():
        flag = " (at or above threshold)" if row["flagged"] else ""
        print(f"yearly_partitioned_extract: {row['year']}: {row['rows']} rows{flag}")
    return written


def vitals_in_episode(
    spark: SparkSession, data_dir: str, episode_types=("HOSP",), start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2025, 1, 1), codes=VITAL_SIGN_CODES, as_of: datetime = AS_OF,
) -> DataFrame:
    """Vital signs recorded during hospital episodes starting in a period, placed by patient and time."""
    return ops.vitals_in_episode(
        read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "rc"), episode_types, start, end, codes, as_of
    )


def attach_episode_by_time(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every bedside record with the episodes it falls in, or a row with NULL episode columns."""
    return ops.attach_episode_by_time(read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "rc"), as_of)


def attach_episode_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab result with the type and dates of its episode, found by patient and episode."""
    joined = ops.attach_episode(read_table(spark, data_dir, "labs"), read_table(spark, data_dir, "episodes"))
    return joined.select(
        "patient_ref", "episode_ref", "extrac_date", "lab_sap_ref", "result_num", "result_txt", "episode_type_ref",
        "episode_start", "episode_end",
    )


def rename_identifiers(spark: SparkSession, data_dir: str, table: str = "provisions") -> DataFrame:
    """A warehouse table under the key names of the record-number schema (``nhc``, ``episode_sap``)."""
    return rename_keys(read_table(spark, data_dir, table))


def loinc_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab result with its test's LOINC code and canonical units."""
    labs = read_table(spark, data_dir, "labs").select(
        "patient_ref", "episode_ref", "extrac_date", "lab_sap_ref", "lab_descr", "result_num", "result_txt", "units"
    )
    return ops.loinc_mapping(labs, read_table(spark, data_dir, "dic_lab_loinc")).select(*labs.columns, "loinc_code", "canonical_units")


def records_of(spark: SparkSession, data_dir: str, table: str, record: str) -> DataFrame:
    """The rows of one kind from a table that holds several."""
    return read_table(spark, data_dir, table).where(F.col("record") == record)


def surgery_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surgeries with each team member and timed event, by patient and time."""
    kind = lambda record, *columns: records_of(spark, data_dir, "surgeries", record).select(*columns)
    surgery = kind("surgery", "patient_ref", "episode_ref", "surgery_ref", "surgery_code", "surgery_code_descr", "start_date", "end_date", "operating_room")
    team, events = kind("surgery_team", "surgery_ref", "task_descr"), kind("surgery_timestamps", "surgery_ref", "event_descr", "event_timestamp")
    found = ops.surgery_detail(surgery, team, events).select(*surgery.columns, "task_descr", "event_descr", "event_timestamp")
    return found.orderBy("patient_ref", "start_date", "event_timestamp")


def pathology_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pathology sample with its findings, location and histology in one row."""
    samples = records_of(spark, data_dir, "pathology", "pathology_sample").select(
        "patient_ref", "episode_ref", "case_ref", "case_date", "sample_ref", "sample_descr"
    )
    diagnoses = records_of(spark, data_dir, "pathology", "pathology_diagnostic")
    return ops.pathology_findings(samples, diagnoses).select(
        *samples.columns, "diag_date", "location_code", "location_descr", "histology_code", "histology_descr"
    )


def kidney_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatinine results that show acute kidney injury, staged."""
    return ops.kidney_injury(read_table(spark, data_dir, "labs"))


def culture_sensitivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cultures with each tested antibiotic's result."""
    cultures = records_of(spark, data_dir, "microbiology", "micro").select(
        "patient_ref", "episode_ref", "extrac_date", "micro_ref", "micro_descr", "antibiogram_ref", "positive"
    )
    tests = records_of(spark, data_dir, "microbiology", "antibiograms").select("patient_ref", "antibiogram_ref", "antibiotic_descr", "sensitivity")
    return ops.culture_sensitivities(cultures, tests).select(*cultures.columns[:-1], "antibiotic_descr", "sensitivity")


def hospital_antibiogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of each microbe's cultures that every antibiotic still works against."""
    return antibiogram_report(*(records_of(spark, data_dir, "microbiology", kind) for kind in ("micro", "antibiograms")))


def outbreak_clusters(spark: SparkSession, data_dir: str, within: timedelta = timedelta(days=14)) -> DataFrame:
    """Positive cultures of patients who may have passed a microbe on, by group."""
    return outbreaks(records_of(spark, data_dir, "microbiology", "micro"), read_table(spark, data_dir, "movements"), within, AS_OF)
