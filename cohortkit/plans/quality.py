"""Data-quality jobs: episode validation, referential orphans and repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import quality as ops
from cohortkit.session import run_folder
from cohortkit.sources.warehouse import read_table

LOADED_TABLES = (
    "cohort_sheet", "demographics", "exitus", "episodes", "movements", "provisions", "procedures", "labs", "rc",
    "prescriptions", "administrations", "clinical_reports",
)
FACT_TABLES = ("movements", "provisions", "procedures", "labs", "prescriptions", "administrations")


def episode_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate episode rows: write the accepted episodes and the quarantined rows with their reason.

    Returns the quarantine read back from its table, without the load stamps.
    """
    out_dir = out_dir or run_folder(spark, "episode_validation")
    accepted, quarantined = ops.validate_episodes(
        read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "demographics")
    )
    accepted.write.mode("overwrite").parquet(f"{out_dir}/episodes_clean")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/episodes_quarantine")
    return spark.read.schema(quarantined.schema).parquet(f"{out_dir}/episodes_quarantine").drop("load_date")


def orphan_references(spark: SparkSession, data_dir: str, tables=FACT_TABLES) -> DataFrame:
    """Rows of each fact table with no episode, an unknown episode or another patient's episode."""
    facts = {t: read_table(spark, data_dir, t).select("patient_ref", "episode_ref") for t in tables}
    return ops.orphan_references(read_table(spark, data_dir, "episodes"), facts)


def duplicate_load_audit(spark: SparkSession, data_dir: str, tables=LOADED_TABLES) -> DataFrame:
    """Rows, distinct rows and surplus copies of each warehouse table."""
    return ops.duplicate_load_audit({t: read_table(spark, data_dir, t) for t in tables})
