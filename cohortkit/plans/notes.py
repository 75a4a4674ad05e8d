"""Clinical-note jobs: searches, counts, version handling, projections and ingestion.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; listings return the newest
100 rows in a total order, counts return every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.codesets import AS_OF, report_type_set, section_set
from cohortkit.functions.dates import month_start, parse_iso_prefix
from cohortkit.operators import notes as ops
from cohortkit.operators.distinct_counts import add_batch, distinct_counts
from cohortkit.operators.note_index import search_index, write_note_index
from cohortkit.session import run_folder
from cohortkit.sources.files import read_reports_json
from cohortkit.sources.warehouse import read_table

DIABETES = "diab[eè]t"
FEVER = "febre"
INFECTION_OR_FEVER = "infecci[oó]|febre"
DIABETES_NEGATION = "no diab[eè]t|sense diab[eè]t|sin diab[eè]t"
KEY_SECTIONS = ("MOTIU", "MALALTIA_ACT", "DIAGNOSTIC", "CONCLUSIO")


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_reports")


def search_notes(spark: SparkSession, data_dir: str, pattern: str = DIABETES, limit: int = 100) -> DataFrame:
    """Distinct matching section snippets from every note, newest first."""
    return ops.search_notes(_reports(spark, data_dir), pattern, limit=limit)


def search_sections(
    spark: SparkSession, data_dir: str, pattern: str = DIABETES, sections="history", limit: int = 100
) -> DataFrame:
    """The note search restricted to chosen sections or a named section group."""
    return ops.search_notes(_reports(spark, data_dir), pattern, sections=section_set(sections), limit=limit)


def search_report_types(
    spark: SparkSession, data_dir: str, pattern: str = FEVER, types="discharge", limit: int = 100
) -> DataFrame:
    """The note search restricted to chosen report types or a named type group."""
    return ops.search_notes(_reports(spark, data_dir), pattern, types=report_type_set(types), limit=limit)


def search_without_negation(
    spark: SparkSession, data_dir: str, pattern: str = DIABETES, negation: str = DIABETES_NEGATION, limit: int = 100
) -> DataFrame:
    """The note search dropping any section where the negation pattern also occurs."""
    return ops.search_notes(_reports(spark, data_dir), pattern, negation=negation, limit=limit)


def search_latest_reports(spark: SparkSession, data_dir: str, pattern: str = DIABETES, limit: int = 100) -> DataFrame:
    """The note search over each report's latest version only."""
    return ops.search_latest_reports(_reports(spark, data_dir), pattern, limit)


def monthly_mentions(spark: SparkSession, data_dir: str, pattern: str = INFECTION_OR_FEVER) -> DataFrame:
    """Per month, distinct patients, episodes and reports whose notes mention the pattern."""
    return ops.monthly_mentions(_reports(spark, data_dir), pattern)


def approx_monthly_mentions(spark: SparkSession, data_dir: str, pattern: str = INFECTION_OR_FEVER) -> DataFrame:
    """Estimated per-month distinct patients, episodes and reports mentioning the pattern."""
    return ops.approx_monthly_mentions(_reports(spark, data_dir), pattern)


def multi_section_match(spark: SparkSession, data_dir: str, conditions=None, limit: int = 100) -> DataFrame:
    """Reports meeting every (section set, pattern) condition, newest first."""
    conditions = conditions or [(section_set("history"), DIABETES), (("MOTIU", "MALALTIA_ACT"), INFECTION_OR_FEVER)]
    return ops.multi_section_match(_reports(spark, data_dir), conditions, limit)


def matching_section_text(
    spark: SparkSession, data_dir: str, pattern: str = DIABETES, sections=KEY_SECTIONS, limit: int = 100
) -> DataFrame:
    """Per report, its matching sections joined as ``[section_id] text`` lines, newest 100 reports."""
    return ops.matching_section_text(_reports(spark, data_dir), pattern, section_set(sections), limit)


def report_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports, patients and episodes per report type."""
    return ops.report_type_counts(_reports(spark, data_dir))


def list_reports(spark: SparkSession, data_dir: str, types="discharge", limit: int = 100) -> DataFrame:
    """Report metadata for a group of report types, newest first."""
    return ops.list_reports(_reports(spark, data_dir), report_type_set(types), limit)


def report_patient_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient age from the birth date held inside each note."""
    return ops.report_patient_age(_reports(spark, data_dir), AS_OF.date())


def privacy_projection(spark: SparkSession, data_dir: str, snippet_length: int = 1000) -> DataFrame:
    """Notes without identifying fields, with every section text cut to a snippet."""
    return ops.privacy_projection(_reports(spark, data_dir), snippet_length)


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report: its latest version by numeric order, with the number of versions."""
    return ops.latest_report_versions(_reports(spark, data_dir))


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes flattened to one row per section with its 1-based array position."""
    return ops.report_sections(_reports(spark, data_dir))


def preview_reports(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` report rows' metadata, for a quick look (which rows is not defined)."""
    return _reports(spark, data_dir).select("id", "version", "type", "creation_date").limit(n)


def ingest_reports(
    spark: SparkSession, data_dir: str, json_path: str | None = None, out_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load notes with the declared nested schema, validate them and write the report table.

    Input is the JSON report files at ``json_path`` when given (JSON lines, or arrays with ``multi_line``), else
    the warehouse table. Text that can't be parsed is quarantined as ``malformed``; an array can't be read on from
    there, so the job then fails once the quarantine is written. Rejected
    records go to a quarantine table with their reason; accepted records (exact repeats once) are written
    with their nested sections, replacing an earlier run's table. Returns the per-report summary read
    back from the written table.
    """
    out_dir = out_dir or run_folder(spark, "ingest_reports")
    raw = read_reports_json(spark, json_path, multi_line, keep_malformed=True) if json_path else _reports(spark, data_dir)
    accepted, rejected = ops.validate_reports(raw)
    accepted.write.mode("overwrite").parquet(f"{out_dir}/reports")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    for row in spark.read.parquet(f"{out_dir}/quarantine").groupBy("reject_reason").count().collect():
        print(f"ingest_reports: rejected {row['count']} records: {row['reject_reason']}")
        if multi_line and row["reject_reason"] == "malformed":
            raise ValueError(f"{row['count']} report arrays can't be read; their text is in {out_dir}/quarantine")
    written = spark.read.schema(accepted.schema).parquet(f"{out_dir}/reports")
    return ops.report_summary(written)



def indexed_note_search(
    spark: SparkSession, data_dir: str, pattern: str = DIABETES, limit: int = 100, index_path: str | None = None
) -> DataFrame:
    """The note search through a stored index, which reads only notes that can match, newest first.

    ``index_path`` names an index written before; without it one is written for this search.
    """
    if index_path is None:
        index_path = run_folder(spark, "note_index")
        write_note_index(_reports(spark, data_dir), index_path)
    return search_index(spark, index_path, pattern, limit=limit)


def monthly_type_counts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Distinct reports, patients and episodes per month and report type, kept as bitmaps that a new year only adds to."""
    store_path = store_path or run_folder(spark, "report_counts")
    reports = _reports(spark, data_dir).withColumn("_date", parse_iso_prefix("creation_date"))
    counted = {"reports": "id", "patients": "patient_ref", "episodes": "episode_ref"}
    years = [r[0] for r in reports.select(F.year("_date")).distinct().collect()]
    for year in sorted(years, key=str):
        own = reports.where(F.year("_date").eqNullSafe(F.lit(year)))
        add_batch(own, store_path, str(year), {"month": month_start("_date"), "report_type": F.col("type")}, counted)
    if not years:
        return spark.createDataFrame([], "month date, report_type string, reports long, patients long, episodes long")
    return distinct_counts(spark, store_path, ["month", "report_type"], list(counted))
