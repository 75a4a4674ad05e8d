"""Structured clinical operators: code search, labs, drugs, procedures and volume counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.codesets import AS_OF
from cohortkit.functions.dates import month_start
from cohortkit.functions.sketches import approx_distinct
from cohortkit.functions.text import contains_any, starts_with_any
from cohortkit.operators.sequencing import hour_bucket, number_within_groups
from cohortkit.operators.temporal import half_open, interval_join, lowest_before, trailing_days


def code_lookup(df: DataFrame, code_col: str, descr_col: str, terms) -> DataFrame:
    """Distinct (code, description) pairs whose description contains any term (case-sensitive)."""
    return (
        df.where(contains_any(descr_col, terms))
        .select(F.col(code_col).alias("code"), F.col(descr_col).alias("descr"))
        .distinct()
    )


def procedure_patients(procedures: DataFrame, prefixes, term: str | None = None) -> DataFrame:
    """Distinct (patient, episode, description) of procedures matched by code prefix or description text.

    Both catalogs count; a code repeated in an episode gives one row.
    """
    cond = starts_with_any("code", prefixes)
    if term is not None:
        cond = cond | F.col("descr").contains(term)
    return procedures.where(cond).select("patient_ref", "episode_ref", "descr").distinct()


def lab_results(labs: DataFrame, lab_code: str, start: datetime, end: datetime) -> DataFrame:
    """Results of one lab parameter extracted in ``[start, end)``, numbered per patient in time order.

    ``seq`` follows extraction time, then result time and value (NULLs last). Numbering is spread over
    (patient, extraction hour) tasks, so a patient with a very long history is not sorted in one task.
    """
    rows = labs.where((F.col("lab_sap_ref") == lab_code) & half_open("extrac_date", start, end)).select(
        "patient_ref", "episode_ref", "lab_sap_ref", "lab_descr", "result_num", "units", "extrac_date", "result_date"
    )
    numbered = number_within_groups(
        rows,
        ["patient_ref"],
        [F.col("extrac_date"), F.asc_nulls_last("result_date"), F.asc_nulls_last("result_num")],
        bucket=hour_bucket("extrac_date"),
    )
    return numbered.select(
        "patient_ref", "episode_ref", "lab_sap_ref", "lab_descr", "result_num", "units", "extrac_date",
        F.col("seq").cast("int").alias("seq"),
    )


def recent_labs(labs: DataFrame, days: int = 30, as_of: datetime = AS_OF) -> DataFrame:
    """Lab results extracted from midnight ``days`` days before ``as_of`` onwards (no upper bound)."""
    return labs.where(trailing_days("extrac_date", days, as_of)).select(
        "patient_ref", "episode_ref", "extrac_date", "lab_sap_ref", "result_num", "result_txt", "units"
    )


def episodes_with_demographics(episodes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct episodes inner-joined to the patient's birth date, sex code and nationality."""
    eps = episodes.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date").distinct()
    demo = demographics.select("patient_ref", "birth_date", "sex", "natio_descr")
    return eps.join(demo, "patient_ref", "inner")


def drug_administrations(prescriptions: DataFrame, administrations: DataFrame, atc: str) -> DataFrame:
    """Administrations of treatments whose prescription's ATC code contains ``atc``.

    The join is on patient and treatment, not drug, so every product of a treatment meets every charted
    dose. Doses marked ``given = 'X'`` were not given; they are kept with ``given`` returned.
    """
    rx = prescriptions.where(F.col("atc_ref").contains(atc)).select(
        "patient_ref", "episode_ref", "treatment_ref", "drug_ref", "drug_descr", "atc_ref", "dose", "unit"
    )
    adm = administrations.select("patient_ref", "treatment_ref", "administration_date", "quantity", "given")
    return rx.join(adm, ["patient_ref", "treatment_ref"], "inner").select(
        "patient_ref", "episode_ref", "treatment_ref", "drug_ref", "drug_descr", "atc_ref", "dose", "unit",
        "administration_date", "quantity", "given",
    )


def _category_rows(procedures: DataFrame, categories: dict[str, tuple[str, ...]], first_year: int, last_year: int):
    """(category, year, patient) for every procedure row in the years, once per matching category.

    All categories are tested in one scan: each row carries the array of labels whose prefixes start its
    code, which is then exploded.
    """
    all_prefixes = [p for prefixes in categories.values() for p in prefixes]
    rows = procedures.where(
        half_open("start_date", datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1))
        & starts_with_any("code", all_prefixes)
    )
    labels = F.array_compact(F.array(*[
        F.when(starts_with_any("code", prefixes), F.lit(label)) for label, prefixes in categories.items()
    ]))
    return rows.select(
        F.explode(labels).alias("category"), F.year("start_date").alias("year"), "patient_ref"
    )


def category_year_pivot(
    procedures: DataFrame, categories: dict[str, tuple[str, ...]], first_year: int, last_year: int
) -> DataFrame:
    """Distinct patients per category (rows) and year (one column per year), zero-filled.

    Categories without any matching row are absent. Distinct (category, year, patient) triples are
    formed first, an aggregate combined map-side, then counted and pivoted over the fixed year list.
    """
    years = list(range(first_year, last_year + 1))
    triples = _category_rows(procedures, categories, first_year, last_year).distinct()
    counts = triples.groupBy("category", "year").agg(F.count("patient_ref").alias("n"))
    wide = counts.groupBy("category").pivot("year", years).agg(F.first("n"))
    return wide.select(
        "category", *[F.coalesce(F.col(f"`{y}`"), F.lit(0)).cast("bigint").alias(str(y)) for y in years]
    )


def approx_category_year_patients(
    procedures: DataFrame,
    categories: dict[str, tuple[str, ...]],
    first_year: int,
    last_year: int,
    lg_k: int = 14,
) -> DataFrame:
    """Estimated distinct patients per (category, year), every year of the range for each present category.

    HyperLogLog sketches are built map-side per (category, year) and merged, so no distinct set of
    patients is ever shuffled. The year grid comes from exploding the year range on each present category.
    """
    rows = _category_rows(procedures, categories, first_year, last_year)
    est = rows.groupBy("category", "year").agg(approx_distinct("patient_ref", lg_k).alias("patients_est"))
    grid = est.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    return grid.join(est, ["category", "year"], "left").select(
        "category", F.col("year").cast("int").alias("year"), F.coalesce("patients_est", F.lit(0.0)).alias("patients_est")
    )


def treatment_chain(prescriptions: DataFrame, administrations: DataFrame) -> DataFrame:
    """One row per prescribed treatment with its products and charted doses given and not given.

    Each side is aggregated to one row per treatment before the join; exact repeats count once. The
    prescription aggregates (minimums, distinct products) are not changed by repeats, so only the
    administrations, whose doses are counted, are de-duplicated.
    """
    rx = prescriptions.groupBy("treatment_ref").agg(
        F.min("patient_ref").alias("patient_ref"),
        F.min("episode_ref").alias("episode_ref"),
        F.countDistinct("drug_ref").alias("num_products"),
        F.min("start_drug_date").alias("first_start"),
    )
    given = F.col("given").isNull()
    adm = administrations.distinct().groupBy("treatment_ref").agg(
        F.count(F.when(given, 1)).alias("doses_given"),
        F.count(F.when(F.col("given") == "X", 1)).alias("doses_not_given"),
        F.min(F.when(given, F.col("administration_date"))).alias("first_given"),
        F.max(F.when(given, F.col("administration_date"))).alias("last_given"),
    )
    return rx.join(adm, "treatment_ref", "left").select(
        "treatment_ref", "patient_ref", "episode_ref", "num_products", "first_start",
        F.coalesce("doses_given", F.lit(0)).cast("bigint").alias("doses_given"),
        F.coalesce("doses_not_given", F.lit(0)).cast("bigint").alias("doses_not_given"),
        "first_given", "last_given",
    )


def monthly_episode_volume(episodes: DataFrame) -> DataFrame:
    """Per episode type and month of start: episodes, patients, open and backwards episodes."""
    eps = episodes.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date").distinct()
    return eps.groupBy("episode_type_ref", month_start("start_date").alias("month")).agg(
        F.countDistinct("episode_ref").alias("episodes"),
        F.countDistinct("patient_ref").alias("patients"),
        F.countDistinct(F.when(F.col("end_date").isNull(), F.col("episode_ref"))).alias("open_episodes"),
        F.countDistinct(F.when(F.col("end_date") < F.col("start_date"), F.col("episode_ref"))).alias("backwards"),
    )


def yearly_volume(df: DataFrame, time_col: str, first_year: int, last_year: int, threshold: int) -> DataFrame:
    """Rows per calendar year over an inclusive range, empty years included, flagged at the threshold."""
    spark = df.sparkSession
    counts = df.where(half_open(time_col, datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1))).groupBy(
        F.year(time_col).alias("year")
    ).agg(F.count(F.lit(1)).alias("rows"))
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    out = years.join(counts, "year", "left").select(
        "year", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return out.withColumn("flagged", F.col("rows") >= threshold)


def vitals_in_episode(
    episodes: DataFrame,
    rc: DataFrame,
    episode_types: tuple[str, ...],
    start: datetime,
    end: datetime,
    codes: tuple[str, ...],
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Bedside records placed in the episodes of the given types starting in ``[start, end)``.

    The record's own episode column is always empty, so placement is by patient and time:
    ``start_date <= result_date < coalesce(end_date, as_of)``. Repeats on either side repeat.
    """
    eps = episodes.where(F.col("episode_type_ref").isin(list(episode_types)) & half_open("start_date", start, end)).select(
        "patient_ref", "episode_ref", "start_date", "end_date"
    )
    vitals = rc.where(F.col("rc_sap_ref").isin(list(codes))).select(
        "patient_ref", "rc_sap_ref", "rc_descr", "result_num", "units", "result_date"
    )
    joined = interval_join(vitals, eps, "patient_ref", "result_date", as_of=as_of, how="inner")
    return joined.select("patient_ref", "episode_ref", "rc_sap_ref", "rc_descr", "result_num", "units", "result_date")


def attach_episode_by_time(episodes: DataFrame, rc: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Every bedside record with each episode it falls in, or one row with NULL episode columns."""
    eps = episodes.select("patient_ref", "episode_ref", "episode_type_ref", "start_date", "end_date").distinct()
    rec = rc.select("patient_ref", "result_date", "rc_sap_ref", "result_num", "result_txt")
    joined = interval_join(rec, eps, "patient_ref", "result_date", as_of=as_of, how="left")
    return joined.select(
        "patient_ref", "result_date", "rc_sap_ref", "result_num", "result_txt", "episode_ref", "episode_type_ref"
    ).distinct()


def loinc_mapping(labs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the LOINC code and canonical units of each lab test; values are not converted.

    A test listed more than once takes the entry with the last code in text order, a missing code coming first.
    """
    dic = dictionary.groupBy("lab_sap_ref").agg(F.max(F.struct("loinc_code", F.col("units").alias("canonical_units"))).alias("_d"))
    return labs.join(dic.select("lab_sap_ref", "_d.*"), "lab_sap_ref", "left")


def culture_sensitivities(micro: DataFrame, antibiograms: DataFrame) -> DataFrame:
    """Positive cultures with each antibiotic's result, joined on patient and antibiogram."""
    pos = micro.where(F.col("positive") == "X")
    return pos.join(antibiograms, ["patient_ref", "antibiogram_ref"], "inner")


def surgery_detail(surgery: DataFrame, team: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Surgeries with their team and timed events (team x events rows per surgery)."""
    return surgery.join(team, "surgery_ref", "left").join(timestamps, "surgery_ref", "left")


def attach_episode(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Add the episode's type and dates to any event table that carries patient and episode keys.

    Episode rows repeated exactly count once; events without a known episode keep NULL episode columns.
    Bedside records carry no episode and go through ``attach_episode_by_time`` instead.
    """
    eps = episodes.distinct().select(
        "patient_ref", "episode_ref", "episode_type_ref",
        F.col("start_date").alias("episode_start"), F.col("end_date").alias("episode_end"),
    )
    return events.join(eps, ["patient_ref", "episode_ref"], "left")


def pathology_findings(samples: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each sample with its findings, location (``L``) and histology (``M``) paired by their time.

    Half a finding keeps NULLs in its other half, a time that is missing pairs with nothing, and a sample without
    findings keeps one row. Output rows are distinct.
    """
    found = ["case_ref", "sample_ref", "diag_date"]

    def half(diag_type: str, name: str) -> DataFrame:
        rows = diagnoses.where(F.col("diag_type") == diag_type)
        return rows.select(*found, F.col("diag_code").alias(f"{name}_code"), F.col("diag_descr").alias(f"{name}_descr")).distinct()

    findings = half("L", "location").join(half("M", "histology"), found, "full")
    return samples.distinct().join(findings, ["case_ref", "sample_ref"], "left").distinct()


#: How results are compared, so that 1.1 is 0.8 + 0.3.
RESULT_DECIMALS = "decimal(30,10)"


def kidney_injury(labs: DataFrame, creatinine: str = "LAB1101", units: str = "mg/dL") -> DataFrame:
    """Creatinine results that show acute kidney injury, with its stage from 1 to 3.

    A result shows injury if it lies 0.3 above the lowest of the 48 hours before it, or at 1.5 times the lowest of the
    7 days before. Stage 2 is twice that lowest result, stage 3 three times or 4 and more. Of several results taken at
    one moment the highest counts. Comparisons are exact in decimals.
    """
    value = F.col("result_num").try_cast(RESULT_DECIMALS)
    rows = labs.where((F.col("lab_sap_ref") == creatinine) & (F.col("units") == units) & (value > 0))
    results = rows.groupBy("patient_ref", "extrac_date").agg(F.max(value).alias("value"))
    low = lowest_before(results, "patient_ref", "extrac_date", "value", {"low_48h": timedelta(hours=48), "low_7d": timedelta(days=7)})
    v, low_48h, low_7d = F.col("value"), F.col("low_48h"), F.col("low_7d")
    stage = F.when((v >= 3 * low_7d) | (v >= 4), 3).when(v >= 2 * low_7d, 2).otherwise(1)
    return low.where((v >= low_48h + F.lit("0.3").cast("decimal(2,1)")) | (2 * v >= 3 * low_7d)).select(
        "patient_ref", "extrac_date", v.cast("double").alias("result_num"), low_48h.cast("double").alias("low_48h"),
        low_7d.cast("double").alias("low_7d"), stage.alias("stage"),
    )
