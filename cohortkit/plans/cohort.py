"""Cohort jobs: clean the hand-kept sheet, build status and anchor cohorts, and extract their events.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the warehouse tables, and
returns a DataFrame. Jobs whose output is a file (the cleaned sheet, the CT and imaging extracts)
write it under a fresh folder of the session's working folder, or under ``out_dir`` when given, and
return the rows read back from what they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.codesets import (
    ABDOMINAL_CT_CODES,
    ABDOMINAL_MRI_CODES,
    AS_OF,
    COHORT_SEX_LABELS,
    CT_LEVEL2,
    MODALITY_LABELS,
    MRI_LEVEL2,
    STATUS_WINDOWS,
)
from cohortkit.functions.codes import decode
from cohortkit.functions.dates import date_lit, day_offset, time_of_day
from cohortkit.operators.cleaning import (
    clean_cohort,
    conform_columns,
    duplicate_count,
    duplicate_ids,
    prepare_cohort,
    profile_table,
    value_counts,
)
from cohortkit.operators.nearest import nearest_by_date
from cohortkit.operators.notes import matching_sections
from cohortkit.operators.release import release_tables
from cohortkit.operators.sequencing import hour_bucket, number_within_groups
from cohortkit.operators.survival import survival_curve
from cohortkit.operators.temporal import anchor_window_join, label_window_join, window_table
from cohortkit.schemas import CLEAN_COHORT_SCHEMA, CT_EXTRACT_SCHEMA, struct_of
from cohortkit.session import run_folder
from cohortkit.sources.files import read_csv, write_csv, write_one_csv
from cohortkit.sources.warehouse import read_table

LAB_TRAJECTORY_CODES = ("LAB1100", "LAB1101", "LAB2200")
NOTE_PATTERN = "diab[eè]t"


# --- cohort sheet -------------------------------------------------------------------------------


def cleaned_sheet(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The cleaned cohort sheet and the columns dropped as empty."""
    return clean_cohort(read_table(spark, data_dir, "cohort_sheet"))


def typed_copy(extract: DataFrame, job: str) -> DataFrame:
    """An extract kept with its types; CSV can't tell an empty string from a missing value."""
    path = f"{run_folder(extract.sparkSession, job)}/typed"
    extract.write.parquet(path)
    return extract.sparkSession.read.schema(extract.schema).parquet(path)


def write_cleaned_sheet(cleaned: DataFrame, path: str) -> DataFrame:
    """Write the cleaned sheet as the CSV hand-off and read it back with its declared schema."""
    write_csv(cleaned, path, order_by=[F.col("fila")])
    declared = struct_of(CLEAN_COHORT_SCHEMA)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields if f.name in cleaned.columns)
    return read_csv(cleaned.sparkSession, path, schema)


def clean_cohort_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the hand-kept cohort sheet and write it as CSV with a header and ISO dates.

    Drops columns that are empty in every row and rows empty apart from the sheet row number, strips
    Unicode whitespace, reads the patient number as a half-to-even rounded integer and parses day-first
    dates. Prints the columns dropped as empty. Returns the cleaned rows themselves: in the CSV an empty
    string and a missing value look the same, and the cleaned sheet keeps them apart.
    """
    out_dir = out_dir or run_folder(spark, "clean_cohort_sheet")
    cleaned, dropped = cleaned_sheet(spark, data_dir)
    print(f"clean_cohort_sheet: columns dropped as empty: {', '.join(dropped) or 'none'}")
    write_cleaned_sheet(cleaned, f"{out_dir}/cohort_clean.csv")
    return cleaned


def prepare_status_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status cohort from the cleaned sheet's CSV hand-off: one row per patient, first in sheet order.

    Prints the surplus rows of repeated ids, the warning given before deduplication.
    """
    out_dir = out_dir or run_folder(spark, "prepare_status_cohort")
    cleaned, _ = cleaned_sheet(spark, data_dir)
    handed_off = write_cleaned_sheet(cleaned, f"{out_dir}/cohort_clean.csv")
    surplus = duplicate_count(handed_off.where(F.col("sap").isNotNull()), ["sap"]).first()["surplus"]
    print(f"prepare_status_cohort: surplus rows of repeated ids: {surplus}")
    return prepare_cohort(handed_off)


def status_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status cohort built lazily from the cleaned sheet, without the CSV hand-off."""
    cleaned, _ = cleaned_sheet(spark, data_dir)
    return prepare_cohort(cleaned)


def cohort_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of the status cohort per status label (NULL included), most frequent first, ranked."""
    return value_counts(status_cohort(spark, data_dir), "status").select("status", "n", "rank")


def cohort_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids on more than one row of the cleaned sheet, with surplus rows and distinct statuses."""
    cleaned, _ = cleaned_sheet(spark, data_dir)
    return duplicate_ids(cleaned)


def profile_cohort_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw sheet columns hold values and how many rows are not empty, showing no values."""
    return profile_table(read_table(spark, data_dir, "cohort_sheet"), ignore_for_rows=("fila",))


# --- status-window CT extract ---------------------------------------------------------------------


def attach_demographics_to(cohort: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every cohort patient with the warehouse birth date and decoded sex (unknown codes give NULL)."""
    demo = demographics.select("patient_ref", "birth_date", "sex")
    people = cohort.select(F.col("status").alias("estado"), F.col("sap").alias("nhc"))
    joined = people.join(demo, people["nhc"] == demo["patient_ref"], "left")
    return joined.select(
        "estado", "nhc", F.col("birth_date").alias("fecha_nacimiento"), decode("sex", COHORT_SEX_LABELS).alias("sexo")
    )


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status cohort (all statuses) with birth date and decoded sex from the warehouse."""
    return attach_demographics_to(status_cohort(spark, data_dir), read_table(spark, data_dir, "demographics"))


def ct_studies(provisions: DataFrame, codes=ABDOMINAL_CT_CODES) -> DataFrame:
    """Performed abdominal CT studies (category 6, imaging, CT modality, code in the set)."""
    return provisions.where(
        (F.col("category") == 6)
        & (F.col("level_1_ref") == "DIM")
        & (F.col("level_2_ref") == CT_LEVEL2)
        & F.col("prov_ref").isin(list(codes))
    ).select("patient_ref", "episode_ref", "start_date", "prov_ref", "prov_descr", "accession_number")


def build_ct_extract(
    cohort: DataFrame,
    demographics: DataFrame,
    provisions: DataFrame,
    windows: dict[str, tuple[int, int]] = STATUS_WINDOWS,
    codes=ABDOMINAL_CT_CODES,
) -> DataFrame:
    """Each patient of a windowed status with their CT studies in the window, or one empty row.

    Provisions are read once for all statuses; the per-status year window is part of the left join's
    condition, so a patient without studies keeps a row.
    """
    people = attach_demographics_to(cohort, demographics)
    joined = label_window_join(people, ct_studies(provisions, codes), windows, "estado", "nhc", "patient_ref", "start_date")
    studies = joined.withColumn("fecha_prueba", F.col("start_date").cast("date")).withColumn(
        "hora_prueba", time_of_day("start_date")
    )
    renames = {"episode_ref": "episodio_sap", "prov_ref": "prestacion", "prov_descr": "descripcion"}
    return conform_columns(studies, CT_EXTRACT_SCHEMA, renames)


EXTRACT_ORDER = ("estado", "nhc", "fecha_prueba", "hora_prueba")


def ct_extract_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CT extract as a lazy DataFrame (no files written)."""
    return build_ct_extract(
        status_cohort(spark, data_dir), read_table(spark, data_dir, "demographics"), read_table(spark, data_dir, "provisions")
    )


def coverage(extract: DataFrame) -> DataFrame:
    """Per status: studies found, patients with a study and all patients (zero when none)."""
    has_study = F.col("prestacion").isNotNull()
    return extract.groupBy(F.col("estado").alias("status")).agg(
        F.count("prestacion").alias("pruebas"),
        F.countDistinct(F.when(has_study, F.col("nhc"))).alias("pac_con_prueba"),
        F.countDistinct("nhc").alias("pac_total"),
    )


def cohort_ct_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: abdominal CT studies of the CRC and LynchP cohort inside each status's year window.

    Steps: clean the sheet and write the cleaned CSV; read it back and prepare the status cohort; read
    provisions once for all statuses; write the extract as one sorted CSV (replacing any earlier run's
    file); print coverage per status. Returns the extract's typed rows.
    """
    out_dir = out_dir or run_folder(spark, "cohort_ct_extract")
    cleaned, _ = cleaned_sheet(spark, data_dir)
    handed_off = write_cleaned_sheet(cleaned, f"{out_dir}/cohort_clean.csv")
    surplus = duplicate_count(handed_off.where(F.col("sap").isNotNull()), ["sap"]).first()["surplus"]
    print(f"cohort_ct_extract: surplus rows of repeated ids: {surplus}")
    extract = build_ct_extract(
        prepare_cohort(handed_off), read_table(spark, data_dir, "demographics"), read_table(spark, data_dir, "provisions")
    )
    written = typed_copy(extract, "cohort_ct_extract")
    write_one_csv(written, f"{out_dir}/ct_extract.csv", [F.asc_nulls_last(c) for c in EXTRACT_ORDER])
    for row in coverage(written).orderBy("status").collect():
        print(
            f"cohort_ct_extract: {row['status']}: {row['pruebas']} studies, "
            f"{row['pac_con_prueba']} of {row['pac_total']} patients with a study"
        )
    return written


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort status, CT studies found, patients with a study and all patients."""
    return coverage(ct_extract_frame(spark, data_dir))


# --- anchor-window extracts -----------------------------------------------------------------------


def anchor_cases(cleaned: DataFrame) -> DataFrame:
    """Every sheet row with a patient number and an anchor date; one patient may have several cases."""
    return cleaned.where(F.col("sap").isNotNull() & F.col("data_donacio").isNotNull()).select(
        "codi_cas", F.col("sap").alias("nhc"), "diagnostic", "data_donacio"
    )


def imaging_studies(provisions: DataFrame) -> DataFrame:
    """Abdominal CT and MRI studies with their modality label."""
    modality = decode("level_2_ref", MODALITY_LABELS)
    return provisions.where(
        (F.col("category") == 6)
        & (F.col("level_1_ref") == "DIM")
        & F.col("level_2_ref").isin([CT_LEVEL2, MRI_LEVEL2])
        & F.col("prov_ref").isin(list(ABDOMINAL_CT_CODES) + list(ABDOMINAL_MRI_CODES))
    ).select(
        "patient_ref", "episode_ref", modality.alias("modalitat"), "prov_ref", "prov_descr",
        "level_2_descr", "level_3_descr", "accession_number", "start_date",
    )


def anchor_imaging_frame(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """CT and MRI studies within ``months`` calendar months either side of each case's anchor date."""
    cleaned, _ = cleaned_sheet(spark, data_dir)
    joined = anchor_window_join(
        anchor_cases(cleaned), imaging_studies(read_table(spark, data_dir, "provisions")),
        "data_donacio", "nhc", "patient_ref", "start_date", months, months,
    )
    return joined.select(
        "codi_cas", "nhc", "diagnostic", "data_donacio", F.col("episode_ref").alias("episode_sap"), "modalitat",
        "prov_ref", "prov_descr", "level_2_descr", "level_3_descr", "accession_number",
        F.col("start_date").cast("date").alias("data_prova"),
        day_offset("data_donacio", "start_date").alias("dies_diferencia"),
    )


def modality_counts(extract: DataFrame) -> DataFrame:
    return extract.groupBy("modalitat").agg(
        F.count(F.lit(1)).alias("studies"), F.countDistinct("nhc").alias("patients")
    )


def anchor_imaging_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the anchor-window imaging extract as CSV and print studies and patients per modality."""
    out_path = out_path or f"{run_folder(spark, 'anchor_imaging_extract')}/imaging_extract.csv"
    extract = anchor_imaging_frame(spark, data_dir)
    written = typed_copy(extract, "anchor_imaging_extract")
    write_csv(written, out_path, order_by=[F.asc_nulls_last(c) for c in ("codi_cas", "nhc", "data_prova", "prov_ref")])
    for row in modality_counts(written).orderBy("modalitat").collect():
        print(f"anchor_imaging_extract: {row['modalitat']}: {row['studies']} studies, {row['patients']} patients")
    return written


def modality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies and distinct patients per modality in the anchor-window imaging extract."""
    return modality_counts(anchor_imaging_frame(spark, data_dir))


def cohort_lab_trajectory(
    spark: SparkSession, data_dir: str, codes=LAB_TRAJECTORY_CODES, months: int = 6
) -> DataFrame:
    """Chosen lab results of each anchor case within ``months`` months of its anchor, with day offset.

    Lab rows loaded twice count once.
    """
    cleaned, _ = cleaned_sheet(spark, data_dir)
    cases = anchor_cases(cleaned)
    labs = of_patients(read_table(spark, data_dir, "labs").where(F.col("lab_sap_ref").isin(list(codes))), cases).distinct()
    joined = anchor_window_join(cases, labs, "data_donacio", "nhc", "patient_ref", "extrac_date", months, months)
    return joined.select(
        "codi_cas", "nhc", "data_donacio", "lab_sap_ref", "extrac_date", "result_num", "result_txt", "units",
        day_offset("data_donacio", "extrac_date").alias("days_from_anchor"),
    )


# --- cohort-wide features -------------------------------------------------------------------------


def of_patients(facts: DataFrame, people: DataFrame, key: str = "patient_ref") -> DataFrame:
    """The fact rows of the cohort's patients, cut before any DISTINCT so only their rows are shuffled.

    A semi join: a small cohort is broadcast by size, a large one is shuffled like any join.
    """
    ids = people.select(F.col("nhc").alias(key)).distinct()
    return facts.join(ids, key, "left_semi")


def windowed_people(spark: SparkSession, data_dir: str, windows=STATUS_WINDOWS) -> DataFrame:
    """Patients whose status has a window, with the window's half-open bounds."""
    cohort = status_cohort(spark, data_dir).select(F.col("status").alias("estado"), F.col("sap").alias("nhc"))
    return cohort.join(F.broadcast(window_table(spark, windows, "estado")), "estado", "inner")


def _in_window(col) -> F.Column:
    return (col >= F.col("_win_lo")) & (col < F.col("_win_hi"))


def cohort_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per windowed cohort patient: episodes, admissions, CT studies, labs and notes in the window,
    and whether the patient died. Each fact table is reduced to per-patient counts before the final joins.
    """
    people = windowed_people(spark, data_dir)
    key = people.select("nhc", "_win_lo", "_win_hi")

    def in_window(df: DataFrame, time_col, key_col: str = "patient_ref") -> DataFrame:
        return key.join(df, (key["nhc"] == df[key_col]) & _in_window(time_col), "inner")

    eps = of_patients(read_table(spark, data_dir, "episodes"), people).select(
        "patient_ref", "episode_ref", "episode_type_ref", "start_date"
    ).distinct()
    ep_counts = in_window(eps, eps["start_date"]).groupBy("nhc").agg(
        F.countDistinct("episode_ref").alias("episodes"),
        F.countDistinct(F.when(F.col("episode_type_ref").isin("HOSP", "HOSP_IQ"), F.col("episode_ref"))).alias("admissions"),
    )
    ct = ct_extract_frame(spark, data_dir).groupBy("nhc").agg(F.count("prestacion").alias("ct_studies"))
    labs = of_patients(read_table(spark, data_dir, "labs"), people).distinct()
    lab_counts = in_window(labs, labs["extrac_date"]).groupBy("nhc").agg(F.count(F.lit(1)).alias("lab_results"))
    reports = read_table(spark, data_dir, "clinical_reports").select(
        "id", "patient_ref", F.try_to_date(F.substring("creation_date", 1, 10), "yyyy-MM-dd").alias("_cd")
    )
    note_key = key.withColumn("_nhc_text", F.col("nhc").cast("string"))
    note_counts = note_key.join(
        reports,
        (note_key["_nhc_text"] == reports["patient_ref"])
        & (reports["_cd"] >= note_key["_win_lo"].cast("date"))
        & (reports["_cd"] < note_key["_win_hi"].cast("date")),
        "inner",
    ).groupBy("nhc").agg(F.countDistinct("id").alias("notes"))
    dead = of_patients(read_table(spark, data_dir, "exitus"), people).select(
        F.col("patient_ref").alias("nhc")
    ).distinct().withColumn("deceased", F.lit(True))
    out = people.select("estado", "nhc")
    for part in (ep_counts, ct, lab_counts, note_counts, dead):
        out = out.join(part, "nhc", "left")
    return out.select(
        "estado", "nhc",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("episodes", "admissions", "ct_studies", "lab_results", "notes")],
        F.coalesce("deceased", F.lit(False)).alias("deceased"),
    )


def _timeline_sources(spark: SparkSession, data_dir: str, people: DataFrame) -> DataFrame:
    """The cohort's episodes, imaging, procedures, labs and prescriptions as one stream of labelled events.

    Each source is joined to the cohort's patients (``people``, one row each) before its exact repeats are removed.
    """
    def src(name: str, label: str, time_col: str, code_col: str, descr_col: str | None, where=None) -> DataFrame:
        df = read_table(spark, data_dir, name)
        if where is not None:
            df = df.where(where)
        cols = [
            "estado", "nhc", F.lit(label).alias("source"), F.col(time_col).alias("event_time"), "episode_ref",
            F.col(code_col).alias("code"),
        ]
        if descr_col:
            cols.append(F.col(descr_col).alias("descr"))
        return people.join(df, people["nhc"] == df["patient_ref"]).distinct().select(*cols)

    parts = [
        src("provisions", "imaging", "start_date", "prov_ref", "prov_descr", F.col("level_1_ref") == "DIM"),
        src("procedures", "procedure", "start_date", "code", "descr"),
        src("labs", "lab", "extrac_date", "lab_sap_ref", "lab_descr"),
        src("prescriptions", "prescription", "start_drug_date", "drug_ref", "drug_descr"),
        src("episodes", "episode", "start_date", "episode_type_ref", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        # Episodes have no description; stacking by name fills it with NULL.
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One time-ordered stream of episodes, imaging, procedures, labs and prescriptions per cohort patient.

    ``seq`` numbers a patient's rows by event time (NULL last), then source, code, description and
    episode. Numbering runs per (patient, hour), with per-hour offsets, so a patient with a very long
    history is not sorted in a single task.
    """
    people = windowed_people(spark, data_dir).select("estado", "nhc")
    hour = hour_bucket("event_time", nulls_last=True)
    # Dealt out anew: Spark may take the stacked sources to be dealt out by patient already, which would keep a patient's
    # hours together, and fails when it has changed the number of partitions of one source meanwhile.
    events = _timeline_sources(spark, data_dir, people).repartition("nhc", hour)
    order = [F.asc_nulls_last(c) for c in ("event_time", "source", "code", "descr", "episode_ref")]
    numbered = number_within_groups(events, ["nhc"], order, hour)
    return numbered.select("estado", "nhc", "source", "event_time", "episode_ref", "code", "descr", F.col("seq").cast("bigint"))


def cohort_notes_search(spark: SparkSession, data_dir: str, pattern: str = NOTE_PATTERN) -> DataFrame:
    """Note sections mentioning ``pattern`` written in each windowed cohort patient's year window.

    Notes are first cut to the cohort's patients (a semi join on the patient number as text), so only
    their text is searched; matching sections then join the cohort on the creation date inside the
    window.
    """
    people = windowed_people(spark, data_dir).withColumn("_nhc_text", F.col("nhc").cast("string"))
    ids = people.select(F.col("_nhc_text").alias("patient_ref")).distinct()
    mine = read_table(spark, data_dir, "clinical_reports").join(ids, "patient_ref", "left_semi")
    hits = matching_sections(mine, pattern)
    joined = people.join(
        hits,
        (people["_nhc_text"] == hits["patient_ref"])
        & (hits["creation_date"] >= people["_win_lo"].cast("date"))
        & (hits["creation_date"] < people["_win_hi"].cast("date")),
        "inner",
    )
    return joined.select("estado", "nhc", "report_id", "creation_date", "section_id", "section_snippet").distinct()


# --- comparison groups, survival and release ----------------------------------------------------


def matched_controls(spark: SparkSession, data_dir: str, status: str = "CRC", controls: int = 4, max_days: int = 365) -> DataFrame:
    """For each cohort patient of a status, the patients outside the cohort of the same sex born nearest to them."""
    cohort = status_cohort(spark, data_dir).select(F.col("sap").alias("patient_ref"), "status")
    people = read_table(spark, data_dir, "demographics").select("patient_ref", "birth_date", "sex")
    cases = people.join(cohort.where(F.col("status") == status), "patient_ref").where(F.col("sex").isin(list(COHORT_SEX_LABELS)))
    others = people.join(cohort, "patient_ref", "left_anti")
    near = nearest_by_date(cases, others, "sex", "birth_date", "patient_ref", controls, max_days)
    return cases.join(near, ["sex", "birth_date"]).select(
        F.col("patient_ref").alias("nhc"), "match_no", F.col("match").alias("control_ref"), "days_apart"
    )


COHORT_STATUSES = tuple(STATUS_WINDOWS)


def cohort_survival(spark: SparkSession, data_dir: str, statuses=COHORT_STATUSES, as_of: datetime = AS_OF) -> DataFrame:
    """Survival of the cohort from each patient's anchor date, followed until death or ``as_of``.

    A death date corrected later counts as last loaded; patients who had died before their anchor date are left out.
    """
    cleaned, _ = cleaned_sheet(spark, data_dir)
    end, anchor, died = date_lit(as_of.date()), F.col("data_donacio"), F.col("died")
    cohort = prepare_cohort(cleaned, keep=("data_donacio",)).where(F.col("status").isin(list(statuses)) & (anchor < end))
    known = read_table(spark, data_dir, "demographics").select(F.col("patient_ref").alias("sap"))
    last_loaded = F.struct("load_date", -F.unix_date("exitus_date"))
    deaths = read_table(spark, data_dir, "exitus").groupBy(F.col("patient_ref").alias("sap")).agg(F.max_by("exitus_date", last_loaded).alias("died"))
    people = cohort.join(known, "sap", "left_semi").join(deaths, "sap", "left").where(died.isNull() | (died >= anchor))
    followed = people.select("status", day_offset(anchor, F.least(died, end)).alias("days"), F.coalesce(died <= end, F.lit(False)).alias("dead"))
    return survival_curve(followed, "status", "days", "dead")


RELEASED_TABLES = (
    "demographics", "exitus", "episodes", "movements", "provisions", "procedures", "labs", "rc", "prescriptions",
    "administrations", "microbiology", "surgeries", "pathology",
)


def cohort_data_release(
    spark: SparkSession, data_dir: str, statuses=COHORT_STATUSES, tables=RELEASED_TABLES, out_dir: str | None = None, keys_dir: str | None = None,
) -> DataFrame:
    """Write all that the warehouse holds on the cohort, under release numbers, and count what each table releases.

    The lists that lead back to patients and episodes go to ``keys_dir``, which must not be handed over.
    """
    cohort = status_cohort(spark, data_dir).where(F.col("status").isin(list(statuses))).select(F.col("sap").alias("patient_ref"))
    known = read_table(spark, data_dir, "demographics").select("patient_ref")
    return release_tables(
        {t: read_table(spark, data_dir, t) for t in tables}, cohort.join(known, "patient_ref", "left_semi"),
        out_dir or run_folder(spark, "cohort_data_release"), keys_dir or run_folder(spark, "cohort_release_keys"),
    )
