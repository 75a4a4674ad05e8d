"""Search and projection over nested clinical notes (one row per report version, sections in an array).

Patterns are regular expressions matched, unanchored, against the lower-cased section text (NULL text
reads as empty). Sections are filtered inside the array before anything is exploded, so each section
text is matched once and only matching sections become rows; where only the fact of a match matters,
``exists`` over the array avoids exploding at all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.sequencing import join_groups
from cohortkit.sources.files import MALFORMED
from cohortkit.codesets import AS_OF
from cohortkit.functions.dates import age_years, date_lit, month_start, parse_dotted_date, parse_iso_prefix
from cohortkit.functions.sketches import approx_distinct
from cohortkit.functions.text import matches, snippet, strip_unicode

SNIPPET_LENGTH = 1000
SEARCH_COLUMNS = [
    "report_id", "creation_date", "report_type", "patient_ref", "episode_ref", "section_id", "section_snippet",
]
# Tie-breakers of search listings after the creation date, making the order total.
SEARCH_ORDER = ["report_id", "section_id", "section_snippet", "patient_ref", "episode_ref", "report_type"]


def section_matches(s: Column, pattern: str, sections=None, negation: str | None = None) -> Column:
    """Predicate on one section struct: section in the set (if given), pattern found, negation absent."""
    cond = matches(s["section_text"], pattern)
    if sections is not None:
        cond = cond & s["section_id"].isin(list(sections))
    if negation is not None:
        cond = cond & ~matches(s["section_text"], negation)
    return cond


def latest_version_key() -> Column:
    """Ordering key of a report's versions: the integer value first (non-integers lowest), then the text."""
    return F.struct(F.col("version").try_cast("int").alias("v"), F.col("version").alias("t"))


def latest_versions(reports: DataFrame) -> DataFrame:
    """The (id, version) of each report's latest row; only the two key columns are read."""
    return reports.groupBy("id").agg(F.max(latest_version_key()).alias("_k")).select(
        "id", F.col("_k.t").alias("version")
    )


def matching_sections(
    reports: DataFrame,
    pattern: str,
    sections=None,
    types=None,
    negation: str | None = None,
    snippet_length: int = SNIPPET_LENGTH,
    keep_version: bool = False,
) -> DataFrame:
    """One row per report row and matching section, with the search output columns (not yet distinct)."""
    r = reports
    if types is not None:
        r = r.where(F.col("type").isin(list(types)))
    hits = F.filter("sections", lambda s: section_matches(s, pattern, sections, negation))
    extra = [F.col("version")] if keep_version else []
    exploded = r.select(
        F.col("id").alias("report_id"),
        *extra,
        parse_iso_prefix("creation_date").alias("creation_date"),
        F.col("type").alias("report_type"),
        "patient_ref",
        "episode_ref",
        F.explode(hits).alias("_s"),
    )
    return exploded.select(
        *SEARCH_COLUMNS[:5],
        *(["version"] if keep_version else []),
        F.col("_s.section_id").alias("section_id"),
        snippet(F.col("_s.section_text"), snippet_length).alias("section_snippet"),
    )


def newest_first(tie_breakers: list[str]) -> list[Column]:
    """Sort order of listings: creation date descending, then the tie-breakers ascending, NULLs last."""
    return [F.desc_nulls_last("creation_date")] + [F.asc_nulls_last(c) for c in tie_breakers]


def top_newest(df: DataFrame, limit: int | None, tie_breakers: list[str]) -> DataFrame:
    """The ``limit`` newest rows in the listing order (all rows, sorted, when ``limit`` is None)."""
    ordered = df.orderBy(*newest_first(tie_breakers))
    return ordered.limit(limit) if limit is not None else ordered


def search_notes(
    reports: DataFrame,
    pattern: str,
    sections=None,
    types=None,
    negation: str | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Distinct matching snippets, newest first; optionally within sections, report types, minus negations."""
    rows = matching_sections(reports, pattern, sections, types, negation).distinct()
    return top_newest(rows, limit, SEARCH_ORDER)


def search_latest_reports(reports: DataFrame, pattern: str, limit: int | None = 100) -> DataFrame:
    """Search only each report's latest version.

    The latest (id, version) keys come from an aggregate over two small columns; only the sections that
    match are then semi-joined to those keys, so no report text is shuffled to pick versions.
    """
    hits = matching_sections(reports, pattern, keep_version=True)
    latest = latest_versions(reports).withColumnRenamed("id", "report_id")
    kept = join_groups(hits, latest, ["report_id", "version"], "left_semi").drop("version").distinct()
    return top_newest(kept, limit, SEARCH_ORDER)


def mention_rows(reports: DataFrame, pattern: str, sections=None) -> DataFrame:
    """Report rows with any matching section, with the parsed creation date; sections are not exploded."""
    return reports.where(F.exists("sections", lambda s: section_matches(s, pattern, sections))).select(
        "id", "patient_ref", "episode_ref", parse_iso_prefix("creation_date").alias("creation_date")
    )


def monthly_mentions(reports: DataFrame, pattern: str, sections=None) -> DataFrame:
    """Per month of creation, distinct patients, episodes and reports whose notes match."""
    rows = mention_rows(reports, pattern, sections).withColumn("month", month_start("creation_date"))
    return rows.groupBy("month").agg(
        F.countDistinct("patient_ref").alias("patients"),
        F.countDistinct("episode_ref").alias("episodes"),
        F.countDistinct("id").alias("reports"),
    )


def approx_monthly_mentions(reports: DataFrame, pattern: str, sections=None, lg_k: int = 14) -> DataFrame:
    """``monthly_mentions`` with sketch estimates of the distinct counts (the set of months is exact)."""
    rows = mention_rows(reports, pattern, sections).withColumn("month", month_start("creation_date"))
    return rows.groupBy("month").agg(
        approx_distinct("patient_ref", lg_k).alias("patients_est"),
        approx_distinct("episode_ref", lg_k).alias("episodes_est"),
        approx_distinct("id", lg_k).alias("reports_est"),
    )


GROUP_COLUMNS = ["report_id", "creation_date", "patient_ref", "episode_ref"]
GROUP_ORDER = ["report_id", "patient_ref", "episode_ref"]


def _report_group(reports: DataFrame, *extra: Column) -> DataFrame:
    return reports.select(
        F.col("id").alias("report_id"),
        parse_iso_prefix("creation_date").alias("creation_date"),
        "patient_ref",
        "episode_ref",
        *extra,
    )


def multi_section_match(
    reports: DataFrame, conditions: list[tuple[tuple[str, ...], str]], limit: int | None = 100
) -> DataFrame:
    """Report groups (id, creation date, patient, episode) meeting every (sections, pattern) condition.

    Each condition becomes an ``exists`` flag per row; a group qualifies when each flag holds on some of
    its rows, so conditions can be met in different sections or same-day versions.
    """
    def has_match(secs, pat):
        return lambda s: section_matches(s, pat, secs)

    flags = [
        F.exists("sections", has_match(secs, pat)).alias(f"_c{i}") for i, (secs, pat) in enumerate(conditions)
    ]
    rows = _report_group(reports, *flags)
    some = F.lit(False)
    for i in range(len(conditions)):
        some = some | F.col(f"_c{i}")
    any_rows = rows.where(some)
    grouped = any_rows.groupBy(*GROUP_COLUMNS).agg(
        *[F.bool_or(f"_c{i}").alias(f"_c{i}") for i in range(len(conditions))]
    )
    every = F.lit(True)
    for i in range(len(conditions)):
        every = every & F.col(f"_c{i}")
    return top_newest(grouped.where(every).select(*GROUP_COLUMNS), limit, GROUP_ORDER)


def matching_section_text(
    reports: DataFrame, pattern: str, sections=None, limit: int | None = 100
) -> DataFrame:
    """Per report group, the matching sections joined as ``[section_id] text`` lines.

    Lines are ordered by 1-based array position, then version text, then section id (the stored
    ``section_index`` is not used). Exact repeats of a report row count once; only rows with a matching
    section are de-duplicated, so the text of other notes is never shuffled.
    """
    with_match = reports.where(F.exists("sections", lambda s: section_matches(s, pattern, sections)))
    distinct_rows = with_match.distinct()
    positioned = F.filter(
        F.transform("sections", lambda s, i: F.struct((i + 1).alias("pos"), s.alias("s"))),
        lambda x: section_matches(x["s"], pattern, sections),
    )
    rows = _report_group(distinct_rows, F.col("version"), F.explode(positioned).alias("_p"))
    lines = rows.select(
        *GROUP_COLUMNS,
        F.struct(
            F.col("_p.pos").alias("pos"),
            F.col("version").alias("version"),
            F.col("_p.s.section_id").alias("section_id"),
            F.concat(F.lit("["), F.col("_p.s.section_id"), F.lit("] "), F.col("_p.s.section_text")).alias("line"),
        ).alias("_l"),
    )
    grouped = lines.groupBy(*GROUP_COLUMNS).agg(F.array_sort(F.collect_list("_l")).alias("_ls"))
    out = grouped.select(
        *GROUP_COLUMNS,
        F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("relevant_sections_text"),
    )
    return top_newest(out, limit, GROUP_ORDER)


def report_type_counts(reports: DataFrame) -> DataFrame:
    """Distinct reports, patients and episodes per report type, from metadata columns only."""
    return reports.groupBy(F.col("type").alias("report_type")).agg(
        F.countDistinct("id").alias("reports"),
        F.countDistinct("patient_ref").alias("patients"),
        F.countDistinct("episode_ref").alias("episodes"),
    )


def list_reports(reports: DataFrame, types, limit: int | None = 100) -> DataFrame:
    """Distinct report metadata for a set of types, newest first, without reading text."""
    cols = ["report_id", "creation_date", "report_type", "patient_ref", "episode_ref"]
    rows = reports.where(F.col("type").isin(list(types))).select(
        F.col("id").alias("report_id"),
        parse_iso_prefix("creation_date").alias("creation_date"),
        F.col("type").alias("report_type"),
        "patient_ref",
        "episode_ref",
    ).distinct()
    return top_newest(rows, limit, ["report_id", "patient_ref", "episode_ref", "report_type"]).select(*cols)


def latest_report_versions(reports: DataFrame) -> DataFrame:
    """One row per report id: its latest version's metadata and the number of distinct versions."""
    meta = F.struct("version", "type", "patient_ref", "episode_ref", "creation_date")
    agg = reports.groupBy("id").agg(
        F.max_by(meta, latest_version_key()).alias("_m"), F.countDistinct("version").alias("n_versions")
    )
    return agg.select(
        "id",
        F.col("_m.version").alias("version"),
        parse_iso_prefix("_m.creation_date").alias("creation_date"),
        F.col("_m.type").alias("type"),
        F.col("_m.patient_ref").alias("patient_ref"),
        F.col("_m.episode_ref").alias("episode_ref"),
        "n_versions",
    )


def report_sections(reports: DataFrame) -> DataFrame:
    """One row per report row and section with its 1-based array position; exact repeats count once."""
    rows = reports.select("id", "version", "sections").distinct()
    return rows.select("id", "version", F.posexplode("sections").alias("_pos", "_s")).select(
        "id",
        "version",
        (F.col("_pos") + 1).cast("int").alias("section_pos"),
        F.col("_s.section_id").alias("section_id"),
        F.col("_s.section_index").alias("section_index"),
        F.col("_s.section_text").alias("section_text"),
        F.length("_s.section_text").cast("int").alias("text_length"),
    )


def report_patient_age(reports: DataFrame, as_of: date = AS_OF.date()) -> DataFrame:
    """Age in completed years from the day.month.year birth date inside each note; bad dates give no row."""
    birth = parse_dotted_date(F.col("demographic_data.birth_date"))
    rows = reports.select("id", "patient_ref", birth.alias("birth_date")).where(F.col("birth_date").isNotNull())
    return rows.distinct().select("id", "patient_ref", "birth_date", age_years("birth_date", date_lit(as_of)).alias("age_years"))


def privacy_projection(reports: DataFrame, snippet_length: int = SNIPPET_LENGTH) -> DataFrame:
    """Notes without the identifying struct, every section text cut to a snippet; text is not scrubbed."""
    cut = F.transform(
        "sections", lambda s: s.withField("section_text", snippet(s["section_text"], snippet_length))
    )
    return reports.select(
        "id", "version", "creation_date", "type", "patient_ref", "episode_ref", "demographic_data",
        cut.alias("sections"),
    )


def validate_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split report records into accepted rows (exact repeats once) and rejected rows with a reason.

    A record is rejected when its id or version is NULL or blank (only Unicode whitespace), or its first 10 characters of
    ``creation_date`` are not a real date. Text that could not be parsed at all (in the column that
    ``read_reports_json`` keeps it in) is ``malformed``.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (strip_unicode(c) == "")

    malformed = F.col(MALFORMED).isNotNull() if MALFORMED in reports.columns else F.lit(False)
    reason = (
        F.when(malformed, "malformed")
        .when(blank("id"), "missing_id")
        .when(blank("version"), "missing_version")
        .when(parse_iso_prefix("creation_date").isNull(), "bad_creation_date")
    )
    tagged = reports.withColumn("reject_reason", reason)
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason", MALFORMED).distinct()
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def report_summary(accepted: DataFrame) -> DataFrame:
    """Per accepted report row: parsed date, metadata, number of sections and characters of text."""
    n_chars = F.aggregate(
        F.coalesce(F.col("sections"), F.array().cast(accepted.schema["sections"].dataType)),
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + F.coalesce(F.length(s["section_text"]), F.lit(0)).cast("bigint"),
    )
    return accepted.select(
        "id",
        "version",
        parse_iso_prefix("creation_date").alias("creation_date"),
        "type",
        "patient_ref",
        "episode_ref",
        F.when(F.col("sections").isNull(), 0).otherwise(F.size("sections")).cast("int").alias("n_sections"),
        n_chars.alias("n_chars"),
    )
