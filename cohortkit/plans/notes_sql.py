"""DuckDB SQL stating what each clinical-note job returns, over a ``clinical_reports`` view."""

CREATION_DATE = "TRY_CAST(substr(r.creation_date, 1, 10) AS DATE)"

# Unicode whitespace, in RE2 syntax (\s is ASCII there).
_WS = r"[\s\x{0b}\x{85}\p{Z}\x{1c}-\x{1f}]"


def _blank_free(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g') <> ''"


def _match(text: str, pattern: str) -> str:
    return f"regexp_matches(lower(coalesce({text}, '')), '{pattern}')"


def _search(where: str, source: str = "clinical_reports r") -> str:
    return f"""
WITH hits AS (
  SELECT DISTINCT r.id AS report_id, {CREATION_DATE} AS creation_date, r.type AS report_type, r.patient_ref,
         r.episode_ref, u.s.section_id AS section_id, substr(u.s.section_text, 1, 1000) AS section_snippet
  FROM {source}, unnest(r.sections) AS u(s)
  WHERE {where}
)
SELECT * FROM hits
ORDER BY creation_date DESC NULLS LAST, report_id NULLS LAST, section_id NULLS LAST, section_snippet NULLS LAST,
         patient_ref NULLS LAST, episode_ref NULLS LAST, report_type NULLS LAST
LIMIT 100
"""


SEARCH_NOTES_SQL = _search(_match("u.s.section_text", "diab[eè]t"))

SEARCH_SECTIONS_SQL = _search(
    _match("u.s.section_text", "diab[eè]t") + " AND u.s.section_id IN ('ANTECED_PERS', 'ANTECED_FAM')"
)

SEARCH_REPORT_TYPES_SQL = _search(_match("u.s.section_text", "febre") + " AND r.type IN ('INF_ALTA')")

SEARCH_WITHOUT_NEGATION_SQL = _search(
    _match("u.s.section_text", "diab[eè]t")
    + " AND NOT " + _match("u.s.section_text", "no diab[eè]t|sense diab[eè]t|sin diab[eè]t")
)

LATEST_ROWS = """(
  SELECT * FROM clinical_reports
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(version AS INTEGER) DESC NULLS LAST, version DESC) = 1
) r"""

SEARCH_LATEST_REPORTS_SQL = _search(_match("u.s.section_text", "diab[eè]t"), LATEST_ROWS)


def _any_section(pattern: str, sections: str | None = None) -> str:
    cond = _match("s.section_text", pattern)
    if sections:
        cond = f"s.section_id IN {sections} AND " + cond
    return f"len(list_filter(r.sections, lambda s: {cond})) > 0"


MONTHLY_MENTIONS_CTE = f"""
WITH hit AS (
  SELECT r.id, r.patient_ref, r.episode_ref, {CREATION_DATE} AS cd FROM clinical_reports r
  WHERE {_any_section('infecci[oó]|febre')}
)"""

MONTHLY_MENTIONS_SQL = MONTHLY_MENTIONS_CTE + """
SELECT CAST(date_trunc('month', cd) AS DATE) AS month, count(DISTINCT patient_ref) AS patients,
       count(DISTINCT episode_ref) AS episodes, count(DISTINCT id) AS reports
FROM hit GROUP BY 1
"""

MULTI_SECTION_MATCH_SQL = f"""
WITH f AS (
  SELECT r.id AS report_id, {CREATION_DATE} AS creation_date, r.patient_ref, r.episode_ref,
         {_any_section('diab[eè]t', "('ANTECED_PERS', 'ANTECED_FAM')")} AS c1,
         {_any_section('infecci[oó]|febre', "('MOTIU', 'MALALTIA_ACT')")} AS c2
  FROM clinical_reports r
)
SELECT report_id, creation_date, patient_ref, episode_ref FROM f
GROUP BY report_id, creation_date, patient_ref, episode_ref
HAVING bool_or(c1) AND bool_or(c2)
ORDER BY creation_date DESC NULLS LAST, report_id NULLS LAST, patient_ref NULLS LAST, episode_ref NULLS LAST
LIMIT 100
"""

MATCHING_SECTION_TEXT_SQL = f"""
WITH d AS (SELECT DISTINCT id, version, creation_date, patient_ref, episode_ref, sections FROM clinical_reports),
x AS (
  SELECT r.id AS report_id, {CREATION_DATE} AS creation_date, r.patient_ref, r.episode_ref, r.version, u.pos, u.s
  FROM d r, unnest(r.sections) WITH ORDINALITY AS u(s, pos)
  WHERE u.s.section_id IN ('MOTIU', 'MALALTIA_ACT', 'DIAGNOSTIC', 'CONCLUSIO') AND {_match('u.s.section_text', 'diab[eè]t')}
)
SELECT report_id, creation_date, patient_ref, episode_ref,
       string_agg('[' || s.section_id || '] ' || s.section_text, chr(10) ORDER BY pos, version, s.section_id)
         AS relevant_sections_text
FROM x GROUP BY report_id, creation_date, patient_ref, episode_ref
ORDER BY creation_date DESC NULLS LAST, report_id NULLS LAST, patient_ref NULLS LAST, episode_ref NULLS LAST
LIMIT 100
"""

REPORT_TYPE_COUNTS_SQL = """
SELECT type AS report_type, count(DISTINCT id) AS reports, count(DISTINCT patient_ref) AS patients,
       count(DISTINCT episode_ref) AS episodes
FROM clinical_reports GROUP BY type
"""

LIST_REPORTS_SQL = f"""
SELECT DISTINCT r.id AS report_id, {CREATION_DATE} AS creation_date, r.type AS report_type, r.patient_ref, r.episode_ref
FROM clinical_reports r WHERE r.type IN ('INF_ALTA')
ORDER BY creation_date DESC NULLS LAST, report_id NULLS LAST, patient_ref NULLS LAST, episode_ref NULLS LAST,
         report_type NULLS LAST
LIMIT 100
"""

_DOTTED = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$"

REPORT_PATIENT_AGE_SQL = f"""
WITH b AS (SELECT id, patient_ref, demographic_data.birth_date AS t FROM clinical_reports),
p AS (
  SELECT id, patient_ref,
         CASE WHEN regexp_matches(t, '{_DOTTED}') THEN TRY_CAST(printf('%04d-%02d-%02d',
              CAST(regexp_extract(t, '{_DOTTED}', 3) AS INTEGER), CAST(regexp_extract(t, '{_DOTTED}', 2) AS INTEGER),
              CAST(regexp_extract(t, '{_DOTTED}', 1) AS INTEGER)) AS DATE) END AS birth_date
  FROM b
)
SELECT DISTINCT id, patient_ref, birth_date,
       CAST(2026 - year(birth_date) - CASE WHEN month(birth_date) > 1 OR day(birth_date) > 1 THEN 1 ELSE 0 END
            AS INTEGER) AS age_years
FROM p WHERE birth_date IS NOT NULL
"""

PRIVACY_PROJECTION_SQL = """
SELECT id, version, creation_date, type, patient_ref, episode_ref, demographic_data,
       list_transform(sections, lambda s: struct_pack(section_id := s.section_id, section_index := s.section_index,
                                                      section_text := substr(s.section_text, 1, 1000))) AS sections
FROM clinical_reports
"""

LATEST_REPORT_VERSIONS_SQL = f"""
WITH n AS (SELECT id, count(DISTINCT version) AS n_versions FROM clinical_reports GROUP BY id)
SELECT r.id, r.version, {CREATION_DATE} AS creation_date, r.type, r.patient_ref, r.episode_ref, n.n_versions
FROM {LATEST_ROWS} JOIN n ON n.id = r.id
"""

REPORT_SECTIONS_SQL = """
WITH d AS (SELECT DISTINCT id, version, sections FROM clinical_reports)
SELECT d.id, d.version, CAST(u.pos AS INTEGER) AS section_pos, u.s.section_id AS section_id,
       u.s.section_index AS section_index, u.s.section_text AS section_text,
       CAST(length(u.s.section_text) AS INTEGER) AS text_length
FROM d, unnest(d.sections) WITH ORDINALITY AS u(s, pos)
"""

INGEST_REPORTS_SQL = f"""
WITH acc AS (
  SELECT DISTINCT * FROM clinical_reports r
  WHERE id IS NOT NULL AND {_blank_free("id")} AND version IS NOT NULL AND {_blank_free("version")}
    AND {CREATION_DATE} IS NOT NULL
)
SELECT r.id, r.version, {CREATION_DATE} AS creation_date, r.type, r.patient_ref, r.episode_ref,
       CAST(coalesce(len(r.sections), 0) AS INTEGER) AS n_sections,
       CAST(coalesce(list_sum(list_transform(r.sections, lambda s: coalesce(length(s.section_text), 0))), 0) AS BIGINT)
         AS n_chars
FROM acc r
"""

MONTHLY_TYPE_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {CREATION_DATE}) AS DATE) AS month, type AS report_type, count(DISTINCT id) AS reports,
       count(DISTINCT patient_ref) AS patients, count(DISTINCT episode_ref) AS episodes
FROM clinical_reports r GROUP BY ALL
"""
