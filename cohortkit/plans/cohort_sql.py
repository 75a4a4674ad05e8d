"""DuckDB SQL stating what each cohort job returns, over views named after the warehouse tables.

The statements repeat the logic in plain SQL, in the shape an analyst would write it, so tests can
compare the Spark jobs against an independent engine.
"""

# Surrounding Unicode whitespace, in RE2 syntax (\s is ASCII there).
_WS = r"[\s\x{0b}\x{85}\p{Z}\x{1c}-\x{1f}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _dayfirst(col: str) -> str:
    s = _trim(col)
    slash = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
    dash = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
    iso = r"^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"

    def part(p: str, i: int) -> str:
        return f"CAST(regexp_extract({s}, '{p}', {i}) AS INTEGER)"

    slash_year = (
        f"CASE WHEN length(regexp_extract({s}, '{slash}', 3)) = 2 THEN "
        f"CASE WHEN {part(slash, 3)} < 30 THEN {part(slash, 3)} + 2000 ELSE {part(slash, 3)} + 1900 END "
        f"ELSE {part(slash, 3)} END"
    )

    def make(y: str, m: str, d: str) -> str:
        return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"

    return (
        f"CASE WHEN regexp_matches({s}, '{slash}') THEN {make(slash_year, part(slash, 2), part(slash, 1))} "
        f"WHEN regexp_matches({s}, '{dash}') THEN {make(part(dash, 3), part(dash, 2), part(dash, 1))} "
        f"WHEN regexp_matches({s}, '{iso}') THEN {make(part(iso, 1), part(iso, 2), part(iso, 3))} END"
    )


def _sap(col: str) -> str:
    s = _trim(col)
    return (
        rf"CASE WHEN regexp_matches({s}, '^[+-]?(\d+\.?\d*|\.\d+)$') "
        f"THEN TRY_CAST(round_even(TRY_CAST({s} AS DECIMAL(38,18)), 0) AS BIGINT) END"
    )


# The cleaned sheet (``clean``): empty rows dropped before trimming, the always-empty column left out.
CLEANED_SHEET_CTE = (
    "WITH raw AS (SELECT * FROM cohort_sheet WHERE coalesce(sap, codi_cas, date_of_birth, status, data_donacio, "
    "diagnostic, followup, observacions, unnamed_8) IS NOT NULL),\n"
    f"clean AS (SELECT {_sap('sap')} AS sap, {_trim('codi_cas')} AS codi_cas, "
    f"{_dayfirst('date_of_birth')} AS date_of_birth, {_trim('status')} AS status, "
    f"{_dayfirst('data_donacio')} AS data_donacio, {_trim('diagnostic')} AS diagnostic, "
    f"{_trim('followup')} AS followup, {_trim('observacions')} AS observacions, fila FROM raw)"
)

CLEAN_COHORT_SHEET_SQL = CLEANED_SHEET_CTE + """
SELECT sap, codi_cas, date_of_birth, status, data_donacio, diagnostic, followup, observacions, fila FROM clean
"""

# The status cohort (``prepared``): one row per id, the first in sheet order.
PREPARED_CTE = CLEANED_SHEET_CTE + """,
prepared AS (
  SELECT sap, nullif(status, '') AS status, date_of_birth, fila FROM clean WHERE sap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sap ORDER BY fila) = 1
)"""

PREPARE_STATUS_COHORT_SQL = PREPARED_CTE + """
SELECT sap, status, date_of_birth, fila FROM prepared
"""

PEOPLE_CTE = PREPARED_CTE + """,
people AS (
  SELECT p.status AS estado, p.sap AS nhc, d.birth_date AS fecha_nacimiento,
         CASE d.sex WHEN 1 THEN 'Hombre' WHEN 2 THEN 'Mujer' WHEN 3 THEN 'Otro' END AS sexo
  FROM prepared p LEFT JOIN demographics d ON d.patient_ref = p.sap
)"""

ATTACH_DEMOGRAPHICS_SQL = PEOPLE_CTE + """
SELECT estado, nhc, fecha_nacimiento, sexo FROM people
"""

CT_CODES = "('8410', '8410A', '8411', '8411B', '8412', '8413C', '8415', '8415A', '8416', '8417D', '8418', '0842')"
IMAGING_CODES = CT_CODES[:-1] + ", '8510', '8511', '8511A', '8512', '8514')"

WINDOWS_CTE = """
win(estado, lo, hi) AS (VALUES
  ('CRC', TIMESTAMP '2006-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00'),
  ('LynchP', TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00'))"""

EXTRACT_CTE = PEOPLE_CTE + "," + WINDOWS_CTE + f""",
ct AS (
  SELECT * FROM provisions
  WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref = '039' AND prov_ref IN {CT_CODES}
),
extract AS (
  SELECT p.estado, p.nhc, p.fecha_nacimiento, p.sexo, ct.episode_ref AS episodio_sap,
         CAST(ct.start_date AS DATE) AS fecha_prueba, strftime(ct.start_date, '%H:%M:%S') AS hora_prueba,
         ct.prov_ref AS prestacion, ct.prov_descr AS descripcion, ct.accession_number
  FROM people p JOIN win w ON w.estado = p.estado
  LEFT JOIN ct ON ct.patient_ref = p.nhc AND ct.start_date >= w.lo AND ct.start_date < w.hi
)"""

COHORT_CT_EXTRACT_SQL = EXTRACT_CTE + """
SELECT * FROM extract
"""

COHORT_COVERAGE_SQL = EXTRACT_CTE + """
SELECT estado AS status, count(prestacion) AS pruebas,
       count(DISTINCT CASE WHEN prestacion IS NOT NULL THEN nhc END) AS pac_con_prueba,
       count(DISTINCT nhc) AS pac_total
FROM extract GROUP BY estado
"""

CASES_CTE = CLEANED_SHEET_CTE + """,
cases AS (
  SELECT codi_cas, sap AS nhc, diagnostic, data_donacio FROM clean
  WHERE sap IS NOT NULL AND data_donacio IS NOT NULL
)"""

ANCHOR_CTE = CASES_CTE + f""",
img AS (
  SELECT *, CASE level_2_ref WHEN '039' THEN 'TC' WHEN '038' THEN 'RMN' END AS modalitat FROM provisions
  WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref IN ('039', '038') AND prov_ref IN {IMAGING_CODES}
),
anchor AS (
  SELECT c.codi_cas, c.nhc, c.diagnostic, c.data_donacio, i.episode_ref AS episode_sap, i.modalitat,
         i.prov_ref, i.prov_descr, i.level_2_descr, i.level_3_descr, i.accession_number,
         CAST(i.start_date AS DATE) AS data_prova,
         CAST(date_diff('day', c.data_donacio, CAST(i.start_date AS DATE)) AS INTEGER) AS dies_diferencia
  FROM cases c JOIN img i ON i.patient_ref = c.nhc
   AND i.start_date >= CAST(CAST(c.data_donacio - INTERVAL 6 MONTH AS DATE) AS TIMESTAMP)
   AND i.start_date < CAST(CAST(c.data_donacio + INTERVAL 6 MONTH AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
)"""

ANCHOR_IMAGING_EXTRACT_SQL = ANCHOR_CTE + """
SELECT * FROM anchor
"""

MODALITY_SUMMARY_SQL = ANCHOR_CTE + """
SELECT modalitat, count(*) AS studies, count(DISTINCT nhc) AS patients FROM anchor GROUP BY modalitat
"""

COHORT_STATUS_COUNTS_SQL = PREPARED_CTE + """
SELECT status, n, CAST(row_number() OVER (ORDER BY n DESC, status ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT status, count(*) AS n FROM prepared GROUP BY status)
"""

COHORT_DUPLICATE_IDS_SQL = CLEANED_SHEET_CTE + """
SELECT sap, count(*) AS "rows", count(*) - 1 AS surplus, count(DISTINCT status) AS statuses
FROM clean WHERE sap IS NOT NULL GROUP BY sap HAVING count(*) > 1
"""

_SHEET_COLUMNS = ("sap", "codi_cas", "date_of_birth", "status", "data_donacio", "diagnostic", "followup",
                  "observacions", "unnamed_8", "fila")


def _filled(col: str) -> str:
    return f"({col} IS NOT NULL AND {_trim(f'CAST({col} AS VARCHAR)')} <> '')"


PROFILE_COHORT_SHEET_SQL = (
    "WITH rows_filled AS (SELECT count(*) FILTER (WHERE "
    + " OR ".join(_filled(c) for c in _SHEET_COLUMNS if c != "fila")
    + ") AS nonempty_rows FROM cohort_sheet)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_filled(c)}) AS filled, "
        f"count(*) FILTER (WHERE {_filled(c)}) > 0 AS populated, (SELECT nonempty_rows FROM rows_filled) AS nonempty_rows "
        f"FROM cohort_sheet"
        for c in _SHEET_COLUMNS
    )
)

COHORT_LAB_TRAJECTORY_SQL = CASES_CTE + """,
l AS (SELECT DISTINCT * FROM labs WHERE lab_sap_ref IN ('LAB1100', 'LAB1101', 'LAB2200'))
SELECT c.codi_cas, c.nhc, c.data_donacio, l.lab_sap_ref, l.extrac_date, l.result_num, l.result_txt, l.units,
       CAST(date_diff('day', c.data_donacio, CAST(l.extrac_date AS DATE)) AS INTEGER) AS days_from_anchor
FROM cases c JOIN l ON l.patient_ref = c.nhc
 AND l.extrac_date >= CAST(CAST(c.data_donacio - INTERVAL 6 MONTH AS DATE) AS TIMESTAMP)
 AND l.extrac_date < CAST(CAST(c.data_donacio + INTERVAL 6 MONTH AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
"""

COHORT_PATIENT_FEATURES_SQL = EXTRACT_CTE + """,
pw AS (SELECT w.estado, p.sap AS nhc, w.lo, w.hi FROM prepared p JOIN win w ON w.estado = p.status),
eps AS (
  SELECT pw.nhc, count(DISTINCT e.episode_ref) AS episodes,
         count(DISTINCT e.episode_ref) FILTER (WHERE e.episode_type_ref IN ('HOSP', 'HOSP_IQ')) AS admissions
  FROM pw JOIN (SELECT DISTINCT * FROM episodes) e
    ON e.patient_ref = pw.nhc AND e.start_date >= pw.lo AND e.start_date < pw.hi
  GROUP BY pw.nhc
),
cts AS (SELECT nhc, count(prestacion) AS ct_studies FROM extract GROUP BY nhc),
lab AS (
  SELECT pw.nhc, count(*) AS lab_results
  FROM pw JOIN (SELECT DISTINCT * FROM labs) l
    ON l.patient_ref = pw.nhc AND l.extrac_date >= pw.lo AND l.extrac_date < pw.hi
  GROUP BY pw.nhc
),
nts AS (
  SELECT pw.nhc, count(DISTINCT r.id) AS notes
  FROM pw JOIN clinical_reports r ON r.patient_ref = CAST(pw.nhc AS VARCHAR)
   AND TRY_CAST(substr(r.creation_date, 1, 10) AS DATE) >= CAST(pw.lo AS DATE)
   AND TRY_CAST(substr(r.creation_date, 1, 10) AS DATE) < CAST(pw.hi AS DATE)
  GROUP BY pw.nhc
)
SELECT pw.estado, pw.nhc,
       coalesce(eps.episodes, 0) AS episodes, coalesce(eps.admissions, 0) AS admissions,
       coalesce(cts.ct_studies, 0) AS ct_studies, coalesce(lab.lab_results, 0) AS lab_results,
       coalesce(nts.notes, 0) AS notes,
       EXISTS (SELECT 1 FROM exitus x WHERE x.patient_ref = pw.nhc) AS deceased
FROM pw LEFT JOIN eps ON eps.nhc = pw.nhc LEFT JOIN cts ON cts.nhc = pw.nhc
LEFT JOIN lab ON lab.nhc = pw.nhc LEFT JOIN nts ON nts.nhc = pw.nhc
"""

PATIENT_TIMELINE_SQL = PREPARED_CTE + "," + WINDOWS_CTE + """,
pw AS (SELECT w.estado, p.sap AS nhc FROM prepared p JOIN win w ON w.estado = p.status),
ev AS (
  SELECT patient_ref, 'episode' AS source, start_date AS event_time, episode_ref, episode_type_ref AS code,
         CAST(NULL AS VARCHAR) AS descr FROM (SELECT DISTINCT * FROM episodes)
  UNION ALL SELECT patient_ref, 'imaging', start_date, episode_ref, prov_ref, prov_descr
         FROM (SELECT DISTINCT * FROM provisions) WHERE level_1_ref = 'DIM'
  UNION ALL SELECT patient_ref, 'procedure', start_date, episode_ref, code, descr FROM (SELECT DISTINCT * FROM procedures)
  UNION ALL SELECT patient_ref, 'lab', extrac_date, episode_ref, lab_sap_ref, lab_descr FROM (SELECT DISTINCT * FROM labs)
  UNION ALL SELECT patient_ref, 'prescription', start_drug_date, episode_ref, drug_ref, drug_descr
         FROM (SELECT DISTINCT * FROM prescriptions)
)
SELECT pw.estado, pw.nhc, ev.source, ev.event_time, ev.episode_ref, ev.code, ev.descr,
       row_number() OVER (PARTITION BY pw.nhc ORDER BY ev.event_time NULLS LAST, ev.source NULLS LAST,
                          ev.code NULLS LAST, ev.descr NULLS LAST, ev.episode_ref NULLS LAST) AS seq
FROM pw JOIN ev ON ev.patient_ref = pw.nhc
"""

COHORT_NOTES_SEARCH_SQL = PREPARED_CTE + "," + WINDOWS_CTE + """,
pw AS (SELECT w.estado, p.sap AS nhc, w.lo, w.hi FROM prepared p JOIN win w ON w.estado = p.status),
hits AS (
  SELECT r.id AS report_id, TRY_CAST(substr(r.creation_date, 1, 10) AS DATE) AS creation_date, r.patient_ref,
         u.s.section_id AS section_id, substr(u.s.section_text, 1, 1000) AS section_snippet
  FROM clinical_reports r, unnest(r.sections) AS u(s)
  WHERE regexp_matches(lower(coalesce(u.s.section_text, '')), 'diab[eè]t')
)
SELECT DISTINCT pw.estado, pw.nhc, h.report_id, h.creation_date, h.section_id, h.section_snippet
FROM pw JOIN hits h ON h.patient_ref = CAST(pw.nhc AS VARCHAR)
 AND h.creation_date >= CAST(pw.lo AS DATE) AND h.creation_date < CAST(pw.hi AS DATE)
"""

MATCHED_CONTROLS_SQL = PREPARED_CTE + """,
cases AS (
  SELECT d.patient_ref, d.sex, d.birth_date FROM demographics d JOIN prepared p ON p.sap = d.patient_ref
  WHERE p.status = 'CRC' AND d.sex IN (1, 2, 3) AND d.birth_date IS NOT NULL
),
others AS (SELECT * FROM demographics WHERE birth_date IS NOT NULL AND patient_ref NOT IN (SELECT sap FROM prepared)),
ranked AS (
  SELECT c.patient_ref AS nhc, o.patient_ref AS control_ref, CAST(o.birth_date - c.birth_date AS INTEGER) AS days_apart,
         row_number() OVER (PARTITION BY c.patient_ref ORDER BY abs(o.birth_date - c.birth_date), o.patient_ref) AS match_no
  FROM cases c JOIN others o ON o.sex = c.sex AND abs(o.birth_date - c.birth_date) <= 365
)
SELECT nhc, CAST(match_no AS INTEGER) AS match_no, control_ref, days_apart FROM ranked WHERE match_no <= 4
"""

COHORT_SURVIVAL_SQL = CLEANED_SHEET_CTE + """,
first_rows AS (
  SELECT sap, status, data_donacio FROM clean WHERE sap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sap ORDER BY fila) = 1
),
deaths AS (
  SELECT patient_ref, exitus_date FROM exitus
  QUALIFY row_number() OVER (PARTITION BY patient_ref ORDER BY load_date DESC, exitus_date) = 1
),
people AS (
  SELECT f.status, CAST(least(coalesce(d.exitus_date, DATE '2026-01-01'), DATE '2026-01-01') - f.data_donacio AS INTEGER) AS days,
         coalesce(d.exitus_date <= DATE '2026-01-01', false) AS died
  FROM first_rows f LEFT JOIN deaths d ON d.patient_ref = f.sap
  WHERE f.status IN ('CRC', 'LynchP') AND f.data_donacio < DATE '2026-01-01' AND f.sap IN (SELECT patient_ref FROM demographics)
    AND (d.exitus_date IS NULL OR d.exitus_date >= f.data_donacio)
),
steps AS (
  SELECT p.status, p.days, count(*) FILTER (p.died) AS deaths,
         (SELECT count(*) FROM people q WHERE q.status = p.status AND q.days >= p.days) AS at_risk
  FROM people p GROUP BY p.status, p.days HAVING count(*) FILTER (p.died) > 0
)
SELECT status, days, at_risk, deaths, product(1 - deaths / at_risk) OVER (PARTITION BY status ORDER BY days) AS survival FROM steps
"""


def _released(table: str) -> str:
    episodes = "0" if table in ("demographics", "exitus") else "count(DISTINCT episode_ref)"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, count(DISTINCT patient_ref) AS patients, {episodes} AS episodes "
        f"FROM (SELECT DISTINCT * FROM {table} WHERE patient_ref IN (SELECT sap FROM released))"
    )


COHORT_DATA_RELEASE_SQL = PREPARED_CTE + """,
released AS (SELECT sap FROM prepared WHERE status IN ('CRC', 'LynchP') AND sap IN (SELECT patient_ref FROM demographics))
""" + "\nUNION ALL ".join(map(_released, (
    "demographics", "exitus", "episodes", "movements", "provisions", "procedures", "labs", "rc", "prescriptions",
    "administrations", "microbiology", "surgeries", "pathology",
)))
