"""DuckDB SQL stating what each data-quality job returns, over views named after the warehouse tables."""

EPISODE_VALIDATION_SQL = """
WITH t AS (
  SELECT e.patient_ref, e.episode_ref, e.episode_type_ref, e.start_date, e.end_date, e.load_date,
         CASE WHEN e.end_date < e.start_date THEN 'end_before_start'
              WHEN e.episode_type_ref IS NULL OR e.episode_type_ref NOT IN ('EM', 'AM', 'HOSP', 'HOSP_IQ', 'HAH')
                THEN 'unknown_type'
              WHEN NOT EXISTS (SELECT 1 FROM demographics d WHERE d.patient_ref = e.patient_ref) THEN 'unknown_patient'
         END AS reason
  FROM episodes e
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY patient_ref, episode_ref, episode_type_ref, start_date, end_date, load_date) AS rn
  FROM t WHERE reason IS NULL
)
SELECT patient_ref, episode_ref, episode_type_ref, start_date, end_date, reason FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT patient_ref, episode_ref, episode_type_ref, start_date, end_date, 'repeated' FROM r WHERE rn > 1
"""

_FACTS = ("movements", "provisions", "procedures", "labs", "prescriptions", "administrations")

ORPHAN_REFERENCES_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, patient_ref, episode_ref FROM {t}" for t in _FACTS
) + """),
ek AS (SELECT DISTINCT episode_ref FROM episodes),
ep AS (SELECT DISTINCT episode_ref, patient_ref FROM episodes)
SELECT table_name, count(*) AS "rows",
       count(*) FILTER (WHERE f.episode_ref IS NULL) AS null_episode,
       count(*) FILTER (WHERE f.episode_ref IS NOT NULL AND f.episode_ref NOT IN (SELECT episode_ref FROM ek)) AS unknown_episode,
       count(*) FILTER (WHERE f.episode_ref IN (SELECT episode_ref FROM ek) AND NOT EXISTS (
         SELECT 1 FROM ep WHERE ep.episode_ref = f.episode_ref AND ep.patient_ref = f.patient_ref)) AS other_patient
FROM f GROUP BY table_name
"""

_TABLES = ("cohort_sheet", "demographics", "exitus", "episodes", "movements", "provisions", "procedures", "labs",
           "rc", "prescriptions", "administrations", "clinical_reports")

DUPLICATE_LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS \"rows\", "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus"
    for t in _TABLES
)
