"""DuckDB SQL stating what each ward-stay job returns, over views named after the warehouse tables.

Whole minutes (hours, days) between two timestamps are the microsecond difference divided and
truncated toward zero.
"""


def _units(start: str, end: str, micros: int) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / {micros}.0) AS BIGINT)"


def _minutes(start: str, end: str) -> str:
    return _units(start, end, 60_000_000)


AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

MOVEMENTS_IN_PERIOD_SQL = f"""
SELECT patient_ref, episode_ref, start_date, end_date, place_ref, ou_loc_ref, care_level_type_ref, care_level_ref,
       coalesce(end_date, {AS_OF}) AS effective_end
FROM movements
WHERE start_date <= TIMESTAMP '2024-12-31 23:59:59' AND coalesce(end_date, {AS_OF}) >= TIMESTAMP '2024-01-01 00:00:00'
  AND coalesce(end_date, {AS_OF}) > start_date
"""

STAYS_CTE = f"""WITH m AS (
  SELECT *, coalesce(end_date, {AS_OF}) AS effective_end FROM movements
  WHERE ou_loc_ref IN ('G7E', 'G7W') AND place_ref IS NOT NULL
    AND start_date <= TIMESTAMP '2024-12-31 23:59:59' AND coalesce(end_date, {AS_OF}) >= TIMESTAMP '2024-01-01 00:00:00'
    AND coalesce(end_date, {AS_OF}) > start_date
),
g AS (
  SELECT *, lag(effective_end) OVER (PARTITION BY episode_ref ORDER BY start_date, effective_end, ou_loc_ref) AS prev_end
  FROM m
),
f AS (
  SELECT *, CASE WHEN prev_end IS NULL OR abs({_minutes('prev_end', 'start_date')}) > 5 THEN 1 ELSE 0 END AS is_new_stay
  FROM g
),
stays AS (
  SELECT *, sum(is_new_stay) OVER (PARTITION BY episode_ref ORDER BY start_date
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_id
  FROM f
)"""

SESSIONIZE_STAYS_SQL = STAYS_CTE + """
SELECT patient_ref, episode_ref, ou_loc_ref, start_date, end_date, effective_end,
       CAST(is_new_stay AS INTEGER) AS is_new_stay, CAST(stay_id AS BIGINT) AS stay_id
FROM stays
"""

PREDOMINANT_CTE = STAYS_CTE + f""",
per_unit AS (
  SELECT patient_ref, episode_ref, stay_id, ou_loc_ref, sum({_minutes('start_date', 'effective_end')}) AS minutes,
         min(start_date) AS first_start
  FROM stays GROUP BY ALL
),
predominant AS (
  SELECT patient_ref, episode_ref, stay_id, ou_loc_ref AS assigned_unit, CAST(minutes AS BIGINT) AS max_minutes
  FROM per_unit
  QUALIFY row_number() OVER (PARTITION BY patient_ref, episode_ref, stay_id
                             ORDER BY minutes DESC, first_start, ou_loc_ref) = 1
)"""

PREDOMINANT_UNIT_SQL = PREDOMINANT_CTE + """
SELECT CAST(patient_ref AS BIGINT) AS patient_ref, episode_ref, CAST(stay_id AS BIGINT) AS stay_id, assigned_unit,
       max_minutes
FROM predominant
"""

METRICS_CTE = PREDOMINANT_CTE + f""",
per_stay AS (
  SELECT patient_ref, episode_ref, stay_id, min(start_date) AS admission_date, max(end_date) AS discharge_date,
         max(effective_end) AS effective_discharge_date, count(*) AS num_movements, count(end_date) AS closed,
         count(DISTINCT ou_loc_ref) AS num_units_visited,
         sum(CASE WHEN ou_loc_ref = 'G7E' THEN {_minutes('start_date', 'effective_end')} ELSE 0 END) AS g7e,
         sum(CASE WHEN ou_loc_ref = 'G7W' THEN {_minutes('start_date', 'effective_end')} ELSE 0 END) AS g7w
  FROM stays GROUP BY ALL
),
metrics AS (
  SELECT s.patient_ref, s.episode_ref, CAST(s.stay_id AS BIGINT) AS stay_id, p.assigned_unit AS ou_loc_ref,
         s.admission_date, s.discharge_date, s.effective_discharge_date,
         {_units('s.admission_date', 's.effective_discharge_date', 3_600_000_000)} AS hours_stay,
         {_units('s.admission_date', 's.effective_discharge_date', 86_400_000_000)} AS days_stay,
         {_minutes('s.admission_date', 's.effective_discharge_date')} AS minutes_stay,
         CASE WHEN s.closed = 0 THEN 'Yes' ELSE 'No' END AS still_admitted,
         s.closed < s.num_movements AS has_open_movement,
         s.num_movements, s.num_units_visited,
         CAST(s.g7e AS BIGINT) AS "minutes_G7E", CAST(s.g7w AS BIGINT) AS "minutes_G7W"
  FROM per_stay s JOIN predominant p
    ON p.patient_ref = s.patient_ref AND p.episode_ref = s.episode_ref AND p.stay_id = s.stay_id
  WHERE s.admission_date >= TIMESTAMP '2024-01-01 00:00:00' AND s.admission_date < TIMESTAMP '2025-01-01 00:00:00'
)"""

STAY_METRICS_SQL = METRICS_CTE + """
SELECT * FROM metrics
"""

WARD_STAY_REPORT_SQL = METRICS_CTE + """
SELECT DISTINCT m.*, CASE WHEN m.num_units_visited > 1 THEN 'Yes' ELSE 'No' END AS had_transfer,
       CAST(year(m.admission_date) AS INTEGER) AS year_admission,
       CAST(year(m.admission_date) - year(d.birth_date)
            - CASE WHEN month(m.admission_date) < month(d.birth_date)
                     OR (month(m.admission_date) = month(d.birth_date) AND day(m.admission_date) < day(d.birth_date))
                   THEN 1 ELSE 0 END AS INTEGER) AS age_at_admission,
       CASE d.sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Other' ELSE 'Not reported' END AS sex,
       CASE WHEN x.exitus_date BETWEEN CAST(m.admission_date AS DATE) AND CAST(m.effective_discharge_date AS DATE)
            THEN 'Yes' ELSE 'No' END AS exitus_during_stay,
       x.exitus_date
FROM metrics m
LEFT JOIN demographics d ON d.patient_ref = m.patient_ref
LEFT JOIN (SELECT DISTINCT patient_ref, exitus_date FROM exitus) x ON x.patient_ref = m.patient_ref
WHERE EXISTS (
  SELECT 1 FROM prescriptions p WHERE p.patient_ref = m.patient_ref AND p.episode_ref = m.episode_ref
    AND p.start_drug_date BETWEEN m.admission_date AND m.effective_discharge_date
)
"""

CARE_LEVEL_RUNS_SQL = """
WITH m AS (SELECT patient_ref, episode_ref, start_date, end_date, ou_loc_ref, care_level_type_ref FROM (SELECT DISTINCT * FROM movements)),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(care_level_type_ref) OVER w AS prev_type FROM m
  WINDOW w AS (PARTITION BY episode_ref ORDER BY start_date, end_date NULLS LAST, ou_loc_ref)
),
c AS (SELECT *, CASE WHEN rn = 1 OR prev_type IS DISTINCT FROM care_level_type_ref THEN 1 ELSE 0 END AS chg FROM o),
r AS (SELECT *, sum(chg) OVER (PARTITION BY episode_ref ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM c)
SELECT min(patient_ref) AS patient_ref, episode_ref, CAST(run_no AS INTEGER) AS run_no,
       first(care_level_type_ref ORDER BY rn) AS care_level_type_ref, min(start_date) AS run_start,
       first(end_date ORDER BY rn DESC) AS run_end, count(*) AS num_movements
FROM r GROUP BY episode_ref, run_no
"""

EPISODE_HIERARCHY_SQL = """
WITH e AS (SELECT DISTINCT patient_ref, episode_ref, episode_type_ref, start_date, end_date FROM episodes),
m AS (SELECT DISTINCT * FROM movements)
SELECT e.patient_ref, e.episode_ref, e.episode_type_ref, e.start_date AS episode_start, e.end_date AS episode_end,
       m.care_level_ref, min(m.care_level_type_ref) AS care_level_type_ref, min(m.start_date) AS care_level_start,
       CASE WHEN count(m.end_date) = count(*) THEN max(m.end_date) END AS care_level_end, count(*) AS num_movements
FROM e JOIN m ON m.patient_ref = e.patient_ref AND m.episode_ref = e.episode_ref
GROUP BY e.patient_ref, e.episode_ref, e.episode_type_ref, e.start_date, e.end_date, m.care_level_ref
"""

EMERGENCY_TO_ADMISSION_SQL = f"""
WITH e AS (SELECT DISTINCT patient_ref, episode_ref, episode_type_ref, start_date, end_date FROM episodes),
em AS (SELECT * FROM e WHERE episode_type_ref = 'EM'),
adm AS (SELECT * FROM e WHERE episode_type_ref IN ('HOSP', 'HOSP_IQ')),
c AS (
  SELECT em.episode_ref AS em_episode_ref, em.patient_ref, em.start_date AS em_start, em.end_date AS em_end,
         a.episode_ref AS adm_episode_ref, a.episode_type_ref AS adm_type, a.start_date AS adm_start,
         row_number() OVER (PARTITION BY em.episode_ref ORDER BY a.start_date NULLS LAST, a.episode_ref NULLS LAST) AS rn
  FROM em LEFT JOIN adm a ON a.patient_ref = em.patient_ref AND a.start_date >= em.start_date
   AND a.start_date <= coalesce(em.end_date, {AS_OF}) + INTERVAL 24 HOUR
)
SELECT em_episode_ref, patient_ref, em_start, em_end, adm_episode_ref, adm_type, adm_start,
       {_minutes('em_end', 'adm_start')} AS gap_minutes
FROM c WHERE rn = 1
"""

STAY_VITALS_SUMMARY_SQL = METRICS_CTE + """,
r AS (SELECT DISTINCT * FROM rc WHERE rc_sap_ref IN ('PAS', 'FCARD', 'TEMP_AX', 'SPO2'))
SELECT s.patient_ref, s.episode_ref, s.stay_id, r.rc_sap_ref, count(*) AS n, count(r.result_num) AS n_num,
       min(r.result_num) AS min_value, max(r.result_num) AS max_value, avg(r.result_num) AS mean_value
FROM metrics s JOIN r ON r.patient_ref = s.patient_ref AND r.result_date >= s.admission_date
 AND r.result_date < s.effective_discharge_date
GROUP BY s.patient_ref, s.episode_ref, s.stay_id, r.rc_sap_ref
"""

STAY_ANTIBIOTIC_EXPOSURE_SQL = METRICS_CTE + """,
d AS (SELECT * FROM (SELECT DISTINCT * FROM administrations) WHERE starts_with(atc_ref, 'J01') AND given IS NULL)
SELECT s.patient_ref, s.episode_ref, s.stay_id, count(d.administration_date) AS doses,
       count(DISTINCT d.drug_ref) AS drugs, min(d.administration_date) AS first_dose,
       count(DISTINCT CAST(d.administration_date AS DATE)) AS dose_days
FROM metrics s LEFT JOIN d ON d.patient_ref = s.patient_ref AND d.episode_ref = s.episode_ref
 AND d.administration_date BETWEEN s.admission_date AND s.effective_discharge_date
GROUP BY s.patient_ref, s.episode_ref, s.stay_id
"""

DAILY_UNIT_CENSUS_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT m.ou_loc_ref, d.day, count(DISTINCT m.patient_ref) AS patients, count(DISTINCT m.place_ref) AS beds
FROM days d JOIN movements m ON m.start_date <= d.day AND coalesce(m.end_date, TIMESTAMP '2026-01-01 00:00:00') > d.day
GROUP BY m.ou_loc_ref, d.day
"""

HOSPITAL_READMISSIONS_SQL = """
WITH eps AS (
  SELECT DISTINCT patient_ref, episode_ref, episode_type_ref, start_date, end_date,
         coalesce(end_date, TIMESTAMP '2026-01-01 00:00:00') AS finish
  FROM episodes WHERE episode_type_ref IN ('EM', 'HOSP', 'HOSP_IQ', 'HAH') AND (end_date IS NULL OR end_date >= start_date)
),
opened AS (
  SELECT *, coalesce(start_date > max(finish) OVER (PARTITION BY patient_ref ORDER BY start_date, finish, episode_ref
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 24 HOUR, true) AS opens FROM eps
),
numbered AS (
  SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY patient_ref ORDER BY start_date, finish, episode_ref
         ROWS UNBOUNDED PRECEDING) AS INTEGER) AS spell_no FROM opened
),
spells AS (
  SELECT patient_ref, spell_no, min(start_date) AS spell_start, max(finish) AS spell_end, bool_or(end_date IS NULL) AS still_open
  FROM numbered GROUP BY patient_ref, spell_no HAVING bool_or(episode_type_ref IN ('HOSP', 'HOSP_IQ'))
),
followed AS (SELECT *, lead(spell_start) OVER (PARTITION BY patient_ref ORDER BY spell_no) AS next_start FROM spells)
SELECT patient_ref, spell_no, spell_start, spell_end, next_start,
       CAST(trunc(epoch(next_start - spell_end) / 86400) AS BIGINT) AS days_to_next,
       CASE WHEN next_start <= spell_end + INTERVAL 30 DAY THEN true
            WHEN spell_end + INTERVAL 30 DAY > TIMESTAMP '2026-01-01 00:00:00' THEN NULL ELSE false END AS readmitted
FROM followed f
WHERE NOT still_open
  AND NOT EXISTS (SELECT 1 FROM exitus x WHERE x.patient_ref = f.patient_ref AND x.exitus_date <= CAST(f.spell_end AS DATE))
"""
