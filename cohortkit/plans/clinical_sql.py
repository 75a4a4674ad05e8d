"""DuckDB SQL stating what each structured clinical job returns, over views named after the tables."""

CODE_LOOKUP_SQL = """
SELECT DISTINCT code, descr FROM procedures
WHERE contains(descr, 'ectomia') OR contains(descr, 'Trasplantament')
"""

PROCEDURE_PATIENTS_SQL = """
SELECT DISTINCT patient_ref, episode_ref, descr FROM procedures
WHERE starts_with(code, '81.51') OR starts_with(code, '0SR9') OR starts_with(code, '0SRB')
"""

LAB_RESULTS_SQL = """
SELECT patient_ref, episode_ref, lab_sap_ref, lab_descr, result_num, units, extrac_date,
       CAST(row_number() OVER (PARTITION BY patient_ref
            ORDER BY extrac_date, result_date NULLS LAST, result_num NULLS LAST) AS INTEGER) AS seq
FROM labs
WHERE lab_sap_ref = 'LAB1102' AND extrac_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND extrac_date < TIMESTAMP '2025-01-01 00:00:00'
"""

EPISODES_WITH_DEMOGRAPHICS_SQL = """
SELECT e.patient_ref, e.episode_ref, e.episode_type_ref, e.start_date, e.end_date, d.birth_date, d.sex, d.natio_descr
FROM (SELECT DISTINCT patient_ref, episode_ref, episode_type_ref, start_date, end_date FROM episodes) e
JOIN demographics d ON d.patient_ref = e.patient_ref
"""

DRUG_ADMINISTRATIONS_SQL = """
SELECT p.patient_ref, p.episode_ref, p.treatment_ref, p.drug_ref, p.drug_descr, p.atc_ref, p.dose, p.unit,
       a.administration_date, a.quantity, a.given
FROM prescriptions p JOIN administrations a ON a.patient_ref = p.patient_ref AND a.treatment_ref = p.treatment_ref
WHERE contains(p.atc_ref, 'J01')
"""

CATEGORIES_CTE = """
cats(category, prefix) AS (VALUES
  ('Hip replacement', '81.51'), ('Hip replacement', '0SR9'), ('Hip replacement', '0SRB'),
  ('Knee replacement', '81.54'), ('Knee replacement', '0SRC'), ('Knee replacement', '0SRD'),
  ('Kidney transplant', '55.69'), ('Kidney transplant', '0TY0'), ('Kidney transplant', '0TY1'),
  ('Appendectomy', '47.0'), ('Appendectomy', '0DTJ'),
  ('Cholecystectomy', '51.2'), ('Cholecystectomy', '0FT4'),
  ('Coronary bypass', '36.1'), ('Coronary bypass', '0211')),
m AS (
  SELECT DISTINCT c.category, year(p.start_date) AS yr, p.patient_ref
  FROM procedures p JOIN cats c ON starts_with(p.code, c.prefix)
  WHERE p.start_date >= TIMESTAMP '2015-01-01 00:00:00' AND p.start_date < TIMESTAMP '2026-01-01 00:00:00'
)"""

CATEGORY_YEAR_PIVOT_SQL = "WITH" + CATEGORIES_CTE + "\nSELECT category, " + ", ".join(
    f'count(*) FILTER (WHERE yr = {y}) AS "{y}"' for y in range(2015, 2026)
) + "\nFROM m GROUP BY category\n"

# Exact distinct counts per (category, year) cell; estimates are checked against these.
CATEGORY_YEAR_PATIENTS_SQL = "WITH" + CATEGORIES_CTE + """,
present AS (SELECT DISTINCT category FROM m),
grid AS (SELECT category, CAST(y AS INTEGER) AS year FROM present, range(2015, 2026) t(y))
SELECT g.category, g.year, CAST(count(m.patient_ref) AS DOUBLE) AS patients_est
FROM grid g LEFT JOIN m ON m.category = g.category AND m.yr = g.year
GROUP BY g.category, g.year
"""

TREATMENT_CHAIN_SQL = """
WITH p AS (SELECT DISTINCT * FROM prescriptions), a AS (SELECT DISTINCT * FROM administrations),
pa AS (
  SELECT treatment_ref, min(patient_ref) AS patient_ref, min(episode_ref) AS episode_ref,
         count(DISTINCT drug_ref) AS num_products, min(start_drug_date) AS first_start
  FROM p GROUP BY treatment_ref
),
aa AS (
  SELECT treatment_ref,
         count(*) FILTER (WHERE given IS NULL) AS doses_given,
         count(*) FILTER (WHERE given = 'X') AS doses_not_given,
         min(administration_date) FILTER (WHERE given IS NULL) AS first_given,
         max(administration_date) FILTER (WHERE given IS NULL) AS last_given
  FROM a GROUP BY treatment_ref
)
SELECT pa.treatment_ref, pa.patient_ref, pa.episode_ref, pa.num_products, pa.first_start,
       coalesce(aa.doses_given, 0) AS doses_given, coalesce(aa.doses_not_given, 0) AS doses_not_given,
       aa.first_given, aa.last_given
FROM pa LEFT JOIN aa ON aa.treatment_ref = pa.treatment_ref
"""

RECENT_LABS_SQL = """
SELECT patient_ref, episode_ref, extrac_date, lab_sap_ref, result_num, result_txt, units FROM labs
WHERE extrac_date >= TIMESTAMP '2025-12-02 00:00:00'
"""

MONTHLY_EPISODE_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT patient_ref, episode_ref, episode_type_ref, start_date, end_date FROM episodes)
SELECT episode_type_ref, CAST(date_trunc('month', start_date) AS DATE) AS month,
       count(DISTINCT episode_ref) AS episodes, count(DISTINCT patient_ref) AS patients,
       count(DISTINCT episode_ref) FILTER (WHERE end_date IS NULL) AS open_episodes,
       count(DISTINCT episode_ref) FILTER (WHERE end_date < start_date) AS backwards
FROM e GROUP BY 1, 2
"""

YEARLY_VOLUME_AUDIT_SQL = """
WITH y AS (SELECT CAST(r AS INTEGER) AS year FROM range(2006, 2027) t(r)),
c AS (
  SELECT year(start_date) AS year, count(*) AS n FROM provisions
  WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref = '039' GROUP BY 1
)
SELECT y.year, coalesce(c.n, 0) AS "rows", coalesce(c.n, 0) >= 1900 AS flagged FROM y LEFT JOIN c ON c.year = y.year
"""

YEARLY_PARTITIONED_EXTRACT_SQL = """
SELECT patient_ref, episode_ref, prov_ref, level_2_ref, start_date, accession_number,
       CAST(year(start_date) AS INTEGER) AS year
FROM provisions
WHERE category = 6 AND level_1_ref = 'DIM'
  AND start_date >= TIMESTAMP '2020-01-01 00:00:00' AND start_date < TIMESTAMP '2025-01-01 00:00:00'
"""

VITALS_IN_EPISODE_SQL = """
SELECT r.patient_ref, e.episode_ref, r.rc_sap_ref, r.rc_descr, r.result_num, r.units, r.result_date
FROM episodes e JOIN rc r ON r.patient_ref = e.patient_ref AND e.start_date <= r.result_date
 AND r.result_date < coalesce(e.end_date, TIMESTAMP '2026-01-01 00:00:00')
WHERE e.episode_type_ref = 'HOSP' AND e.start_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND e.start_date < TIMESTAMP '2025-01-01 00:00:00' AND r.rc_sap_ref IN ('PAS', 'PAD', 'FCARD', 'TEMP_AX')
"""

ATTACH_EPISODE_BY_TIME_SQL = """
WITH e AS (SELECT DISTINCT patient_ref, episode_ref, episode_type_ref, start_date, end_date FROM episodes)
SELECT DISTINCT r.patient_ref, r.result_date, r.rc_sap_ref, r.result_num, r.result_txt, e.episode_ref, e.episode_type_ref
FROM rc r LEFT JOIN e ON e.patient_ref = r.patient_ref AND e.start_date <= r.result_date
 AND r.result_date < coalesce(e.end_date, TIMESTAMP '2026-01-01 00:00:00')
"""

ATTACH_EPISODE_BY_KEYS_SQL = """
SELECT l.patient_ref, l.episode_ref, l.extrac_date, l.lab_sap_ref, l.result_num, l.result_txt,
       e.episode_type_ref, e.start_date AS episode_start, e.end_date AS episode_end
FROM labs l LEFT JOIN (SELECT DISTINCT * FROM episodes) e
  ON l.patient_ref = e.patient_ref AND l.episode_ref = e.episode_ref
"""

RENAME_IDENTIFIERS_SQL = "SELECT * RENAME (patient_ref AS nhc, episode_ref AS episode_sap) FROM provisions"

LOINC_MAPPING_SQL = """
SELECT l.patient_ref, l.episode_ref, l.extrac_date, l.lab_sap_ref, l.lab_descr, l.result_num, l.result_txt, l.units,
       d.loinc_code, d.units AS canonical_units
FROM labs l LEFT JOIN dic_lab_loinc d ON d.lab_sap_ref = l.lab_sap_ref
"""

SURGERY_DETAIL_SQL = """
SELECT s.patient_ref, s.episode_ref, s.surgery_ref, s.surgery_code, s.surgery_code_descr, s.start_date, s.end_date,
       s.operating_room, t.task_descr, e.event_descr, e.event_timestamp
FROM surgeries s
LEFT JOIN surgeries t ON t.record = 'surgery_team' AND t.surgery_ref = s.surgery_ref
LEFT JOIN surgeries e ON e.record = 'surgery_timestamps' AND e.surgery_ref = s.surgery_ref
WHERE s.record = 'surgery'
"""

PATHOLOGY_FINDINGS_SQL = """
WITH place AS (SELECT * FROM pathology WHERE record = 'pathology_diagnostic' AND diag_type = 'L'),
histology AS (SELECT * FROM pathology WHERE record = 'pathology_diagnostic' AND diag_type = 'M'),
findings AS (
  SELECT coalesce(l.case_ref, h.case_ref) AS case_ref, coalesce(l.sample_ref, h.sample_ref) AS sample_ref,
         coalesce(l.diag_date, h.diag_date) AS diag_date, l.diag_code AS location_code, l.diag_descr AS location_descr,
         h.diag_code AS histology_code, h.diag_descr AS histology_descr
  FROM place l FULL JOIN histology h ON l.case_ref = h.case_ref AND l.sample_ref = h.sample_ref AND l.diag_date = h.diag_date
)
SELECT DISTINCT s.patient_ref, s.episode_ref, s.case_ref, s.case_date, s.sample_ref, s.sample_descr, f.diag_date,
       f.location_code, f.location_descr, f.histology_code, f.histology_descr
FROM pathology s LEFT JOIN findings f ON f.case_ref = s.case_ref AND f.sample_ref = s.sample_ref
WHERE s.record = 'pathology_sample'
"""

KIDNEY_INJURY_SQL = """
WITH results AS (
  SELECT patient_ref, extrac_date, max(CAST(result_num AS DECIMAL(18, 6))) AS v FROM labs
  WHERE lab_sap_ref = 'LAB1101' AND units = 'mg/dL' AND result_num > 0 AND isfinite(result_num) GROUP BY ALL
),
lows AS (
  SELECT r.patient_ref, r.extrac_date, r.v, min(b.v) AS low_7d, min(b.v) FILTER (b.extrac_date >= r.extrac_date - INTERVAL 48 HOUR) AS low_48h
  FROM results r JOIN results b ON b.patient_ref = r.patient_ref AND b.extrac_date < r.extrac_date AND b.extrac_date >= r.extrac_date - INTERVAL 7 DAY
  GROUP BY ALL
)
SELECT patient_ref, extrac_date, CAST(v AS DOUBLE) AS result_num, CAST(low_48h AS DOUBLE) AS low_48h, CAST(low_7d AS DOUBLE) AS low_7d,
       CASE WHEN v >= 3 * low_7d OR v >= 4 THEN 3 WHEN v >= 2 * low_7d THEN 2 ELSE 1 END AS stage
FROM lows WHERE v >= low_48h + 0.3 OR 2 * v >= 3 * low_7d
"""

CULTURE_SENSITIVITIES_SQL = """
SELECT m.patient_ref, m.episode_ref, m.extrac_date, m.micro_ref, m.micro_descr, m.antibiogram_ref, a.antibiotic_descr, a.sensitivity
FROM microbiology m JOIN microbiology a ON a.record = 'antibiograms' AND a.patient_ref = m.patient_ref AND a.antibiogram_ref = m.antibiogram_ref
WHERE m.record = 'micro' AND m.positive = 'X'
"""

HOSPITAL_ANTIBIOGRAM_SQL = """
WITH tests AS (
  SELECT m.patient_ref, m.micro_ref, year(m.extrac_date) AS year, m.extrac_date, m.antibiogram_ref, a.antibiotic_ref, a.sensitivity
  FROM microbiology m JOIN microbiology a ON a.record = 'antibiograms' AND a.patient_ref = m.patient_ref AND a.antibiogram_ref = m.antibiogram_ref
  WHERE m.record = 'micro' AND m.positive = 'X' AND m.micro_ref IS NOT NULL AND a.antibiotic_ref IS NOT NULL AND a.sensitivity IN ('S', 'R')
),
first_culture AS (
  SELECT * FROM tests
  QUALIFY rank() OVER (PARTITION BY patient_ref, micro_ref, year ORDER BY extrac_date, antibiogram_ref) = 1
),
results AS (
  SELECT patient_ref, micro_ref, year, antibiotic_ref, bool_and(sensitivity = 'S') AS works FROM first_culture GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, micro_ref, antibiotic_ref, count(*) AS tested, count(*) FILTER (works) AS susceptible,
       100.0 * count(*) FILTER (works) / count(*) AS pct_susceptible
FROM results GROUP BY ALL
"""
