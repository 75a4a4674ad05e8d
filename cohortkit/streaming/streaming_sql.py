"""DuckDB SQL stating the final output table of each streaming job over the whole input table."""

from cohortkit.plans.clinical_sql import ATTACH_EPISODE_BY_TIME_SQL
from cohortkit.plans.stays_sql import METRICS_CTE

INCREMENTAL_LAB_LOAD_SQL = """
SELECT DISTINCT *, CAST(year(extrac_date) AS INTEGER) AS year FROM labs
"""

STREAM_VITALS_TO_EPISODES_SQL = ATTACH_EPISODE_BY_TIME_SQL

STREAMING_WARD_STAYS_SQL = METRICS_CTE + """
SELECT patient_ref, episode_ref, stay_id, ou_loc_ref, admission_date, discharge_date, effective_discharge_date,
       minutes_stay, still_admitted, num_movements, num_units_visited
FROM metrics
"""

REPORT_VERSION_UPSERT_SQL = """
SELECT id, version, TRY_CAST(substr(creation_date, 1, 10) AS DATE) AS creation_date, type, patient_ref, episode_ref
FROM clinical_reports
QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(version AS INTEGER) DESC NULLS LAST, version DESC) = 1
"""
