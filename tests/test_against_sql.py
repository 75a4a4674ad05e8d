"""Every job with an exact result is compared, row for row, with DuckDB SQL stating that result."""

from __future__ import annotations

import os

import pytest

from cohortkit.plans import clinical, clinical_sql, cohort, cohort_sql, notes, notes_sql, quality, quality_sql
from cohortkit.plans import stays, stays_sql
from cohortkit.streaming import jobs as streaming
from cohortkit.streaming import streaming_sql
from tests.conftest import duck_for, rows_of, sql_rows

CASES = [
    (cohort.clean_cohort_sheet, cohort_sql.CLEAN_COHORT_SHEET_SQL),
    (cohort.prepare_status_cohort, cohort_sql.PREPARE_STATUS_COHORT_SQL),
    (cohort.attach_demographics, cohort_sql.ATTACH_DEMOGRAPHICS_SQL),
    (cohort.cohort_ct_extract, cohort_sql.COHORT_CT_EXTRACT_SQL),
    (cohort.cohort_coverage, cohort_sql.COHORT_COVERAGE_SQL),
    (cohort.anchor_imaging_extract, cohort_sql.ANCHOR_IMAGING_EXTRACT_SQL),
    (cohort.modality_summary, cohort_sql.MODALITY_SUMMARY_SQL),
    (cohort.cohort_status_counts, cohort_sql.COHORT_STATUS_COUNTS_SQL),
    (cohort.cohort_duplicate_ids, cohort_sql.COHORT_DUPLICATE_IDS_SQL),
    (cohort.profile_cohort_sheet, cohort_sql.PROFILE_COHORT_SHEET_SQL),
    (cohort.cohort_lab_trajectory, cohort_sql.COHORT_LAB_TRAJECTORY_SQL),
    (cohort.cohort_patient_features, cohort_sql.COHORT_PATIENT_FEATURES_SQL),
    (cohort.patient_timeline, cohort_sql.PATIENT_TIMELINE_SQL),
    (cohort.cohort_notes_search, cohort_sql.COHORT_NOTES_SEARCH_SQL),
    (clinical.code_lookup, clinical_sql.CODE_LOOKUP_SQL),
    (clinical.procedure_patients, clinical_sql.PROCEDURE_PATIENTS_SQL),
    (clinical.lab_results, clinical_sql.LAB_RESULTS_SQL),
    (clinical.episodes_with_demographics, clinical_sql.EPISODES_WITH_DEMOGRAPHICS_SQL),
    (clinical.drug_administrations, clinical_sql.DRUG_ADMINISTRATIONS_SQL),
    (clinical.category_year_pivot, clinical_sql.CATEGORY_YEAR_PIVOT_SQL),
    (clinical.treatment_chain, clinical_sql.TREATMENT_CHAIN_SQL),
    (clinical.recent_labs, clinical_sql.RECENT_LABS_SQL),
    (clinical.monthly_episode_volume, clinical_sql.MONTHLY_EPISODE_VOLUME_SQL),
    (clinical.yearly_volume_audit, clinical_sql.YEARLY_VOLUME_AUDIT_SQL),
    (clinical.yearly_partitioned_extract, clinical_sql.YEARLY_PARTITIONED_EXTRACT_SQL),
    (clinical.vitals_in_episode, clinical_sql.VITALS_IN_EPISODE_SQL),
    (clinical.attach_episode_by_time, clinical_sql.ATTACH_EPISODE_BY_TIME_SQL),
    (clinical.attach_episode_by_keys, clinical_sql.ATTACH_EPISODE_BY_KEYS_SQL),
    (clinical.rename_identifiers, clinical_sql.RENAME_IDENTIFIERS_SQL),
    (clinical.loinc_mapping, clinical_sql.LOINC_MAPPING_SQL),
    (clinical.surgery_detail, clinical_sql.SURGERY_DETAIL_SQL),
    (clinical.pathology_findings, clinical_sql.PATHOLOGY_FINDINGS_SQL),
    (clinical.kidney_injury, clinical_sql.KIDNEY_INJURY_SQL),
    (clinical.culture_sensitivities, clinical_sql.CULTURE_SENSITIVITIES_SQL),
    (clinical.hospital_antibiogram, clinical_sql.HOSPITAL_ANTIBIOGRAM_SQL),
    (cohort.matched_controls, cohort_sql.MATCHED_CONTROLS_SQL),
    (cohort.cohort_survival, cohort_sql.COHORT_SURVIVAL_SQL),
    (cohort.cohort_data_release, cohort_sql.COHORT_DATA_RELEASE_SQL),
    (notes.search_notes, notes_sql.SEARCH_NOTES_SQL),
    (notes.indexed_note_search, notes_sql.SEARCH_NOTES_SQL),
    (notes.monthly_type_counts, notes_sql.MONTHLY_TYPE_COUNTS_SQL),
    (notes.search_sections, notes_sql.SEARCH_SECTIONS_SQL),
    (notes.search_report_types, notes_sql.SEARCH_REPORT_TYPES_SQL),
    (notes.search_without_negation, notes_sql.SEARCH_WITHOUT_NEGATION_SQL),
    (notes.search_latest_reports, notes_sql.SEARCH_LATEST_REPORTS_SQL),
    (notes.monthly_mentions, notes_sql.MONTHLY_MENTIONS_SQL),
    (notes.multi_section_match, notes_sql.MULTI_SECTION_MATCH_SQL),
    (notes.matching_section_text, notes_sql.MATCHING_SECTION_TEXT_SQL),
    (notes.report_type_counts, notes_sql.REPORT_TYPE_COUNTS_SQL),
    (notes.list_reports, notes_sql.LIST_REPORTS_SQL),
    (notes.report_patient_age, notes_sql.REPORT_PATIENT_AGE_SQL),
    (notes.privacy_projection, notes_sql.PRIVACY_PROJECTION_SQL),
    (notes.latest_report_versions, notes_sql.LATEST_REPORT_VERSIONS_SQL),
    (notes.report_sections, notes_sql.REPORT_SECTIONS_SQL),
    (notes.ingest_reports, notes_sql.INGEST_REPORTS_SQL),
    (quality.episode_validation, quality_sql.EPISODE_VALIDATION_SQL),
    (quality.orphan_references, quality_sql.ORPHAN_REFERENCES_SQL),
    (quality.duplicate_load_audit, quality_sql.DUPLICATE_LOAD_AUDIT_SQL),
    (stays.movements_in_period, stays_sql.MOVEMENTS_IN_PERIOD_SQL),
    (stays.sessionize_stays, stays_sql.SESSIONIZE_STAYS_SQL),
    (stays.predominant_unit, stays_sql.PREDOMINANT_UNIT_SQL),
    (stays.stay_metrics, stays_sql.STAY_METRICS_SQL),
    (stays.ward_stay_report, stays_sql.WARD_STAY_REPORT_SQL),
    (stays.care_level_runs, stays_sql.CARE_LEVEL_RUNS_SQL),
    (stays.episode_hierarchy, stays_sql.EPISODE_HIERARCHY_SQL),
    (stays.emergency_to_admission, stays_sql.EMERGENCY_TO_ADMISSION_SQL),
    (stays.stay_vitals_summary, stays_sql.STAY_VITALS_SUMMARY_SQL),
    (stays.stay_antibiotic_exposure, stays_sql.STAY_ANTIBIOTIC_EXPOSURE_SQL),
    (stays.daily_unit_census, stays_sql.DAILY_UNIT_CENSUS_SQL),
    (stays.hospital_readmissions, stays_sql.HOSPITAL_READMISSIONS_SQL),
    (streaming.incremental_lab_load, streaming_sql.INCREMENTAL_LAB_LOAD_SQL),
    (streaming.stream_vitals_to_episodes, streaming_sql.STREAM_VITALS_TO_EPISODES_SQL),
    (streaming.streaming_ward_stays, streaming_sql.STREAMING_WARD_STAYS_SQL),
    (streaming.report_version_upsert, streaming_sql.REPORT_VERSION_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    cols, expected = sql_rows(duck, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert len(expected) > 0
    assert got == expected


ODD_CASES = CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    df = job(spark, odd)
    _, expected = sql_rows(duck_for(odd), sql)
    assert rows_of(df) == expected
