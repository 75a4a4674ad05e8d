"""Declared schemas of the warehouse tables and of the files this package reads back.

Tables are always read with these schemas, never inferred, so an empty result keeps its columns and a
text code such as ``039`` is never turned into a number.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "cohort_sheet": (
        "sap STRING, codi_cas STRING, date_of_birth STRING, status STRING, data_donacio STRING, "
        "diagnostic STRING, followup STRING, observacions STRING, unnamed_8 STRING, fila BIGINT"
    ),
    "demographics": (
        "patient_ref BIGINT, birth_date DATE, sex INT, natio_ref STRING, natio_descr STRING, "
        "health_area STRING, postcode STRING, load_date TIMESTAMP_NTZ"
    ),
    "exitus": "patient_ref BIGINT, exitus_date DATE, load_date TIMESTAMP_NTZ",
    "episodes": (
        "patient_ref BIGINT, episode_ref BIGINT, episode_type_ref STRING, start_date TIMESTAMP_NTZ, "
        "end_date TIMESTAMP_NTZ, load_date TIMESTAMP_NTZ"
    ),
    "movements": (
        "patient_ref BIGINT, episode_ref BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
        "place_ref BIGINT, ou_med_ref STRING, ou_med_descr STRING, ou_loc_ref STRING, ou_loc_descr STRING, "
        "care_level_type_ref STRING, facility STRING, load_date TIMESTAMP_NTZ, care_level_ref BIGINT"
    ),
    "provisions": (
        "patient_ref BIGINT, episode_ref BIGINT, ou_med_ref_order STRING, prov_ref STRING, prov_descr STRING, "
        "level_1_ref STRING, level_1_descr STRING, level_2_ref STRING, level_2_descr STRING, "
        "level_3_ref STRING, level_3_descr STRING, category INT, start_date TIMESTAMP_NTZ, "
        "end_date TIMESTAMP_NTZ, accession_number STRING, ou_med_ref_exec STRING, "
        "start_date_plan TIMESTAMP_NTZ, end_date_plan TIMESTAMP_NTZ"
    ),
    "procedures": (
        "patient_ref BIGINT, episode_ref BIGINT, ou_loc_ref STRING, ou_med_ref STRING, catalog STRING, "
        "code STRING, descr STRING, text STRING, place_ref STRING, place_descr STRING, class STRING, "
        "start_date TIMESTAMP_NTZ, load_date TIMESTAMP_NTZ"
    ),
    "labs": (
        "patient_ref BIGINT, episode_ref BIGINT, extrac_date TIMESTAMP_NTZ, result_date TIMESTAMP_NTZ, "
        "load_date TIMESTAMP_NTZ, ou_med_ref STRING, care_level_ref BIGINT, lab_sap_ref STRING, "
        "lab_descr STRING, result_num DOUBLE, result_txt STRING, units STRING, lab_group_ref STRING"
    ),
    "rc": (
        "patient_ref BIGINT, episode_ref BIGINT, result_date TIMESTAMP_NTZ, meas_type_ref STRING, "
        "ou_loc_ref STRING, ou_med_ref STRING, rc_sap_ref STRING, rc_descr STRING, result_num DOUBLE, "
        "result_txt STRING, units STRING, care_level_ref BIGINT, load_date TIMESTAMP_NTZ"
    ),
    "prescriptions": (
        "patient_ref BIGINT, episode_ref BIGINT, treatment_ref BIGINT, prn STRING, freq_ref STRING, "
        "phform_ref INT, phform_descr STRING, prescr_env_ref INT, adm_route_ref INT, route_descr STRING, "
        "atc_ref STRING, atc_descr STRING, ou_loc_ref STRING, ou_med_ref STRING, "
        "start_drug_date TIMESTAMP_NTZ, end_drug_date TIMESTAMP_NTZ, load_date TIMESTAMP_NTZ, "
        "drug_ref STRING, drug_descr STRING, enum STRING, dose FLOAT, unit STRING, care_level_ref BIGINT"
    ),
    "administrations": (
        "patient_ref BIGINT, episode_ref BIGINT, treatment_ref BIGINT, administration_date TIMESTAMP_NTZ, "
        "route_ref INT, route_descr STRING, prn STRING, given STRING, not_given_reason_ref INT, "
        "drug_ref STRING, drug_descr STRING, atc_ref STRING, atc_descr STRING, enum INT, quantity FLOAT, "
        "quantity_planing FLOAT, quantity_unit STRING, load_date TIMESTAMP_NTZ, care_level_ref BIGINT"
    ),
    "clinical_reports": (
        "id STRING, version STRING, creation_date STRING, type STRING, patient_ref STRING, "
        "episode_ref STRING, "
        "identifiable_data STRUCT<first_name: STRING, last_name1: STRING, last_name2: STRING, cip: STRING, "
        "phone: STRING, address: STRING, email: STRING, dni: STRING, ssn: STRING, prosthesis_code: STRING>, "
        "demographic_data STRUCT<birth_date: STRING, postal_code: STRING, sex: STRING, nation: STRING>, "
        "sections ARRAY<STRUCT<section_id: STRING, section_index: INT, section_text: STRING>>"
    ),
    # The next three hold rows of several kinds, named in ``record``; columns of other kinds are NULL.
    "microbiology": (
        "record STRING, patient_ref BIGINT, episode_ref BIGINT, extrac_date TIMESTAMP_NTZ, res_date TIMESTAMP_NTZ, "
        "ou_med_ref STRING, mue_ref STRING, mue_descr STRING, method_descr STRING, positive STRING, "
        "antibiogram_ref BIGINT, micro_ref STRING, micro_descr STRING, num_micro INT, result_text STRING, "
        "load_date TIMESTAMP_NTZ, care_level_ref BIGINT, result_date TIMESTAMP_NTZ, sample_ref STRING, "
        "sample_descr STRING, antibiotic_ref STRING, antibiotic_descr STRING, result STRING, sensitivity STRING"
    ),
    "surgeries": (
        "record STRING, patient_ref BIGINT, episode_ref BIGINT, ou_med_ref STRING, ou_loc_ref STRING, "
        "operating_room STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, surgery_ref BIGINT, "
        "surgery_code STRING, surgery_code_descr STRING, task_ref STRING, task_descr STRING, employee STRING, "
        "event_label STRING, event_descr STRING, event_timestamp TIMESTAMP_NTZ"
    ),
    "pathology": (
        "record STRING, patient_ref BIGINT, episode_ref BIGINT, case_ref BIGINT, case_date TIMESTAMP_NTZ, "
        "sample_ref BIGINT, sample_descr STRING, validated_by INT, diag_type STRING, diag_code STRING, "
        "diag_date TIMESTAMP_NTZ, diag_descr STRING"
    ),
    "dic_lab_loinc": "lab_sap_ref STRING, lab_descr STRING, units STRING, loinc_code STRING",
}

# The cleaned cohort sheet as written to, and read back from, its CSV hand-off.
CLEAN_COHORT_SCHEMA = (
    "sap BIGINT, codi_cas STRING, date_of_birth DATE, status STRING, data_donacio DATE, "
    "diagnostic STRING, followup STRING, observacions STRING, fila BIGINT"
)

# The status-window CT extract, in its file column order.
CT_EXTRACT_SCHEMA = (
    "estado STRING, nhc BIGINT, fecha_nacimiento DATE, sexo STRING, episodio_sap BIGINT, "
    "fecha_prueba DATE, hora_prueba STRING, prestacion STRING, descripcion STRING, accession_number STRING"
)

# The anchor-window imaging extract, in its file column order.

def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def table_schema(name: str) -> StructType:
    """The declared schema of a warehouse table."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}")
    return struct_of(TABLE_SCHEMAS[name])
