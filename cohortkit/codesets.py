"""Code sets, windows and labels that the cohort and note jobs take as defaults.

Every job accepts these as parameters; the values here are the defaults for this warehouse.
"""

from __future__ import annotations

from datetime import datetime

# Reference time that replaces "now" for open intervals, so results do not drift with the clock.
AS_OF = datetime(2026, 1, 1, 0, 0, 0)

# Imaging modality codes in provisions.level_2_ref, and the label each extract gives them.
CT_LEVEL2 = "039"
MRI_LEVEL2 = "038"
MODALITY_LABELS = {CT_LEVEL2: "TC", MRI_LEVEL2: "RMN"}

# Abdominal CT study codes (provisions.prov_ref), compared as exact text.
ABDOMINAL_CT_CODES = (
    "8410", "8410A", "8411", "8411B", "8412", "8413C", "8415", "8415A", "8416", "8417D", "8418", "0842",
)

# Abdominal MRI study codes (provisions.prov_ref), compared as exact text.
ABDOMINAL_MRI_CODES = ("8510", "8511", "8511A", "8512", "8514")

# Per-status inclusive year windows of the CT cohort extract.
STATUS_WINDOWS = {"CRC": (2006, 2026), "LynchP": (2020, 2024)}

# Sex codes of demographics.sex decoded for the cohort extract (unknown codes give NULL).
COHORT_SEX_LABELS = {1: "Hombre", 2: "Mujer", 3: "Otro"}

# Sex codes decoded for the ward-stay report (unknown codes give the default).
REPORT_SEX_LABELS = {1: "Male", 2: "Female", 3: "Other"}
REPORT_SEX_DEFAULT = "Not reported"

# Procedure categories for the yearly patient pivot: label and the code prefixes that define it.
# ICD-9-CM prefixes contain a literal dot; ICD-10-PCS prefixes have none.
PROCEDURE_CATEGORIES = {
    "Hip replacement": ("81.51", "0SR9", "0SRB"),
    "Knee replacement": ("81.54", "0SRC", "0SRD"),
    "Kidney transplant": ("55.69", "0TY0", "0TY1"),
    "Appendectomy": ("47.0", "0DTJ"),
    "Cholecystectomy": ("51.2", "0FT4"),
    "Coronary bypass": ("36.1", "0211"),
}

# Episode types.
EPISODE_TYPES = ("EM", "AM", "HOSP", "HOSP_IQ", "HAH")
INPATIENT_TYPES = ("HOSP", "HOSP_IQ")

# Note sections grouped by clinical intent.
SECTION_GROUPS = {
    "reason": ("MOTIU",),
    "current_illness": ("MALALTIA_ACT",),
    "history": ("ANTECED_PERS", "ANTECED_FAM"),
    "allergies": ("ALERGIES",),
    "examination": ("EXPLORACIO",),
    "tests": ("PROVES_COMPL",),
    "diagnosis": ("DIAGNOSTIC", "CONCLUSIO"),
    "course": ("EVOLUCIO",),
    "treatment_plan": ("PROC_REALITZ", "TRACT_ALTA", "PLA"),
}

# Report types grouped by documentary intent.
REPORT_TYPE_GROUPS = {
    "discharge": ("INF_ALTA",),
    "emergency": ("INF_URG",),
    "outpatient": ("INF_CEX",),
    "results": ("INF_RAD", "INF_AP"),
    "surgical": ("INF_QX",),
    "progress": ("NOTA_EVOL",),
}

# Vital-sign codes of the bedside records used by default.
VITAL_SIGN_CODES = ("PAS", "PAD", "FCARD", "TEMP_AX")

# Antibacterial class in the ATC classification.
ANTIBACTERIAL_ATC = "J01"


def section_set(group_or_ids) -> tuple[str, ...]:
    """Resolve a section group name, or pass a collection of section ids through."""
    if isinstance(group_or_ids, str):
        return SECTION_GROUPS[group_or_ids] if group_or_ids in SECTION_GROUPS else (group_or_ids,)
    return tuple(group_or_ids)


def report_type_set(group_or_types) -> tuple[str, ...]:
    """Resolve a report type group name, or pass a collection of types through."""
    if isinstance(group_or_types, str):
        if group_or_types in REPORT_TYPE_GROUPS:
            return REPORT_TYPE_GROUPS[group_or_types]
        return (group_or_types,)
    return tuple(group_or_types)
