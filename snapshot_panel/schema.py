"""The home health preset: which published column names feed which field.

Alias lists are in priority order; the first one a snapshot carries wins.
Callers with other sources pass their own ``Field`` tuples to the operators.
"""

from __future__ import annotations

from .sources.landed import ORDINAL, Field

# Published names of the agency key (CMS Certification Number).
KEY_ALIASES = (
    "ccn",
    "cms_certification_number_ccn",
    "prvdr_num",
)
QUALITY_STAR_ALIASES = (
    "quality_of_patient_care_star_rating",
    "star_rating",
)
SURVEY_STAR_ALIASES = ("hhcahps_survey_summary_star_rating", "survey_summary_star_rating")
OWNERSHIP_TYPE_ALIASES = ("type_of_ownership", "ownership_type")
ENROLLMENT_ID_ALIASES = ("enrollment_id", "enrlmt_id")
OWNER_TYPE_ALIASES = ("type_owner", "owner_type", "role_text_owner")
OWNER_ID_ALIASES = ("associate_id_owner", "associate_id")
PCT_ALIASES = ("percentage_ownership", "pct_ownership")

QUALITY_FIELDS = (
    Field("ccn", KEY_ALIASES, required=True),
    Field("quality_star", QUALITY_STAR_ALIASES, required=True),
    Field("survey_star", SURVEY_STAR_ALIASES),
    Field("declared_ownership_type", OWNERSHIP_TYPE_ALIASES),
)

# Only the agency key and the quality rating stop a build when a date lacks
# them; a roster or bridge date without enrollment ids simply links nothing.
OWNER_FIELDS = (
    Field("enrollment_id", ENROLLMENT_ID_ALIASES),
    # Without an owner-id column every record is its own owner.
    Field("owner_id", OWNER_ID_ALIASES, fallback=f"cast({ORDINAL} as string)"),
    # Without a type column no owner can be financial.
    Field("owner_type", OWNER_TYPE_ALIASES, fallback="''"),
    Field("pct", PCT_ALIASES),
)

ENROLLMENT_FIELDS = (
    Field("enrollment_id", ENROLLMENT_ID_ALIASES),
    Field("ccn", KEY_ALIASES),
)

# Landed table of each registered source key.
LANDED_TABLES = {
    "hha_quality": "quality_history",
    "hha_owners": "owner_history",
    "hha_enrollments": "enrollment_history",
    "hha_measure_dates": "measure_periods",
}

FIELDS_BY_TABLE = {
    "quality_history": QUALITY_FIELDS,
    "owner_history": OWNER_FIELDS,
    "enrollment_history": ENROLLMENT_FIELDS,
}
