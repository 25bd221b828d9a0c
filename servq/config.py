"""Questionnaire configuration: the fixed labels every operator works with.

All domain values live here so the operators can serve another survey with
other labels. Values are the questionnaire's own wording and must be kept
exactly as written: scores, rates and cross-tabs compare them as text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Likert answers of the nine service-quality items, in report order.
LIKERT = (
    "Strongly Agree",
    "Agree",
    "Neither Agree nor Disagree",
    "Disagree",
    "Strongly Disagree",
    "Not applicable",
)
FAVOURABLE = ("Strongly Agree", "Agree")
NOT_APPLICABLE = "Not applicable"
DEFAULT_ANSWER = "Strongly Agree"

# Service-quality item columns and their titles.
SQD_COLUMNS = tuple(f"sqd_{j}" for j in range(9))
SQD_TITLES = (
    "0. Overall Satisfaction",
    "1. Responsiveness",
    "2. Reliability",
    "3. Access and Facilities",
    "4. Communication",
    "5. Costs",
    "6. Integrity",
    "7. Assurance",
    "8. Outcome",
)

# Citizen's Charter options (awareness, visibility, helpfulness).
CC1_OPTIONS = (
    "1. I know what a CC is and I saw this office's CC.",
    "2. I know what a CC is but I did not see this office's CC.",
    "3. I learned of the CC only when I saw this office's CC.",
    "4. I do not know what a CC is and I did not see this office's CC.",
)
CC2_OPTIONS = (
    "1. Easy to see",
    "2. Somewhat easy to see",
    "3. Difficult to see",
    "4. Not visible at all",
)
CC3_OPTIONS = (
    "1. Helped very much",
    "2. Somewhat helped",
    "3. Did not help",
)
AWARE_OPTIONS = CC1_OPTIONS[:3]
UNAWARE_PREFIX = "4."

# Respondent profile domains, in questionnaire order.
UNDISCLOSED = "Prefer not to disclose"
AGE_GROUPS = ("19 or lower", "20 - 34", "35 - 49", "50 - 64", "65 or higher")
SEXES = ("Male", "Female")
REGIONS = (
    "Region I",
    "Region II",
    "Region III",
    "Region IV-A CALABARZON",
    "Region IV-B MIMAROPA",
    "Region V",
    "Region VI",
    "Region VII",
    "Region VIII",
    "Region IX",
    "Region X",
    "Region XI",
    "Region XII",
    "Region XIII",
    "NCR",
    "CAR",
    "BARMM",
    "International/Outside PH",
)
CLIENT_TYPES = ("Citizen", "Business", "Government")
GOVERNMENT_LONG = "Government (Employee or Another Agency)"

# Undisclosed labels as reports print them: capital S for age and sex only.
UNDISCLOSED_AGE_SEX = "Did Not Specify"
UNDISCLOSED_REGION_CLIENT = "Did not specify"

# Report sections of the demographic table: (section, variable, categories).
DEMOGRAPHIC_SECTIONS = (
    ("D.1. Age", "age_group", AGE_GROUPS + (UNDISCLOSED_AGE_SEX,)),
    ("D.2. Sex", "sex", SEXES + (UNDISCLOSED_AGE_SEX,)),
    ("D.3. Region", "region", REGIONS + (UNDISCLOSED_REGION_CLIENT,)),
    ("D.4. Customer Type", "client_type", CLIENT_TYPES + (UNDISCLOSED_REGION_CLIENT,)),
)

# Shortfall reasons a worksheet row may give for missing survey coverage.
REASONS = (
    "Absence of requests for the service",
    "Seasonal demand",
    "Low client turnout",
    "Few transactions",
    "Short collection period",
    "Incomplete monitoring of service transactions",
    "Client declined survey",
    "Changes in administrative processes",
    "Other",
)
OTHER = "Other"
NO_REASON = "No reason selected"

# Coverage values and scopes.
COVERED = "Yes"
NO_CLIENT = "No Client"
SCOPE_LISTED = "cc_listed_only"
SCOPE_ALL = "all_services"
ALL_OFFICES = "All"
WRITE_IN_CHOICE = "Other/s"

# Rating bands: (label, lower bound of the rounded score, ordinal).
RATING_BANDS = (
    ("Outstanding", 95.0, 1),
    ("Very Satisfactory", 90.0, 2),
    ("Satisfactory", 80.0, 3),
    ("Fair", 60.0, 4),
    ("Poor", None, 5),
)
UNRATED = "NA"
UNRATED_ORDINAL = 6
OUTSTANDING_MIN = 95.0
NOT_YET_RATED = "Not yet rated"

# Years every report offers even before any response arrives.
REQUIRED_YEARS = (2025, 2026)

# Headline metrics of the summary, in report order.
SUMMARY_METRICS = (
    "No. of Responses",
    "Total Transactions",
    "Response Rate (%)",
    "CC Awareness (%)",
    "CC Visibility (%)",
    "CC Helpfulness (%)",
    "Overall SQD Score (%)",
    "Outstanding Services",
    "Total No. of Services",
)

# Cochran's sample size with finite-population correction:
# z = 1.96, p = 0.5, e = 0.05 gives n0 = 384.16.
SAMPLE_N0 = 384.16

# The 31 columns of the response log, in the order the survey writer uses.
RESPONSE_COLUMNS = (
    "submission_id",
    "submission_group_id",
    "submitted_at",
    "transaction_date",
    "name",
    "email",
    "age_group",
    "sex",
    "region",
    "client_type",
    "seq_office",
    "office_code",
    "office_name",
    "office_display_name",
    "service_type",
    "seq_services",
    "service_name",
    "selected_services_all",
    "cc1",
    "cc2",
    "cc3",
) + SQD_COLUMNS + ("remarks",)

# The eight columns of a saved worksheet row.
SETTINGS_COLUMNS = (
    "office_name",
    "dashboard_year",
    "service_type",
    "service_name",
    "csm_coverage",
    "total_transaction",
    "remarks",
    "saved_at",
)
SETTINGS_KEY = ("office_name", "dashboard_year", "service_type", "service_name")

# A service as reports key it.
SERVICE_KEY = ("office", "office_display_name", "service_type", "service_name")
WORKSHEET_KEY = ("office", "office_display_name", "type", "service_name")


@dataclass(frozen=True)
class Questionnaire:
    """Bundle of the labels above, passed to operators that need them."""

    likert: tuple = LIKERT
    favourable: tuple = FAVOURABLE
    not_applicable: str = NOT_APPLICABLE
    default_answer: str = DEFAULT_ANSWER
    sqd_columns: tuple = SQD_COLUMNS
    aware_options: tuple = AWARE_OPTIONS
    visible_option: str = CC2_OPTIONS[0]
    helpful_option: str = CC3_OPTIONS[0]
    unaware_prefix: str = UNAWARE_PREFIX
    reasons: tuple = REASONS
    required_years: tuple = REQUIRED_YEARS
    demographic_sections: tuple = field(default=DEMOGRAPHIC_SECTIONS)


DEFAULT = Questionnaire()
