"""A hand-checked seven-row survey: catalog, responses and saved settings.

Every value is made up for the tests. CC answers are given as option numbers
and item answers as letters: S Strongly Agree, A Agree, N Neither, D Disagree,
'-' Not applicable.
"""

from __future__ import annotations

import os

from servq.config import CC1_OPTIONS, CC2_OPTIONS, CC3_OPTIONS, RESPONSE_COLUMNS

LETTERS = {"S": "Strongly Agree", "A": "Agree", "N": "Neither Agree nor Disagree", "D": "Disagree", "-": "Not applicable"}

CATALOG = [
    # seq, service_no, office_code, office_name, office_display_name, type, services
    ("1", "1", "REG", "Registrar", "Office of the Registrar", "External", "Transcript"),
    ("1", "2", "REG", "Registrar", "Office of the Registrar", "External", "Enrollment"),
    ("1", "3", "REG", "Registrar", "Office of the Registrar", "Internal", "Records Check"),
    ("2", "1", "LIB", "Library", "Lib", "External", "Borrowing"),
]
CATALOG_COLUMNS = ["seq", "service_no", "office_code", "office_name", "office_display_name", "type", "services"]

# row_seq, group, transaction_date, code, type, service, sex, cc answers, items
RESPONSES = [
    (1, "G1", "1/15/25", "REG", "External", "Transcript", "Female", (1, 1, 1), "SSSSSSSSS"),
    (2, "G1", "1/15/25", "REG", "External", "Enrollment", "Female", (1, 1, 1), "AAAAA-AND"),
    (3, "G2", "2025-03-04", "REG", "External", "Transcript", "Male", (4, None, None), "SSSSSSSSD"),
    (4, "G3", "31/12/2025", "LIB", "External", "Borrowing", "Prefer not to disclose", (2, 2, 3), "---------"),
    (5, "G4", "2025-06-01", None, "External", "Locker Rental", "Male", (3, 1, 2), "SSSSSSSSS"),
    (6, "G5", "2026-01-02", "REG", "External", "Transcript", "Female", (1, 1, 1), "DDDDDDDDD"),
    (7, "G6", "2025-07-01", "REG", "Internal", "Transcript", "Female", (1, 3, 1), "AAAAAAAAA"),
]

SETTINGS = [
    ("Office of the Registrar", "2025", "External", "Transcript", "Yes", "50", "", "2025-06-01 09:00:00"),
    ("Office of the Registrar", "2025", "External", "Transcript", "Yes", "100", "", "2025-12-01 09:00:00"),
    ("Office of the Registrar", "2025", "External", "Enrollment", "Yes", "10", "", "2025-12-01 09:00:00"),
]
SETTINGS_COLUMNS = [
    "office_name", "dashboard_year", "service_type", "service_name",
    "csm_coverage", "total_transaction", "remarks", "saved_at",
]

# username, password (a placeholder), office
GRANTS = [("ann", "x", " reg "), ("ann", "x", "Library"), ("bob", "x", "ALL"), ("bob", "x", "REG"), ("cid", "x", "nowhere"), ("dan", "x", "Office of the Registrar")]

NAMES = {"REG": ("Registrar", "Office of the Registrar"), "LIB": ("Library", "Library"), None: ("Registrar", "Office of the Registrar")}


def response_rows(more=()):
    out = []
    for seq, group, date, code, stype, service, sex, cc, items in [*RESPONSES, *more]:
        name, display = NAMES[code]
        row = {c: None for c in RESPONSE_COLUMNS}
        row.update(
            submission_id=f"{group}-{seq:02d}", submission_group_id=group, submitted_at="2025-01-01 00:00:00",
            transaction_date=date, sex=sex, office_code=code, office_name=name, office_display_name=display,
            service_type=stype, service_name=service, selected_services_all=service,
            cc1=CC1_OPTIONS[cc[0] - 1], cc2=CC2_OPTIONS[cc[1] - 1] if cc[1] else None,
            cc3=CC3_OPTIONS[cc[2] - 1] if cc[2] else None,
        )
        for j, letter in enumerate(items):
            row[f"sqd_{j}"] = LETTERS[letter]
        row["row_seq"] = seq
        out.append(row)
    return out


def write_tables(spark, folder: str, more=()) -> str:
    """Write the fixture, and `more` responses, as Parquet tables under `folder` and return it."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    log_schema = StructType([StructField(c, StringType()) for c in RESPONSE_COLUMNS] + [StructField("row_seq", LongType())])
    legacy_cols = [{"office_code": "office", "service_type": "type", "service_name": "services"}.get(c, c) for c in RESPONSE_COLUMNS]
    legacy_schema = StructType([StructField(c, StringType()) for c in legacy_cols] + [StructField("row_seq", LongType())])

    def save(df, name):
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    save(spark.createDataFrame(CATALOG, CATALOG_COLUMNS), "service_catalog")
    save(spark.createDataFrame([tuple(r[c] for c in log_schema.names) for r in response_rows(more)], log_schema), "survey_responses")
    save(spark.createDataFrame([], legacy_schema), "legacy_responses")
    save(spark.createDataFrame(SETTINGS, SETTINGS_COLUMNS), "coverage_settings")
    save(spark.createDataFrame(GRANTS, ["username", "password", "office_code"]), "office_grants")
    return folder
