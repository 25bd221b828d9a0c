"""Form intake, worksheet edits and settings upserts on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from servq.config import CC1_OPTIONS, CC2_OPTIONS, CC3_OPTIONS
from servq.operators import intake
from servq.sources.catalog import conform_catalog

FORM_SCHEMA = (
    "submission_key string, submitted_at timestamp, transaction_date date, name string, email string, "
    "age_group string, sex string, region string, client_type string, office string, service_type string, "
    "services array<string>, service_other string, cc1 string, cc2 string, cc3 string, "
    "ratings array<array<string>>, remarks string"
)


# Forms below, including names and remarks, are made up for the tests.
def form(key, services, other=None, cc=(1, 1, 1), ratings=None, office="REG", stype="External", date=dt.date(2025, 3, 4)):
    return (
        key, dt.datetime(2025, 3, 4, 10, 11, 12), date, "  Ana  ", " ", None, None, None, None, office, stype,
        services, other,
        CC1_OPTIONS[cc[0] - 1] if cc[0] else None,
        CC2_OPTIONS[cc[1] - 1] if cc[1] else None,
        CC3_OPTIONS[cc[2] - 1] if cc[2] else None,
        ratings, " fine ",
    )


def catalog(spark):
    rows = [
        ("1", "1", "REG", "Registrar", "Office of the Registrar", "External", "Transcript ", 1),
        ("1", "2", "REG", "Registrar", "Office of the Registrar", "External", "Enrollment", 2),
        ("1", "3", "REG", "Registrar", "Office of the Registrar", "External", "Transcript", 3),
    ]
    raw = spark.createDataFrame(rows, "seq string, service_no string, office_code string, office_name string, "
                                      "office_display_name string, type string, services string, _pos long")
    return conform_catalog(raw)


def test_reject_reasons(spark):
    # Made-up forms, each breaking one rule.
    forms = [
        form("ok", ["Transcript"], ratings=[[None] * 9]),
        form("no_cc1", ["Transcript"], cc=(None, 1, 1)),
        form("unaware", ["Transcript"], cc=(4, None, None)),
        form("no_cc3", ["Transcript"], cc=(1, 1, None)),
        form("no_office", ["Transcript"], office=" "),
        form("no_services", []),
        form("other_blank", ["Other/s"], other="  "),
        form("no_service", ["Other/s"], other=";"),
        form("empty_item", ["Transcript"], ratings=[["", None]]),
        form("no_date", ["Transcript"], date=None),
    ]
    df = spark.createDataFrame(forms, FORM_SCHEMA)
    _, rejected = intake.validate_forms(df)
    got = {r["submission_key"]: r["reject_reason"] for r in rejected.collect()}
    assert got == {
        "no_cc1": "cc1", "no_cc3": "cc3", "no_office": "office", "no_services": "services",
        "other_blank": "service_other", "no_service": "no_service", "empty_item": "ratings",
        "no_date": "transaction_date",
    }


def test_ingest_rows(spark):
    forms = [
        form("K1", ["Transcript", "Other/s"], other="Locker Rental, Transcript",
             ratings=[["Agree"] * 9, [None, "Disagree"]], cc=(4, 2, 1)),
        form("K1", ["Transcript", "Other/s"], other="Locker Rental, Transcript",
             ratings=[["Agree"] * 9, [None, "Disagree"]], cc=(4, 2, 1)),
    ]
    rows, rejected = intake.ingest_forms(spark.createDataFrame(forms, FORM_SCHEMA), catalog(spark))
    assert rejected.count() == 0
    got = {r["submission_id"]: r for r in rows.collect()}
    assert sorted(got) == ["CSM-20250304101112-K1-01", "CSM-20250304101112-K1-02"]
    first, second = got["CSM-20250304101112-K1-01"], got["CSM-20250304101112-K1-02"]
    assert (first["seq_services"], second["seq_services"]) == ("1", None)
    assert (first["office_code"], second["office_code"]) == ("REG", "REG")
    assert first["office_display_name"] == "Office of the Registrar"
    assert first["selected_services_all"] == "Transcript; Locker Rental"
    assert (first["cc2"], first["cc3"]) == (None, None)
    assert second["sqd_0"] == "Strongly Agree" and second["sqd_1"] == "Disagree"
    assert (first["name"], first["email"], first["remarks"]) == ("Ana", None, "fine")
    assert (first["submitted_at"], first["transaction_date"], first["dashboard_year"]) == ("2025-03-04 10:11:12", "2025-03-04", 2025)


def _settings(spark, rows):
    return spark.createDataFrame(
        rows,
        "office_name string, dashboard_year int, service_type string, service_name string, "
        "csm_coverage string, total_transaction double, remarks string, saved_at string",
    )
