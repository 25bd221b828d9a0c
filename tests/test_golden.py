"""Reports over the seven-row golden survey, checked against hand-derived values."""

from __future__ import annotations

import datetime

import pytest

from servq.plans import jobs, maintenance
from servq.sources.responses import nullify_blanks
from tests.golden import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


EXPECTED = {
    ("All", "cc_listed_only"): [4, 110, 3.64, 100, 50, 75, 91.43, 1, 4],
    ("All", "all_services"): [5, 110, 4.55, 100, 60, 60, 93.18, 2, 5],
    ("REG", "cc_listed_only"): [3, 110, 2.73, 100, 66.67, 100, 91.43, 1, 3],
    ("REG", "all_services"): [3, 110, 2.73, 100, 66.67, 100, 91.43, 1, 3],
}


@pytest.mark.parametrize("office,scope", list(EXPECTED))
def test_summary(spark, folder, office, scope):
    got = jobs.summary_metrics(spark, folder, office=office, year=2025, scope=scope).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in got] == list(range(1, 10))
    assert [r["value"] for r in got] == pytest.approx(EXPECTED[(office, scope)])


def test_worksheet_and_insights(spark, folder):
    ws = {r["service_name"]: r for r in jobs.coverage_worksheet(spark, folder, "All", 2025, "cc_listed_only").collect()}
    assert set(ws) == {"Borrowing", "Enrollment", "Transcript", "Records Check"}
    expect = {
        "Borrowing": ("Yes", 0.0, 0.0, 1),
        "Enrollment": ("Yes", 10.0, 10.0, 1),
        "Transcript": ("Yes", 100.0, 80.0, 2),
        "Records Check": ("No Client", 0.0, 0.0, 0),
    }
    for name, (coverage, total, sample, count) in expect.items():
        r = ws[name]
        assert (r["csm_coverage"], r["total_transaction"], r["sample_size"], r["response_count"]) == (coverage, total, sample, count)
    ins = {r["service_name"]: r for r in jobs.sampling_insights(spark, folder, "All", 2025, "cc_listed_only").collect()}
    assert (ins["Transcript"]["score_pct"], ins["Transcript"]["rating"]) == (94.44, "Very Satisfactory")
    assert (ins["Enrollment"]["score_pct"], ins["Enrollment"]["rating"]) == (75.0, "Fair")
    assert ins["Borrowing"]["score_pct"] is None and ins["Borrowing"]["rating"] == "NA"
    assert (ins["Transcript"]["response_rate"], ins["Transcript"]["sample_gap"]) == (2.0, -97.5)
    assert (ins["Enrollment"]["response_rate"], ins["Enrollment"]["sample_gap"]) == (10.0, -90.0)
    assert (ins["Borrowing"]["response_rate"], ins["Borrowing"]["sample_gap"]) == (0.0, 0.0)
    rep = {r["service_name"]: r["estimated_rate"] for r in jobs.coverage_report(spark, folder, "All", 2025, "cc_listed_only").collect()}
    assert rep == {"Borrowing": None, "Enrollment": 10.0, "Transcript": 2.0, "Records Check": None}


def test_scorecard_order(spark, folder):
    card = jobs.service_scorecard(spark, folder, "All", 2025, "cc_listed_only").orderBy("ordinal").collect()
    assert [(r["service_name"], r["score_text"]) for r in card] == [
        ("Borrowing", "Not yet rated"),
        ("Transcript", "94.44%"),
        ("Enrollment", "75.00%"),
        ("Records Check", "Not yet rated"),
    ]


def test_demographic_sex(spark, folder):
    rows = jobs.demographic_report(spark, folder, "All", 2025, "cc_listed_only").collect()
    assert len(rows) == 32
    sex = {r["category"]: (r["external"], r["internal"], r["total"]) for r in rows if r["section"] == "D.2. Sex"}
    assert sex == {"Male": (1, 0, 1), "Female": (1, 1, 2), "Did Not Specify": (1, 0, 1)}
    assert [r["ordinal"] for r in sorted(rows, key=lambda r: r["ordinal"])] == list(range(1, 33))


def test_empty_slice_gives_zeros_and_no_demographics(spark, folder):
    values = [r["value"] for r in jobs.summary_metrics(spark, folder, "LIB", 2026, "cc_listed_only").orderBy("ordinal").collect()]
    assert values[0] == 0 and values[2] == 0 and values[6] == 0
    assert jobs.demographic_report(spark, folder, "LIB", 2026, "cc_listed_only").count() == 0


def test_all_slices_equal_single_slices(spark, folder):
    everything = jobs.summary_all_slices(spark, folder)
    for (office, scope), values in EXPECTED.items():
        got = everything.where(f"office = '{office}' and scope = '{scope}' and dashboard_year = 2025").orderBy("ordinal")
        assert [r["value"] for r in got.collect()] == pytest.approx(values)


def test_a_users_summary_covers_the_offices_granted(spark, folder):
    rows = jobs.grant_scoped_summary(spark, folder).where("dashboard_year = 2025").orderBy("ordinal").collect()
    every, registrar = EXPECTED["All", "cc_listed_only"], EXPECTED["REG", "cc_listed_only"]
    for user, values in {"ann": every, "bob": every, "dan": registrar}.items():
        assert [r["value"] for r in rows if r["username"] == user] == pytest.approx(values)
    assert {r["username"] for r in rows} == {"ann", "bob", "dan"}


def test_grants_lead_to_offices(spark, folder):
    got = {(r["username"], r["office_code"]): (r["valid"], r["scope"], r["label"]) for r in jobs.resolve_grants(spark, folder).collect()}
    registrar = (True, "REG", "Office of the Registrar")
    assert got == {
        ("ann", "reg"): registrar, ("ann", "Library"): (True, "LIB", "Library"), ("bob", "ALL"): (True, "all", "All Offices"),
        ("bob", "REG"): registrar, ("cid", "nowhere"): (False, None, None), ("dan", "Office of the Registrar"): registrar,
    }


def test_display_name_repaired(spark, folder):
    names = {r["office"]: r["office_display_name"] for r in jobs.conform_catalog(spark, folder).collect()}
    assert names["LIB"] == "Library"


def test_summary_with_type_matching(spark, folder):
    from servq.plans.slices import load_survey, one_slice, single

    slices = one_slice(load_survey(spark, folder), "All", 2025, "cc_listed_only", match_type=True)
    got = single(slices.summary()).orderBy("ordinal").collect()
    assert [r["value"] for r in got] == pytest.approx([3, 110, 2.73, 100, 66.67, 66.67, 88.46, 0, 4])


def test_reports_read_only_their_year_of_a_stored_log(spark, folder, scratch):
    log = f"{scratch}/conformed"
    maintenance.conform_response_log(spark, folder, log)
    got = jobs.summary_metrics(spark, folder, "All", 2025, "cc_listed_only", log=log)
    assert [r["value"] for r in got.orderBy("ordinal").collect()] == pytest.approx(EXPECTED["All", "cc_listed_only"])
    rows = jobs.raw_data_slice(spark, folder, log=log)
    assert "PartitionFilters: [isnotnull(dashboard_year" in rows._jdf.queryExecution().toString()


def test_missing_and_empty_logs_have_no_rows(spark, folder, scratch):
    spark.read.parquet(f"{folder}/service_catalog.parquet").write.parquet(f"{scratch}/service_catalog.parquet")
    log = f"{scratch}/log"
    assert maintenance.conform_response_log(spark, scratch, log).count() == 0
    spark.read.parquet(f"{folder}/coverage_settings.parquet").write.parquet(f"{scratch}/coverage_settings.parquet")
    assert [r["value"] for r in jobs.summary_metrics(spark, scratch, log=log).orderBy("ordinal").collect()] == [0, 110, 0, 0, 0, 0, 0, 0, 4]


def test_worksheet_totals_rates_and_status_per_office(spark, folder):
    def of(df, *columns):
        return {r["office"]: tuple(r[c] for c in columns) for r in df.where("dashboard_year = 2025").collect()}

    assert of(jobs.worksheet_totals(spark, folder), "total_transactions", "total_services") == {"REG": (110, 3), "LIB": (0, 1)}
    assert of(jobs.overall_response_rate(spark, folder), "response_rate") == {"REG": (2.73,), "LIB": (0,)}
    assert of(jobs.worksheet_status(spark, folder), "rows", "last_saved")["REG"] == (3, "2025-12-01 09:00:00")


def test_office_lists(spark, folder):
    offices = jobs.office_directory(spark, folder, include_all=True).orderBy("ordinal").collect()
    assert [(r["office"], r["ordinal"]) for r in offices] == [("All", 0), ("LIB", 1), ("REG", 2)]
    types = jobs.office_service_types(spark, folder).orderBy("office", "ordinal").collect()
    assert [(r["office"], r["type"]) for r in types] == [("LIB", "External"), ("REG", "External"), ("REG", "Internal")]
    services = jobs.office_services(spark, folder).where("office = 'REG' and type = 'External'").orderBy("ordinal").collect()
    assert [r["service_name"] for r in services][:2] == ["Enrollment", "Transcript"] and len(services) == 3
    years = jobs.reporting_years(spark, folder, current_year=2026).orderBy("ordinal").collect()
    assert [r["dashboard_year"] for r in years if r["is_default"]] == [2026]


def test_awareness_per_submission_counts_each_once(spark, folder):
    got = {r["office"]: r["awareness"] for r in jobs.charter_awareness(spark, folder, per_submission=True).where("dashboard_year = 2025").collect()}
    assert got == {"REG": 66.67, "LIB": 100}


def test_report_bundle_holds_the_slice(spark, folder, scratch):
    manifest = {r["table"]: r for r in maintenance.write_report_bundle(spark, folder, target=scratch, today=datetime.date(2026, 3, 4)).collect()}
    assert {t: r["rows"] for t, r in manifest.items()} == {"demographics": 32, "raw_data": 5, "summary": 9, "scores": 4, "coverage": 4}
    assert manifest["summary"]["path"].endswith("csm_report_All_2025_cc_listed_only_20260304/summary")
    summary = spark.read.parquet(manifest["summary"]["path"]).orderBy("ordinal").collect()
    assert [r["value"] for r in summary] == pytest.approx(EXPECTED["All", "cc_listed_only"])
    assert {r["row_seq"] for r in spark.read.parquet(manifest["raw_data"]["path"]).collect()} == {1, 2, 3, 4, 7}


def test_reports_of_every_office_and_year(spark, folder):
    def of(df, *columns):
        return {r["service_name"]: tuple(r[c] for c in columns) for r in df.where("dashboard_year = 2025 and office = 'REG'").collect()}

    assert of(jobs.coverage_status(spark, folder), "csm_coverage") == {"Transcript": ("Yes",), "Enrollment": ("Yes",), "Records Check": ("No Client",)}
    coverage = of(jobs.coverage_all_offices_years(spark, folder), "response_rate", "sample_gap")
    assert coverage == {"Transcript": (2, -97.5), "Enrollment": (10, -90), "Records Check": (0, 0)}
    card = of(jobs.scorecard_all_years(spark, folder), "ordinal", "score_pct", "rating")
    assert card == {"Transcript": (1, 94.44, "Very Satisfactory"), "Enrollment": (2, 75, "Fair"), "Records Check": (3, None, "NA")}


def test_scorecard_pages(spark, folder):
    page = jobs.order_scorecard(spark, folder, page=2, page_size=3).collect()
    assert [(r["ordinal"], r["service_name"], r["score_text"]) for r in page] == [(4, "Records Check", "Not yet rated")]


def test_series_and_bands(spark, folder):
    series = jobs.demographic_series(spark, folder).where("dashboard_year = 2025 and category = 'Female'").collect()
    assert {r["series"]: r["count"] for r in series} == {"External": 1, "Internal": 1, "Total": 2}
    bands = jobs.rating_distribution(spark, folder).where("dashboard_year = 2025 and office = 'REG'").orderBy("rating_ordinal").collect()
    assert len(bands) == 6
    assert {r["rating"]: r["services"] for r in bands if r["services"]} == {"Outstanding": 1, "Very Satisfactory": 1, "Fair": 1}


def test_problems_and_write_ins(spark, folder):
    profile = maintenance.response_quality_profile(spark, folder).where("dashboard_year = 2025").first().asDict()
    assert profile == {
        "dashboard_year": 2025, "rows": 6, "blank_service": 0, "null_office": 1, "unlisted": 1, "odd_sqd_cells": 0, "unaware_with_cc2": 0, "bad_type": 0,
    }
    candidate = maintenance.write_in_catalog_candidates(spark, folder).collect()
    assert [tuple(r) for r in candidate] == [(None, "Office of the Registrar", "Locker Rental", 1, 1, 2025, 2025, 1)]


def test_compacted_settings_keep_the_newest_save(spark, folder):
    saved = maintenance.compact_settings_history(spark, folder).collect()
    assert {r["service_name"]: r["total_transaction"] for r in saved} == {"Transcript": 100, "Enrollment": 10}
    assert len(saved) == 2


def test_blanks_become_null_and_other_text_stays(spark):
    rows = spark.createDataFrame([("", 1), (" \t\n", 2), ("NA", 3), (" x ", 4), (None, 5)], "remarks string, row_seq long")
    assert [tuple(r) for r in nullify_blanks(rows).orderBy("row_seq").collect()] == [(None, 1), (None, 2), ("NA", 3), (" x ", 4), (None, 5)]


def test_logs_append_by_column_name(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    current, legacy = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("survey_responses", "legacy_responses"))
    both = maintenance.append_responses(spark, source)
    assert both.count() == current.count() + legacy.count()
    assert both.where("services is not null").count() == legacy.where("services is not null").count()
    assert both.where("service_name is not null").count() == current.where("service_name is not null").count()


def test_imported_rows_are_submissions_of_their_own(spark, data_dir):
    rows = jobs.load_import_template(spark, f"{data_dir}/sf0.001")
    typed = spark.read.parquet(f"{data_dir}/sf0.001/import_rows.parquet")
    assert sorted(-r["row_seq"] for r in rows.collect()) == list(range(1, typed.count() + 1))
    assert rows.where("submission_id = 'IMP-' || -row_seq and submission_group_id = submission_id and office_code is null and submitted_at is null").count() == typed.count()
