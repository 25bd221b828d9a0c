"""Report jobs over a folder of survey tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
tables it needs from `folder` (see `servq.sources.tables`), builds one plan
and leaves execution to Spark. Jobs that stand for an interactive choice (an
office, a year, a page) use the report defaults below; the operators they call
take those choices as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servq.config import (
    ALL_OFFICES,
    DEFAULT,
    RATING_BANDS,
    SCOPE_LISTED,
    UNRATED,
    UNRATED_ORDINAL,
    WRITE_IN_CHOICE,
)
from servq.functions.numbers import pct, sample_size
from servq.functions.reasons import display_reasons, parse_reasons, serialize_reasons
from servq.functions.text import not_blank
from servq.operators import access, coverage as cov, demographics as demo, intake, scoring
from servq.operators.slicing import filter_listed, filter_office, filter_unlisted, filter_year
from servq.operators.ranking import number_in_order
from servq.plans import summaries
from servq.plans.slices import (
    BY,
    Slices,
    Survey,
    load_catalog,
    load_conformed,
    load_settings,
    load_survey,
    office_codes,
    one_slice,
    reporting_year_list,
    single,
    tag_offices,
)
from servq.session import small_table
from servq.sources.grants import clean_grants as clean_grants_table
from servq.sources.responses import load_import_template as template_rows
from servq.sources.responses import nullify_blanks as nullify
from servq.sources.responses import to_current_layout
from servq.sources.tables import read_table, read_table_with_position

# Report defaults for jobs that stand for one interactive choice.
REPORT_OFFICE = ALL_OFFICES
REPORT_YEAR = 2025
REPORT_SCOPE = SCOPE_LISTED
CURRENT_YEAR = 2027
EDIT_YEAR = 2026
EDIT_SAVED_AT = "2027-01-10 00:00:00"
DEMOGRAPHIC_VARIABLE = "sex"
PAGE_SIZE = 10
PAGE = 1


def listed_year_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listed conformed rows with a reporting year: the per-office reports' rows."""
    survey = load_survey(spark, folder)
    return filter_listed(survey.conformed.where(F.col("dashboard_year").isNotNull()), survey.catalog, keys=survey.keys)


def _ordinal(partition, *order) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


# ---------------------------------------------------------------- per-office counts


def response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per reporting year and service key (listed rows)."""
    rows = listed_year_rows(spark, folder)
    return rows.groupBy("dashboard_year", "office_display_name", "service_type", "service_name").agg(
        F.count(F.lit(1)).alias("response_count")
    )


def count_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct submissions per reporting year and office."""
    rows = listed_year_rows(spark, folder)
    return rows.groupBy("dashboard_year", "office").agg(
        F.count_distinct("dashboard_response_id").alias("submissions")
    )


def approx_submission_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct submissions per year and office (1% target error)."""
    rows = listed_year_rows(spark, folder)
    return rows.groupBy("dashboard_year", "office").agg(
        F.approx_count_distinct("dashboard_response_id", rsd=0.01).cast("double").alias("approx_submissions")
    )


def _charter(spark: SparkSession, folder: str) -> DataFrame:
    rows = listed_year_rows(spark, folder)
    return scoring.charter_metrics(scoring.slice_aggregates(rows, ["dashboard_year", "office"]))


def charter_awareness(spark: SparkSession, folder: str, per_submission: bool = False) -> DataFrame:
    """Aware rows over distinct submissions, in percent (may exceed 100); or aware submissions over all."""
    if per_submission:
        aware = F.when(F.col("cc1").isin(*DEFAULT.aware_options), F.col("dashboard_response_id"))
        counts = listed_year_rows(spark, folder).groupBy("dashboard_year", "office").agg(
            F.count_distinct(aware).alias("aware"), F.count_distinct("dashboard_response_id").alias("submissions")
        )
        return counts.select("dashboard_year", "office", pct("aware", "submissions").alias("awareness"))
    return _charter(spark, folder).select("dashboard_year", "office", "awareness")


def charter_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Answered charter-visibility questions rating the charter easy to see, in percent, per year and office."""
    return _charter(spark, folder).select("dashboard_year", "office", "visibility")


def charter_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Answered charter-helpfulness questions saying it helped very much, in percent, per year and office."""
    return _charter(spark, folder).select("dashboard_year", "office", "helpfulness")


def overall_score(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled score over all nine items per year and office."""
    return scoring.overall_score(listed_year_rows(spark, folder), ["dashboard_year", "office"])


def service_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled score per year and service key; null when nothing is scorable."""
    return scoring.service_scores(listed_year_rows(spark, folder), ["dashboard_year"]).drop("response_count")


def count_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Number of services scoring at least 95 per year and office (counted from responses)."""
    scores = scoring.service_scores(listed_year_rows(spark, folder), ["dashboard_year"])
    return scoring.count_outstanding(scores, ["dashboard_year", "office"])


def rating_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each service score with its adjectival rating band and band order."""
    scores = scoring.service_scores(listed_year_rows(spark, folder), ["dashboard_year"])
    return scoring.rating_bands(scores).select(
        "dashboard_year", "office", "office_display_name", "service_type", "service_name", "score", "rating", "rating_ordinal"
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Services per rating band per year and office, all six bands zero-filled."""
    scores = scoring.rating_bands(scoring.service_scores(listed_year_rows(spark, folder), ["dashboard_year"]))
    counts = scores.groupBy("dashboard_year", "office", "rating").agg(F.count(F.lit(1)).alias("services"))
    bands = F.array(
        *[F.struct(F.lit(label).alias("rating"), F.lit(o).alias("rating_ordinal")) for label, _, o in RATING_BANDS],
        F.struct(F.lit(UNRATED).alias("rating"), F.lit(UNRATED_ORDINAL).alias("rating_ordinal")),
    )
    grid = scores.select("dashboard_year", "office").distinct().select(
        "dashboard_year", "office", F.explode(bands).alias("_b")
    ).select("dashboard_year", "office", "_b.rating", "_b.rating_ordinal")
    return grid.join(counts, ["dashboard_year", "office", "rating"], "left").select(
        "dashboard_year", "office", "rating", "rating_ordinal",
        F.coalesce("services", F.lit(0)).cast("long").alias("services"),
    )


def responded_services(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct service names that received listed responses, per year."""
    rows = listed_year_rows(spark, folder).where(not_blank("service_name"))
    names = rows.select("dashboard_year", "service_name").distinct()
    return names.withColumn("ordinal", _ordinal(["dashboard_year"], F.col("service_name")))


def demographic_distribution(spark: SparkSession, folder: str, variable: str = DEMOGRAPHIC_VARIABLE) -> DataFrame:
    """Zero-filled External/Internal/Total submissions per category of one profile variable."""
    rows = listed_year_rows(spark, folder)
    firsts = demo.recode_demographics(
        demo.one_row_per_submission(rows, ["dashboard_year"], ["service_type", *demo.PROFILE_COLUMNS])
    )
    counts = demo.demographic_counts(firsts, ["dashboard_year"], [variable])
    return counts.select(
        "dashboard_year", "category", "external", "internal", "total", F.col("position").cast("int").alias("ordinal")
    )


def demographic_series(spark: SparkSession, folder: str, variable: str = DEMOGRAPHIC_VARIABLE) -> DataFrame:
    """Long form of the demographic distribution (External, Internal, Total) for charts."""
    dist = demographic_distribution(spark, folder, variable)
    series = F.array(
        *[F.struct(F.lit(s).alias("series"), F.col(c).alias("count")) for s, c in
          (("External", "external"), ("Internal", "internal"), ("Total", "total"))]
    )
    return dist.select("dashboard_year", "category", F.explode(series).alias("_s")).select(
        "dashboard_year", "category", "_s.series", "_s.count"
    )


# ---------------------------------------------------------------- conforming and cleaning


def conform_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with its seven standard columns, input positions and repaired display names."""
    return load_catalog(spark, folder)


def match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Case- and punctuation-free keys of each catalog row's office references."""
    return access.match_keys(load_catalog(spark, folder))


def nullify_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """The current log with empty or white-space-only text turned into nulls."""
    return nullify(read_table(spark, folder, "survey_responses"))


def _logs_in_current_layout(spark: SparkSession, folder: str) -> DataFrame:
    return to_current_layout(read_table(spark, folder, "survey_responses")).unionByName(
        to_current_layout(read_table(spark, folder, "legacy_responses"))
    )


def reporting_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each log row's reporting year, read from its free-form transaction date."""
    from servq.functions.dates import with_reporting_year

    logs = _logs_in_current_layout(spark, folder).select("row_seq", "transaction_date")
    return with_reporting_year(logs, "transaction_date", "dashboard_year")


def response_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each log row's submission id, falling back through the available id columns."""
    return load_conformed(spark, folder).select("row_seq", "dashboard_response_id")


def recode_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Profile values and the External/Internal bucket as demographic reports use them."""
    recoded = demo.recode_demographics(load_conformed(spark, folder))
    return recoded.select("row_seq", "service_bucket", "age_group", "sex", "region", "client_type")


def read_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Saved worksheet settings in their eight typed columns."""
    return load_settings(spark, folder).drop("_pos")


def clean_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Office grants without passwords: trimmed, blank rows dropped, distinct."""
    return clean_grants_table(read_table(spark, folder, "office_grants"))


def load_import_template(spark: SparkSession, folder: str) -> DataFrame:
    """Import-template rows as response-log rows, each its own submission."""
    return template_rows(read_table_with_position(spark, folder, "import_rows"))


def one_row_per_submission(spark: SparkSession, folder: str) -> DataFrame:
    """The first row (smallest row_seq) of every submission, for respondent counts."""
    return demo.one_row_per_submission(load_conformed(spark, folder))


# ---------------------------------------------------------------- filters and lookups


def default_office(catalog: DataFrame) -> str | None:
    """The first office of the office picker (a single value for examples and checks)."""
    first = office_directory_of(catalog).where(F.col("ordinal") == 1).select("office").limit(1).collect()
    return first[0][0] if first else None


def filter_office_job(spark: SparkSession, folder: str, office: str | None = None) -> DataFrame:
    """Conformed rows of one office (by code, name or display name)."""
    survey = load_survey(spark, folder)
    office = default_office(survey.catalog) if office is None else office
    return filter_office(survey.conformed, office)


def filter_year_job(spark: SparkSession, folder: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Conformed rows of one reporting year."""
    return filter_year(load_conformed(spark, folder), year)


def filter_listed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed rows whose service is listed in the catalog for their office."""
    survey = load_survey(spark, folder)
    return filter_listed(survey.conformed, survey.catalog, keys=survey.keys)


def unlisted_services(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct write-in services respondents named, per reporting year."""
    survey = load_survey(spark, folder)
    rows = filter_unlisted(survey.conformed.where(F.col("dashboard_year").isNotNull()), survey.catalog, keys=survey.keys)
    return rows.select("dashboard_year", "office", "office_display_name", "service_name", "service_type").distinct()


def resolve_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's office reference mapped to the catalog's office name and display name."""
    survey = load_survey(spark, folder)
    resolved = intake.resolve_offices(survey.conformed, survey.catalog, F.coalesce("office", "office_name"))
    return resolved.select("row_seq", "reference", "resolved_name", "resolved_display")


def office_directory_of(catalog: DataFrame) -> DataFrame:
    """Catalog offices with a display label and picker order."""
    coded = catalog.where(not_blank("office"))
    first = coded.groupBy("office").agg(
        F.min(F.struct("catalog_pos", "office_display_name", "office_name")).alias("_f")
    )
    label = F.coalesce(
        F.when(not_blank("_f.office_display_name"), F.col("_f.office_display_name")),
        F.when(not_blank("_f.office_name"), F.col("_f.office_name")),
        F.col("office"),
    )
    return first.select("office", label.alias("label")).withColumn(
        "ordinal", _ordinal([], F.col("label"), F.col("office"))
    )


def office_directory(spark: SparkSession, folder: str, include_all: bool = False) -> DataFrame:
    """Catalog offices with a display label, sorted for office pickers; `include_all` puts 'All' first, at 0."""
    offices = office_directory_of(load_catalog(spark, folder))
    if not include_all:
        return offices
    return spark.createDataFrame([(ALL_OFFICES, ALL_OFFICES, 0)], offices.schema).unionByName(offices)


def _office_types(catalog: DataFrame) -> DataFrame:
    tagged = tag_offices(catalog, codes=small_table(office_codes(catalog)))
    return tagged.where(F.col("type").isNotNull()).select(F.col("selected_office").alias("office"), "type", "services")


def office_service_types(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct service types each office offers."""
    types = _office_types(load_catalog(spark, folder)).select("office", "type").distinct()
    return types.withColumn("ordinal", _ordinal(["office"], F.col("type")))


def office_services(spark: SparkSession, folder: str) -> DataFrame:
    """Services per office and type in text order, with the write-in choice last."""
    offered = _office_types(load_catalog(spark, folder))
    services = offered.select("office", "type", F.col("services").alias("service_name")).distinct()
    write_in = offered.select("office", "type").distinct().withColumn("service_name", F.lit(WRITE_IN_CHOICE))
    both = services.withColumn("_last", F.lit(0)).unionByName(write_in.withColumn("_last", F.lit(1)))
    return both.withColumn(
        "ordinal", _ordinal(["office", "type"], F.col("_last"), F.col("service_name").asc_nulls_last())
    ).drop("_last")


def attach_catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog sequence numbers and office code for each expanded form row."""
    forms = intake.unique_forms(read_table(spark, folder, "survey_forms"))
    rows = intake.explode_services(forms)
    keyed = intake.attach_catalog_keys(rows, load_catalog(spark, folder))
    return keyed.select("submission_key", "position", "service_name", "seq_office", "office_code", "seq_services")


def resolve_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's grant resolved to one catalog office or to all offices."""
    return access.resolve_grants(clean_grants(spark, folder), load_catalog(spark, folder))


def default_user(resolved: DataFrame) -> str | None:
    """The smallest username with a valid grant (an example user for checks)."""
    first = resolved.where(F.col("valid")).select(F.min("username")).collect()
    return first[0][0] if first else None


def restrict_to_grants(spark: SparkSession, folder: str, username: str | None = None) -> DataFrame:
    """Conformed rows of the offices one user may see."""
    survey = load_survey(spark, folder)
    resolved = access.resolve_grants(clean_grants(spark, folder), survey.catalog)
    username = default_user(resolved) if username is None else username
    if username is None:
        return survey.conformed.limit(0)
    return access.restrict_to_grants(survey.conformed, resolved, username)


# ---------------------------------------------------------------- intake


def _forms(spark: SparkSession, folder: str) -> DataFrame:
    return intake.unique_forms(read_table(spark, folder, "survey_forms"))


def expand_service_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each form's final service list from ticked and typed services."""
    return intake.expand_service_selection(_forms(spark, folder)).select("submission_key", "final_services")


def apply_skip_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Charter answers with visibility and helpfulness nulled for unaware respondents."""
    return intake.apply_skip_logic(_forms(spark, folder)).select("submission_key", "cc1", "cc2", "cc3")


def fill_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The nine item answers per form and service, unanswered items defaulted."""
    return intake.fill_ratings(_forms(spark, folder))


def reject_invalid_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Forms that fail validation, with the first rule each breaks."""
    _, rejected = intake.validate_forms(_forms(spark, folder))
    return rejected


# ---------------------------------------------------------------- worksheets and slices


def _all_offices_listed(survey: Survey, years) -> Slices:
    return Slices(survey, scope=SCOPE_LISTED, years=years, codes=True)


def worksheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and number of services on each office's worksheet per year."""
    survey = load_survey(spark, folder)
    ws = _all_offices_listed(survey, reporting_year_list(survey.conformed)).worksheet()
    totals = cov.worksheet_totals(ws, BY)
    return totals.select("dashboard_year", F.col("selected_office").alias("office"), "total_transactions", "total_services")


def overall_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions as a percentage of reported transactions, per year and office."""
    totals = worksheet_totals(spark, folder)
    subs = count_submissions(spark, folder)
    joined = totals.join(subs, ["dashboard_year", "office"], "left")
    rate = pct("coalesce(submissions, 0)", "total_transactions")
    return joined.select(
        "dashboard_year", "office",
        F.when(F.col("total_transactions") <= 0, F.lit(0.0)).otherwise(rate).alias("response_rate"),
    )


def worksheet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and latest save time of each office's worksheet per year."""
    survey = load_survey(spark, folder)
    ws = _all_offices_listed(survey, reporting_year_list(survey.conformed)).worksheet()
    status = cov.worksheet_status(ws, BY)
    return status.select("dashboard_year", F.col("selected_office").alias("office"), "rows", "last_saved")


def coverage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage status of every worksheet service for every office and year."""
    survey = load_survey(spark, folder)
    ws = _all_offices_listed(survey, reporting_year_list(survey.conformed)).worksheet()
    return ws.select("dashboard_year", "office", "office_display_name", "type", "service_name", "response_count", "csm_coverage")


def coverage_all_offices_years(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage worksheets with response rate and sample gap for every office and year."""
    survey = load_survey(spark, folder)
    slices = _all_offices_listed(survey, reporting_year_list(survey.conformed))
    rows = slices.rows()
    ws = slices.worksheet(rows)
    out = ws.withColumn("response_rate", cov.response_rate("response_count", "total_transaction")).withColumn(
        "sample_gap", cov.sample_gap("response_count", "total_transaction", "sample_size")
    )
    return out.select(
        "dashboard_year", "selected_office", "office", "office_display_name", "type", "service_name",
        "csm_coverage", "total_transaction", "response_count", "sample_size", "response_rate", "sample_gap",
    )


def scorecard_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Service scorecards for every office and reporting year in one run."""
    survey = load_survey(spark, folder)
    card = _all_offices_listed(survey, reporting_year_list(survey.conformed)).scorecard()
    return card.select(
        "dashboard_year", "selected_office", "office", "office_display_name", "type", "service_name",
        "score_pct", "score_text", "rating", "ordinal",
    )


def summary_all_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Nine headline metrics for every office (and all offices) and year, in both scopes."""
    survey = load_survey(spark, folder)
    facts = summaries.summary_facts(survey)
    years = sorted({*summaries.facts_years(facts), *DEFAULT.required_years})
    every = survey.codes.select("selected_office").unionByName(spark.createDataFrame([(ALL_OFFICES,)], "selected_office string")).distinct()
    out = summaries.selection_summaries(survey, facts, every.withColumn("selection", F.col("selected_office")), summaries.BOTH_SCOPES, years)
    return out.withColumnRenamed("selection", "office")


def demographics_by_office_year(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-row demographic report for every office (and all offices) and year."""
    survey = load_survey(spark, folder)
    years = [y for y in reporting_year_list(survey.conformed)]
    counts = Slices(survey, scope=SCOPE_LISTED, years=years, codes=True, include_all=True).demographics()
    return counts.select(*BY, "ordinal", "section", "category", "external", "internal", "total")


def grant_scoped_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics per user and year over the offices the user is granted."""
    survey = load_survey(spark, folder)
    grants = small_table(access.grant_sets(access.resolve_grants(clean_grants(spark, folder), survey.catalog)))
    facts = summaries.summary_facts(survey)
    sets = grants.select(F.col("grant_set").alias("selection"), "selected_office").distinct()
    found = summaries.selection_summaries(survey, facts, sets, [SCOPE_LISTED], summaries.facts_years(facts))
    users = grants.select("username", F.col("grant_set").alias("selection")).distinct()
    return found.join(users, "selection").select("username", "dashboard_year", "ordinal", "metric", "value")


def _slice(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None):
    """One slice of the survey; `log` may name the stored log that `conform_response_log` writes."""
    return one_slice(load_survey(spark, folder, log), office, year, scope)


def coverage_worksheet(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """The coverage worksheet of one office, year and scope."""
    return single(_slice(spark, folder, office, year, scope, log).worksheet()).drop("saved_coverage")


def in_report_order(services: DataFrame) -> DataFrame:
    """Services with their place by office, type and name; those respondents wrote in may be many."""
    order = [F.col(c).asc_nulls_last() for c in ("office_display_name", "type", "service_name", "office")]
    return number_in_order(services, [], order)


def service_universe(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """The services a slice's worksheet covers, in report order."""
    universe = single(_slice(spark, folder, office, year, scope, log).universe()).distinct()
    return in_report_order(universe)


def service_scorecard(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """Every worksheet service of a slice, rated by its score, in report order."""
    card = single(_slice(spark, folder, office, year, scope, log).scorecard())
    return card.select("office", "office_display_name", "type", "service_name", "score_pct", "score_text", "rating", "ordinal")


def order_scorecard(spark: SparkSession, folder: str, page: int = PAGE, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of the ordered service scorecard."""
    card = service_scorecard(spark, folder)
    low, high = page_size * (page - 1) + 1, page_size * page
    return card.where(F.col("ordinal").between(low, high)).select(
        "office_display_name", "type", "service_name", "score_text", "rating", "ordinal", "office"
    )


def summary_metrics(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """The nine headline metrics of one office, year and scope."""
    return single(_slice(spark, folder, office, year, scope, log).summary())


def sampling_insights(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """Per worksheet service: response rate, gap to the required sample, score and rating."""
    out = single(_slice(spark, folder, office, year, scope, log).insights())
    return out.select(
        "office", "office_display_name", "type", "service_name", "response_count", "sample_size",
        "response_rate", "sample_gap", "score_pct", "rating", "ordinal",
    )


def coverage_report(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """Exportable coverage table of a slice with estimated response rate."""
    ws = single(_slice(spark, folder, office, year, scope, log).worksheet())
    return coverage_report_of(ws)


def coverage_report_of(ws: DataFrame) -> DataFrame:
    """The exportable coverage table of a worksheet."""
    rows = in_report_order(ws.withColumn("estimated_rate", cov.estimated_rate("response_count", "total_transaction")))
    return rows.select(
        "office_display_name", "service_name", "type", "csm_coverage", "total_transaction", "sample_size",
        "response_count", "estimated_rate", "remarks", "ordinal", "office",
    )


def demographic_report(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """Respondent counts by age, sex, region and client type for one slice (32 rows)."""
    counts = single(_slice(spark, folder, office, year, scope, log).demographics())
    return counts.select("ordinal", "section", "category", "external", "internal", "total")


def raw_data_slice(spark: SparkSession, folder: str, office=REPORT_OFFICE, year=REPORT_YEAR, scope=REPORT_SCOPE, log: str | None = None) -> DataFrame:
    """The conformed rows of one slice, as exported in the raw data table."""
    return _slice(spark, folder, office, year, scope, log).rows().drop("selected_office", "listed")


# ---------------------------------------------------------------- settings


def latest_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The newest saved settings row per office, year, type and service."""
    return cov.latest_settings(load_settings(spark, folder))


def settings_for_year(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Current saved settings of one year, keyed like the worksheet."""
    return cov.settings_for_year(load_settings(spark, folder), year)


def sample_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Required sample size of each saved service from its transaction count."""
    latest = cov.latest_settings(load_settings(spark, folder))
    return latest.select(*("office_name", "dashboard_year", "service_type", "service_name", "total_transaction"),
                         sample_size("total_transaction").alias("sample_size"))


def parse_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Saved shortfall remarks split into selected reasons and 'Other' text."""
    settings = read_table_with_position(spark, folder, "coverage_settings", "settings_pos")
    parsed = settings.select("settings_pos", parse_reasons("remarks").alias("_r"))
    return parsed.select("settings_pos", "_r.selected", "_r.other_text")


def serialize_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edited shortfall reasons joined back into saved and display form."""
    edits = read_table_with_position(spark, folder, "worksheet_edits", "edit_pos")
    return edits.where(F.col("reasons").isNotNull()).select(
        "edit_pos",
        serialize_reasons("reasons", "other_reason").alias("remarks"),
        display_reasons("reasons", "other_reason").alias("display"),
    )


def reporting_years(spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Years offered for reporting, newest first, with the default year marked.

    The default is the current year if offered, else the latest year with
    responses, else the first offered. At most 201 years exist (1900-2100),
    so the final ranking runs over a tiny table.
    """
    conformed = load_conformed(spark, folder)
    found = conformed.where(F.col("dashboard_year").isNotNull()).select("dashboard_year", F.lit(True).alias("_found"))
    required = spark.createDataFrame([(int(y), False) for y in DEFAULT.required_years], "dashboard_year int, _found boolean")
    years = found.unionByName(required).groupBy("dashboard_year").agg(F.max("_found").alias("_found"))
    everything = Window.partitionBy()
    default_year = F.coalesce(
        F.max(F.when(F.col("dashboard_year") == current_year, F.col("dashboard_year"))).over(everything),
        F.max(F.when(F.col("_found"), F.col("dashboard_year"))).over(everything),
        F.max("dashboard_year").over(everything),
    )
    return years.select(
        "dashboard_year",
        _ordinal([], F.col("dashboard_year").desc()).alias("ordinal"),
        (F.col("dashboard_year") == default_year).alias("is_default"),
    )
