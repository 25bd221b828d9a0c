"""Reports that go into detail: remarks and their words, trends, dimensions, charter answers, follow-up lists.

Like those of `servq.plans.jobs`, each takes (spark, folder). Unless stated
otherwise they cover the listed responses that have a reporting year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servq.config import ALL_OFFICES, CC1_OPTIONS, CC2_OPTIONS, CC3_OPTIONS, DEFAULT, LIKERT, NO_CLIENT, NOT_APPLICABLE, SCOPE_LISTED, SQD_TITLES
from servq.functions.fit import fitted_effects
from servq.functions.numbers import pct
from servq.functions.reasons import parse_reasons
from servq.functions.text import distinct_words, not_blank, trim_ws
from servq.operators import access, demographics as demo, scoring
from servq.operators.ranking import number_in_order
from servq.operators.slicing import filter_unlisted
from servq.operators.wording import with_expected_score
from servq.plans import jobs, summaries
from servq.plans.slices import Slices, Survey, load_survey
from servq.session import broadcast_if_small

YEAR_OFFICE = ["dashboard_year", "office"]
REMARK_COLUMNS = ["row_seq", "dashboard_year", "office", "service_name", "submitted_at", "transaction_date", "remarks"]


# ---------------------------------------------------------------- remarks


def newest_first(remarks: DataFrame, *group: str) -> DataFrame:
    """Remarks with their place in their group: by submission time, then transaction date, then log position."""
    order = [F.col("submitted_at").desc_nulls_last(), F.col("transaction_date").desc_nulls_last(), F.col("row_seq").asc()]
    return number_in_order(remarks.select(*REMARK_COLUMNS), group, order).drop("transaction_date")


def remarks_feed(spark: SparkSession, folder: str, service: str | None = None) -> DataFrame:
    """Non-blank remarks per year and office, newest first; of one service if it is named."""
    rows = jobs.listed_year_rows(spark, folder).where(not_blank("remarks"))
    return newest_first(rows if service is None else rows.where(F.col("service_name") == service), *YEAR_OFFICE)


def remarks_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank remarks per year, office and service, newest first."""
    return newest_first(jobs.listed_year_rows(spark, folder).where(not_blank("remarks")), *YEAR_OFFICE, "service_name")


def remark_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The words of clients' remarks with the submissions that use them and the score of their rows.

    A word is a run of letters, combining marks and digits of any script, in
    lower case. Rows are first added up per word and submission: however common
    a word, no key holds more than one submission's rows, and counting
    submissions needs no list of them.
    """
    rows = scoring.with_cell_counts(jobs.listed_year_rows(spark, folder).where(not_blank("remarks")))
    used = rows.select(*YEAR_OFFICE, "dashboard_response_id", "favourable", "scorable", F.explode(distinct_words("remarks")).alias("term"))
    cells = [F.sum(c).alias(c) for c in ("favourable", "scorable")]
    per_submission = used.groupBy(*YEAR_OFFICE, "term", "dashboard_response_id").agg(*cells)
    terms = per_submission.groupBy(*YEAR_OFFICE, "term").agg(F.count("dashboard_response_id").alias("submissions"), *cells)
    return terms.withColumn("score", F.when(F.col("scorable") > 0, pct("favourable", "scorable")))


def hidden_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Remarks by how far their row's score exceeds what their wording leads one to expect.

    Items left unanswered are stored as the best answer, so a complaint may stand
    beside full marks. Those come first in their year and office.
    """
    rows = scoring.with_cell_counts(jobs.listed_year_rows(spark, folder).where(not_blank("remarks"))).where("scorable > 0")
    scored = rows.select("row_seq", *YEAR_OFFICE, "service_name", "remarks", "dashboard_response_id", pct("favourable", "scorable").alias("row_score"))
    judged = with_expected_score(scored, "remarks", "row_score", "dashboard_response_id").drop("dashboard_response_id")
    gaps = judged.withColumn("gap", F.col("row_score") - F.col("expected_score"))
    return number_in_order(gaps, YEAR_OFFICE, [F.col("gap").desc_nulls_last(), F.col("row_seq").asc()])


# ---------------------------------------------------------------- scores and trends


def dimension_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Answer counts and score of each service-quality dimension per year and office."""
    items = F.posexplode(F.array(*DEFAULT.sqd_columns)).alias("number", "answer")
    # There are few different answers, so they are counted before any rule is applied.
    answers = jobs.listed_year_rows(spark, folder).select(*YEAR_OFFICE, items).groupBy(*YEAR_OFFICE, "number", "answer").agg(F.count(F.lit(1)).alias("n"))

    def total(test) -> F.Column:
        return F.sum(F.when(test, F.col("n")).otherwise(0))

    answer = F.col("answer")
    labels = dict(zip(("strongly_agree", "agree", "neither", "disagree", "strongly_disagree", "not_applicable"), LIKERT, strict=True))
    counts = answers.groupBy(*YEAR_OFFICE, "number").agg(
        *[total(answer == label).alias(name) for name, label in labels.items()],
        total(answer.isin(*DEFAULT.favourable)).alias("favourable"),
        total(not_blank("answer") & (answer != NOT_APPLICABLE)).alias("scorable"),
    )
    named = [F.get(F.array(*[F.lit(x) for x in names]), F.col("number")).alias(c) for c, names in (("item", DEFAULT.sqd_columns), ("dimension", SQD_TITLES))]
    return counts.select(*YEAR_OFFICE, *named, *labels, "favourable", "scorable", F.when(F.col("scorable") > 0, pct("favourable", "scorable")).alias("score"))


def charter_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions per answer to each charter question, per year and office, with their share.

    A submission answers once, with its first row. Shares are of all submissions
    for the first question, and of those that answered for the others.
    """
    firsts = demo.one_row_per_submission(jobs.listed_year_rows(spark, folder), YEAR_OFFICE, ["cc1", "cc2", "cc3"])
    questions = {"cc1": CC1_OPTIONS, "cc2": CC2_OPTIONS, "cc3": CC3_OPTIONS}
    counts = firsts.groupBy(*YEAR_OFFICE).agg(
        F.count(F.lit(1)).alias("base_cc1"), F.count("cc2").alias("base_cc2"), F.count("cc3").alias("base_cc3"),
        *[F.count_if(F.col(q) == text).alias(f"{q}_{i}") for q, options in questions.items() for i, text in enumerate(options, 1)],
    )
    rows = [
        F.struct(F.lit(q).alias("question"), F.lit(i).alias("option"), F.col(f"{q}_{i}").alias("submissions"), F.col(f"base_{q}").alias("base"))
        for q, options in questions.items()
        for i in range(1, len(options) + 1)
    ]
    return counts.select(*YEAR_OFFICE, F.inline(F.array(*rows))).withColumn("share", pct("submissions", "base")).drop("base")


def _worksheet_totals(survey: Survey, facts: DataFrame) -> DataFrame:
    """Transactions and services of each office's worksheet: dashboard_year, office, total_transactions, total_services."""
    years = sorted({*summaries.facts_years(facts), *DEFAULT.required_years})
    each = survey.codes.select("selected_office", F.col("selected_office").alias("selection"))
    totals = summaries.worksheet_totals(survey, None, each, [SCOPE_LISTED], years)
    return totals.drop("scope").withColumnRenamed("selection", "office")


def office_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Score, submissions and response rate per year and office, and their change from the calendar year before.

    A change is null if the office has no row for the year before, and where
    either year has nothing to measure (no scorable answer, no transactions).
    """
    survey = load_survey(spark, folder)
    facts = summaries.summary_facts(survey)
    responses = facts.where("listed").groupBy(*YEAR_OFFICE).agg(
        F.count_distinct("dashboard_response_id").alias("submissions"), F.sum("favourable").alias("favourable"), F.sum("scorable").alias("scorable")
    )
    rows = _worksheet_totals(survey, facts).join(responses, YEAR_OFFICE, "left").fillna(0, ["submissions", "favourable", "scorable"])
    rated = rows.select(
        *YEAR_OFFICE, "submissions",
        pct("favourable", "scorable").alias("score"), (F.col("scorable") > 0).alias("has_score"),
        F.when(F.col("total_transactions") > 0, pct("submissions", "total_transactions")).otherwise(0.0).alias("response_rate"),
        (F.col("total_transactions") > 0).alias("has_rate"),
    )
    # A range of years, not of rows: a missing year gives no value.
    last_year = Window.partitionBy("office").orderBy("dashboard_year").rangeBetween(-1, -1)

    def change(column: str, measured: str) -> F.Column:
        both = F.col(measured) & F.first(measured).over(last_year)
        return F.when(both, F.round(F.col(column) - F.first(column).over(last_year), 2))

    return rated.select(
        *YEAR_OFFICE,
        "score", change("score", "has_score").alias("score_change"),
        "submissions", (F.col("submissions") - F.first("submissions").over(last_year)).alias("submissions_change"),
        "response_rate", change("response_rate", "has_rate").alias("response_rate_change"),
    )


def transaction_weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each office's score with every service weighted by its reported transactions, beside the plain score."""
    survey = load_survey(spark, folder)
    slices = Slices(survey, SCOPE_LISTED, jobs.reporting_year_list(survey.conformed), codes=True)
    services = scoring.service_scores(jobs.listed_year_rows(spark, folder), ["dashboard_year"])
    w, s = slices.worksheet().alias("w"), services.alias("s")
    pairs = {"dashboard_year": "dashboard_year", "office": "office", "office_display_name": "office_display_name", "type": "service_type", "service_name": "service_name"}
    joined = w.join(s, [F.col(f"w.{a}").eqNullSafe(F.col(f"s.{b}")) for a, b in pairs.items()], "left")
    weight = F.when((F.col("s.scorable") > 0) & (F.col("w.total_transaction") > 0), F.col("w.total_transaction"))
    rows = joined.select("w.dashboard_year", F.col("w.selected_office").alias("office"), weight.alias("weight"), (100 * F.col("s.favourable") / F.nullif("s.scorable", F.lit(0))).alias("own"))
    scores = rows.groupBy(*YEAR_OFFICE).agg(
        F.round(F.sum(F.col("own") * F.col("weight")) / F.sum("weight"), 2).alias("weighted_score"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("scored_transactions")
    )
    plain = services.groupBy(*YEAR_OFFICE).agg(F.sum("favourable").alias("f"), F.sum("scorable").alias("n"))
    plain = plain.select(*YEAR_OFFICE, F.when(F.col("n") > 0, pct("f", "n")).alias("score"))
    return scores.join(plain, YEAR_OFFICE, "left").select(*YEAR_OFFICE, "weighted_score", "score", "scored_transactions")


def satisfaction_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How far overall satisfaction rises with one step on each dimension, the others being equal.

    Answers count 5 (strongly agree) to 1. The fit needs only sums of products,
    which Spark adds up per year and office; each group's eight equations are
    then solved exactly. Effects are null where the answers do not determine them.
    """
    steps = {label: 5 - i for i, label in enumerate(LIKERT[:5])}
    values = F.create_map(*[F.lit(x) for pair in steps.items() for x in pair])
    rows = jobs.listed_year_rows(spark, folder).select(*YEAR_OFFICE, *[values[F.col(c)].cast("long").alias(c) for c in DEFAULT.sqd_columns])
    used = F.greatest(*[F.col(c).isNull() for c in DEFAULT.sqd_columns]) == F.lit(False)
    terms = [F.lit(1), *[F.col(c) for c in DEFAULT.sqd_columns]]
    products = [F.coalesce(F.sum(F.when(used, a * b)), F.lit(0)) for i, a in enumerate(terms) for b in terms[i:]]
    sums = rows.groupBy(*YEAR_OFFICE).agg(F.array(*products).alias("sums"))
    fitted = sums.select(*YEAR_OFFICE, F.col("sums")[0].alias("answers"), fitted_effects("sums").alias("effects"))
    items = F.array(*[F.struct(F.lit(i - 1).alias("at"), F.lit(f"sqd_{i}").alias("item"), F.lit(SQD_TITLES[i]).alias("dimension")) for i in range(1, 9)])
    return fitted.select("*", F.inline(items)).select(*YEAR_OFFICE, "item", "dimension", "answers", F.round(F.get("effects", F.col("at")), 4).alias("effect"))


# ---------------------------------------------------------------- follow-up lists


def _worksheets(spark: SparkSession, folder: str) -> DataFrame:
    """The worksheet of all offices in every reporting year, with the coverage as it was saved."""
    survey = load_survey(spark, folder)
    return Slices(survey, SCOPE_LISTED, jobs.reporting_year_list(survey.conformed), office=ALL_OFFICES).worksheet()


def participation_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Services with fewer responses than their required sample, and the reasons on record."""
    short = _worksheets(spark, folder).where("response_count < sample_size")
    return short.select(
        "dashboard_year", "office", "office_display_name", "type", "service_name", "total_transaction", "sample_size", "response_count",
        (F.col("sample_size") - F.col("response_count")).cast("long").alias("missing_responses"),
        parse_reasons("remarks").alias("_r"),
    ).select("*", F.col("_r.selected").alias("reasons"), F.col("_r.other_text").alias("other_reason")).drop("_r")


def coverage_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Services whose saved coverage or transactions contradict the responses received; one row per conflict."""
    none = F.col("saved_coverage") == NO_CLIENT
    answered, busy = F.col("response_count") > 0, F.col("total_transaction") > 0
    conflicts = {
        "no client, but responses": none & answered,
        "no client, but transactions": none & busy,
        "responses, but no transactions": answered & ~busy,
        "more responses than transactions": busy & (F.col("total_transaction") < F.col("response_count")),
    }
    found = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in conflicts.items()]), lambda x: x.isNotNull())
    return _worksheets(spark, folder).select(
        "dashboard_year", "office", "office_display_name", "type", "service_name", F.explode(found).alias("conflict"), "saved_coverage", "total_transaction", "response_count"
    )


def user_office_choices(spark: SparkSession, folder: str) -> DataFrame:
    """The offices each user may pick for a report, in picker order; 'All' comes first for users who may see all."""
    offices = jobs.office_directory(spark, folder).select("office", "label")
    scopes = access.user_scopes(jobs.resolve_grants(spark, folder))
    everything = scopes.where(F.col("selected_office") == ALL_OFFICES).select("username")
    all_label = everything.select("username", F.lit(ALL_OFFICES).alias("office"), F.lit(access.ALL_LABEL).alias("label"), F.lit(0).alias("_last"))
    # A user who may see all picks from every office; each office carries 'All' as a second name.
    names = offices.withColumn("selected_office", F.explode(F.array("office", F.lit(ALL_OFFICES))))
    single = scopes.join(names, "selected_office").select("username", "office", "label", F.lit(1).alias("_last"))
    order = Window.partitionBy("username").orderBy("_last", "label", "office")
    return all_label.unionByName(single).distinct().withColumn("ordinal", F.row_number().over(order)).drop("_last")


def write_in_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The listed service that each typed one resembles most, with the number of edits between them.

    Case, padding and runs of white space do not count as edits. Typed services
    are counted first, then compared with the few services of their office.
    """
    survey = load_survey(spark, folder)
    typed = filter_unlisted(survey.conformed, survey.catalog, keys=survey.keys).where(F.col("service_name").isNotNull())
    counts = access.with_catalog_office(typed, survey.catalog).groupBy("office", "service_name").agg(F.count(F.lit(1)).alias("response_rows"))
    listed = survey.catalog.where(F.col("type").isNotNull()).select("office", trim_ws("services").alias("suggestion")).distinct()

    def plain(text: str) -> F.Column:
        return F.regexp_replace(F.lower(trim_ws(text)), r"\s+", " ")

    best = F.min(F.when(F.col("suggestion").isNotNull(), F.struct(F.levenshtein(plain("service_name"), plain("suggestion")).alias("distance"), "suggestion"))).alias("_b")
    nearest = counts.join(broadcast_if_small(listed), "office", "left").groupBy("office", "service_name", "response_rows").agg(best)
    return nearest.select("office", "service_name", "response_rows", "_b.suggestion", "_b.distance")
