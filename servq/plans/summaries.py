"""Headline metrics of many selections of offices at once, from one reading of the logs.

A selection is a named set of offices: one office, all of them, or those a user
may see. A response row belongs to a selection that holds its office's code,
name or display name, or 'All'. The log is reduced once to the few columns the
metrics need. Two small tables follow from those:

- counts per service, which add up to every metric but one;
- submissions, grouped by the set of offices they touch. A selection's distinct
  submissions are those of all groups that touch one of its offices.

Selections are applied to these two tables only, so the log is never copied
for them, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import ALL_OFFICES, OUTSTANDING_MIN, SCOPE_ALL, SCOPE_LISTED, SERVICE_KEY
from servq.functions.numbers import pct
from servq.operators import coverage as cov
from servq.operators.scoring import ANSWER_COUNTS, with_answer_counts
from servq.operators.slicing import with_listed_flag
from servq.plans.slices import OFFICE_REFS, Survey, summary_rows
from servq.session import broadcast_if_small, stored

SLICE = ("scope", "dashboard_year", "selection")
SERVICE = ("office", "office_display_name", "type", "service_name")


def summary_facts(survey: Survey, years: Sequence[int] | None = None) -> DataFrame:
    """The log's rows with a reporting year (or of `years`), reduced to what the metrics need, and written once."""
    rows = survey.conformed.where(F.col("dashboard_year").isNotNull() if years is None else F.col("dashboard_year").isin(*years))
    flagged = with_answer_counts(with_listed_flag(rows, survey.catalog, survey.keys))
    columns = ["dashboard_year", *OFFICE_REFS, "service_type", "service_name", "listed", "dashboard_response_id", *ANSWER_COUNTS]
    return stored(flagged.select(*columns), "summary-facts")


def in_selections(df: DataFrame, selections: DataFrame, references, key: Sequence[str]) -> DataFrame:
    """One copy of each row per selection that holds one of its office references; `key` tells rows apart."""
    offices = df.withColumn("selected_office", F.explode(references)).join(broadcast_if_small(selections), "selected_office")
    return offices.drop("selected_office").dropDuplicates([*key, "selection"])


def office_references():
    """What a row may be selected by: its code, name and display name, and 'All'."""
    return F.array_distinct(F.array(*[F.col(c) for c in OFFICE_REFS], F.lit(ALL_OFFICES)))


def in_scopes(df: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """One copy of each row per scope: unlisted services are only in the scope of all services."""
    wanted = F.array(*[F.lit(s) for s in scopes])
    return df.withColumn("scope", F.explode(F.filter(wanted, lambda s: F.col("listed") | (s == SCOPE_ALL))))


def submissions(facts: DataFrame, selections: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """Distinct submissions of each slice."""
    offices = F.array_sort(F.collect_set(F.struct(F.array(*OFFICE_REFS, F.lit(ALL_OFFICES)).alias("names"), "listed")))
    touched = facts.where(F.col("dashboard_response_id").isNotNull()).groupBy("dashboard_year", "dashboard_response_id").agg(offices.alias("touched"))
    groups = touched.groupBy("dashboard_year", "touched").agg(F.count(F.lit(1)).alias("n"))
    by_scope = groups.withColumn("scope", F.explode(F.array(*[F.lit(s) for s in scopes])))
    seen = F.filter("touched", lambda t: t["listed"] | (F.col("scope") == SCOPE_ALL))
    names = F.array_distinct(F.flatten(F.transform(seen, lambda t: t["names"])))
    return in_selections(by_scope, selections, names, ["scope", "dashboard_year", "touched"]).groupBy(*SLICE).agg(F.sum("n").alias("submissions"))


def worksheet_totals(survey: Survey, services: DataFrame | None, selections: DataFrame, scopes: Sequence[str], years: Sequence[int]) -> DataFrame:
    """Reported transactions and number of services of each slice's worksheet.

    The worksheet holds the catalog's services in every year and, in the scope
    of all services, what respondents wrote in that year; only that needs
    `services`, the counts per service.
    """
    references = [*OFFICE_REFS, "type", "service_name"]
    catalog = survey.catalog.withColumn("service_name", F.col("services")).select(*references).distinct()
    listed = catalog.select("*", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("dashboard_year"), F.lit(True).alias("listed"))
    if services is not None:
        written = services.where(~F.col("listed")).select(*OFFICE_REFS, F.col("service_type").alias("type"), "service_name", "dashboard_year", "listed")
        listed = listed.unionByName(written)
    every = in_scopes(listed, scopes)
    universe = in_selections(every, selections, office_references(), ["scope", "dashboard_year", *SERVICE])
    settings = cov.settings_by_year(survey.settings.where(F.col("dashboard_year").isin(*years)), earlier_row=True)
    u, s = universe.alias("u"), settings.alias("s")
    on = [F.col(f"u.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("dashboard_year", "office_display_name", "type", "service_name")]
    joined = u.join(s, on, "left").select(*[f"u.{c}" for c in SLICE], F.coalesce("s.total_transaction", F.lit(0.0)).alias("total_transaction"))
    return joined.groupBy(*SLICE).agg(F.sum("total_transaction").alias("total_transactions"), F.count(F.lit(1)).alias("total_services"))


def selection_summaries(survey: Survey, facts: DataFrame, selections: DataFrame, scopes: Sequence[str], years: Sequence[int]) -> DataFrame:
    """The nine headline metrics per scope, year and selection: SLICE, ordinal, metric, value.

    `selections` has selection and selected_office, one row for each office a
    selection holds ('All' holds every row). Slices without responses have
    zeros; a selection without any service on its worksheet has no rows.
    """
    key = ["dashboard_year", *OFFICE_REFS, "service_type", "service_name", "listed"]
    services = stored(facts.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ANSWER_COUNTS]), "summary-services")
    chosen = in_selections(in_scopes(services, scopes), selections, office_references(), ["scope", *key])
    scored = chosen.groupBy(*SLICE, *SERVICE_KEY).agg(*[F.sum(c).alias(c) for c in ANSWER_COUNTS])
    outstanding = F.count_if((F.col("scorable") > 0) & (pct("favourable", "scorable") >= OUTSTANDING_MIN))
    counts = scored.groupBy(*SLICE).agg(*[F.sum(c).alias(c) for c in ANSWER_COUNTS], outstanding.alias("outstanding"))
    totals = worksheet_totals(survey, services, selections, scopes, years)
    stats = totals.join(counts, list(SLICE), "left").join(submissions(facts, selections, scopes), list(SLICE), "left")
    return summary_rows(stats, SLICE)


def facts_years(facts: DataFrame) -> list[int]:
    """Years with responses; at most 201, as reporting years run from 1900 to 2100."""
    return [r[0] for r in facts.select("dashboard_year").distinct().collect()]


BOTH_SCOPES = (SCOPE_LISTED, SCOPE_ALL)
