"""Reports for one slice or for every (year, office) slice in a single pass.

A slice is an (office, year, scope) selection. Instead of recomputing each
slice, fact rows are tagged with the `selected_office` values they belong to
(a row belongs to office X when its code, name or display name equals X, and
to 'All' always) and every report groups by `(dashboard_year,
selected_office)`. The same code serves the single-slice reports: they tag
with one selection and one year, then drop the slice columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servq.config import (
    ALL_OFFICES,
    DEFAULT,
    SCOPE_ALL,
    SCOPE_LISTED,
    SUMMARY_METRICS,
    Questionnaire,
)
from servq.functions.numbers import pct_sql
from servq.functions.ratings import rating, score_text
from servq.operators import coverage as cov
from servq.operators.demographics import demographic_counts, one_row_per_submission, recode_demographics
from servq.operators.scoring import count_outstanding, service_scores, slice_aggregates
from servq.operators.slicing import filter_office, listed_keys, selects_everything, with_listed_flag
from servq.session import small_table
from servq.sources.catalog import conform_catalog
from servq.sources.responses import CONFORMED_SCHEMA, LOG_SCHEMA, conform_response_log
from servq.sources.settings import read_settings
from servq.sources.tables import read_log, read_table_with_position, table_path

BY = ("dashboard_year", "selected_office")
OFFICE_REFS = ("office", "office_name", "office_display_name")


@dataclass
class Survey:
    """The inputs every report reads, with the catalog's small lookup tables.

    `keys` (listed office/service pairs) and `codes` (office codes) are
    computed once from the size-checked catalog and broadcast wherever used.
    """

    conformed: DataFrame
    catalog: DataFrame
    settings: DataFrame
    keys: DataFrame | None = None
    codes: DataFrame | None = None

    def __post_init__(self):
        if self.keys is None:
            self.keys = small_table(listed_keys(self.catalog))
        if self.codes is None:
            self.codes = small_table(office_codes(self.catalog))


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed catalog, computed once (it is a small, size-checked dimension)."""
    return small_table(conform_catalog(read_table_with_position(spark, folder, "service_catalog")))


def load_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_settings(read_table_with_position(spark, folder, "coverage_settings"))


def load_conformed(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """The conformed rows of both logs; a log that does not exist yet has none.

    `log` names a stored conformed log, partitioned by reporting year. Reports
    of some years then read only those years, and parse no dates.
    """
    if log is not None:
        return spark.read.schema(CONFORMED_SCHEMA).parquet(log)
    logs = [read_log(spark, table_path(folder, name), LOG_SCHEMA) for name in ("survey_responses", "legacy_responses")]
    return conform_response_log(*logs)


def load_survey(spark: SparkSession, folder: str, log: str | None = None) -> Survey:
    return Survey(load_conformed(spark, folder, log), load_catalog(spark, folder), load_settings(spark, folder))


def reporting_year_list(conformed: DataFrame, q: Questionnaire = DEFAULT) -> list[int]:
    """Years offered for reporting: the required ones plus every year with responses.

    Years are range-checked to 1900-2100, so this list has at most 201 values.
    """
    found = [r[0] for r in conformed.where(F.col("dashboard_year").isNotNull())
             .select("dashboard_year").distinct().collect()]
    return sorted(set(found) | set(q.required_years), reverse=True)


def office_codes(catalog: DataFrame) -> DataFrame:
    """Every non-null catalog office code, as `selected_office`."""
    return catalog.where(F.col("office").isNotNull()).select(F.col("office").alias("selected_office")).distinct()


def tag_offices(
    df: DataFrame,
    office: str | None = None,
    codes: DataFrame | None = None,
    include_all: bool = False,
) -> DataFrame:
    """Adds `selected_office`: one copy of each row per selection it belongs to.

    `office` is one selection (null, blank or 'All' select everything); `codes`
    is a small, size-checked table of selections matched exactly against the
    row's code, name or display name through a broadcast equi-join (no OR
    join); `include_all`
    adds every row under 'All'.
    """
    parts = []
    if office is not None or (codes is None and not include_all):
        if selects_everything(office):
            parts.append(df.withColumn("selected_office", F.lit(ALL_OFFICES)))
        else:
            parts.append(filter_office(df, office).withColumn("selected_office", F.lit(office)))
    if codes is not None:
        refs = F.array_distinct(F.array(*[F.col(c) for c in OFFICE_REFS]))
        exploded = df.withColumn("selected_office", F.explode(refs))
        parts.append(exploded.join(codes.select("selected_office").distinct(), "selected_office"))
    if include_all:
        parts.append(df.withColumn("selected_office", F.lit(ALL_OFFICES)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _years_column(years: Sequence[int]):
    return F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("dashboard_year")


class Slices:
    """Reports over a set of slices sharing one scope.

    `office`/`codes`/`include_all` choose the selections (see `tag_offices`),
    `years` the reporting years. Every method returns one row per slice (or per
    slice and service), keyed by `BY`.
    """

    def __init__(
        self,
        survey: Survey,
        scope: str = SCOPE_LISTED,
        years: Sequence[int] = (),
        office: str | None = None,
        codes: bool = False,
        include_all: bool = False,
        q: Questionnaire = DEFAULT,
        match_type: bool = False,
        name_fallback: bool = False,
    ):
        """`match_type` and `name_fallback` switch the listed test to also compare
        the service type, and to match rows without a code by office name."""
        self.survey = survey
        self.match_type = match_type
        self.name_fallback = name_fallback
        self.scope = scope
        self.years = [int(y) for y in years]
        self.office = office
        self.codes = survey.codes if codes else None
        self.include_all = include_all
        self.q = q

    def _tag(self, df: DataFrame) -> DataFrame:
        return tag_offices(df, self.office, self.codes, self.include_all)

    def flagged_rows(self) -> DataFrame:
        """Conformed rows of the chosen years with a `listed` flag, tagged by selection.

        Built once per instance; every report of these slices reuses the plan.
        """
        if getattr(self, "_flagged", None) is None:
            self._flagged = self._build_flagged_rows()
        return self._flagged

    def _build_flagged_rows(self) -> DataFrame:
        rows = self.survey.conformed.where(F.col("dashboard_year").isin(*self.years))
        if self.match_type or self.name_fallback:
            keys = small_table(listed_keys(self.survey.catalog, self.match_type, self.name_fallback))
            flagged = with_listed_flag(rows, self.survey.catalog, keys, self.match_type, self.name_fallback)
        else:
            flagged = with_listed_flag(rows, self.survey.catalog, self.survey.keys)
        return self._tag(flagged)

    def rows(self) -> DataFrame:
        """The slice rows: listed rows unless the scope is all services."""
        rows = self.flagged_rows()
        return rows if self.scope == SCOPE_ALL else rows.where(F.col("listed"))

    def universe(self) -> DataFrame:
        """Services each slice's worksheet covers."""
        catalog_part = (
            self._tag(self.survey.catalog)
            .select("selected_office", "office", "office_display_name", "type", F.col("services").alias("service_name"))
            .distinct()
            .select("*", _years_column(self.years))
        )
        if self.scope != SCOPE_ALL:
            return catalog_part
        write_ins = cov.write_in_universe(self.flagged_rows().where(~F.col("listed")), BY)
        return catalog_part.select(*BY, "office", "office_display_name", "type", "service_name").unionByName(
            write_ins
        ).distinct()

    def worksheet(self, rows: DataFrame | None = None) -> DataFrame:
        """The coverage worksheet of every slice."""
        rows = self.rows() if rows is None else rows
        counts = rows.groupBy(*BY, "office_display_name", "service_type", "service_name").agg(
            F.count(F.lit(1)).alias("response_count")
        )
        settings = cov.settings_by_year(self.survey.settings.where(F.col("dashboard_year").isin(*self.years)), earlier_row=True)
        return cov.coverage_worksheet(self.universe(), settings, counts, BY, ["dashboard_year"])

    def scorecard(self, worksheet: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
        """Each worksheet service rated by the score of its slice rows, in report order."""
        rows = self.rows() if rows is None else rows
        worksheet = self.worksheet(rows) if worksheet is None else worksheet
        keys = worksheet.select(*BY, "office", "office_display_name", "type", "service_name").distinct()
        scores = service_scores(rows, BY, self.q)
        k, s = keys.alias("k"), scores.alias("s")
        on = [F.col(f"k.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*BY, "office", "office_display_name", "service_name")]
        on.append(F.col("k.type").eqNullSafe(F.col("s.service_type")))
        joined = k.join(s, on, "left").select("k.*", F.col("s.score").alias("score_pct"))
        order = Window.partitionBy(*BY).orderBy(
            F.col("office_display_name").asc_nulls_last(),
            F.col("score_pct").isNull().asc(),
            F.col("score_pct").desc_nulls_last(),
            F.col("type").asc_nulls_last(),
            F.col("service_name").asc_nulls_last(),
            F.col("office").asc_nulls_last(),
        )
        return (
            joined.withColumn("score_text", score_text("score_pct"))
            .withColumn("rating", rating("score_pct"))
            .withColumn("ordinal", F.row_number().over(order))
        )

    def insights(self, worksheet: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
        """Worksheet rows with response rate, sample gap, score and rating."""
        rows = self.rows() if rows is None else rows
        worksheet = self.worksheet(rows) if worksheet is None else worksheet
        card = self.scorecard(worksheet, rows).select(
            *BY, "office", "office_display_name", "type", "service_name", "score_pct", "rating"
        )
        order = Window.partitionBy(*BY).orderBy(
            *[F.col(c).asc_nulls_last() for c in ("office_display_name", "type", "service_name", "office")]
        )
        # Rows may lack an office code or a type, so keys are compared null-safe.
        w, c = worksheet.alias("w"), card.alias("c")
        on = [F.col(f"w.{k}").eqNullSafe(F.col(f"c.{k}")) for k in (*BY, "office", "office_display_name", "type", "service_name")]
        return (
            w.join(c, on, "left").select("w.*", "c.score_pct", "c.rating")
            .withColumn("response_rate", cov.response_rate("response_count", "total_transaction"))
            .withColumn("sample_gap", cov.sample_gap("response_count", "total_transaction", "sample_size"))
            .withColumn("ordinal", F.row_number().over(order))
        )

    def summary(self, rows: DataFrame | None = None, worksheet: DataFrame | None = None) -> DataFrame:
        """The nine headline metrics of every slice: (BY, ordinal, metric, value)."""
        rows = self.rows() if rows is None else rows
        worksheet = self.worksheet(rows) if worksheet is None else worksheet
        totals = cov.worksheet_totals(worksheet, BY)
        aggs = slice_aggregates(rows, BY, self.q)
        outstanding = count_outstanding(service_scores(rows, BY, self.q), BY)
        return summary_rows(totals.join(aggs, list(BY), "left").join(outstanding, list(BY), "left"), BY)

    def demographics(self, rows: DataFrame | None = None, variables=None) -> DataFrame:
        rows = self.rows() if rows is None else rows
        firsts = one_row_per_submission(rows, BY, ["service_type", "age_group", "sex", "region", "client_type"])
        recoded = recode_demographics(firsts)
        if variables is None:
            return demographic_counts(recoded, BY, q=self.q)
        return demographic_counts(recoded, BY, variables, self.q)


def summary_rows(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot per-slice counts into the nine ordered (metric, value) rows.

    `stats` holds total_transactions, total_services and the counts of
    `slice_aggregates` and `count_outstanding` (null for an empty slice).
    """
    z = {c: f"coalesce({c}, 0)" for c in (
        "submissions", "aware", "cc2_favourable", "cc2_answered", "cc3_favourable",
        "cc3_answered", "favourable", "scorable", "outstanding",
    )}
    transactions = "coalesce(total_transactions, 0.0)"
    values = [
        z["submissions"],
        transactions,
        f"CASE WHEN {transactions} <= 0 THEN 0.0 ELSE {pct_sql(z['submissions'], transactions)} END",
        pct_sql(z["aware"], z["submissions"]),
        pct_sql(z["cc2_favourable"], z["cc2_answered"]),
        pct_sql(z["cc3_favourable"], z["cc3_answered"]),
        pct_sql(z["favourable"], z["scorable"]),
        z["outstanding"],
        "coalesce(total_services, 0)",
    ]
    rows = ", ".join(
        f"named_struct('ordinal', {i}, 'metric', '{name}', 'value', CAST({v} AS DOUBLE))"
        for i, (name, v) in enumerate(zip(SUMMARY_METRICS, values), start=1)
    )
    return stats.selectExpr(*by, f"explode(array({rows})) AS _m").select(*by, "_m.ordinal", "_m.metric", "_m.value")


def single(df: DataFrame) -> DataFrame:
    """Drop the slice columns of a single-slice result."""
    return df.drop(*BY)


def one_slice(
    survey: Survey, office: str | None, year: int, scope: str, q: Questionnaire = DEFAULT, **options
) -> Slices:
    """Slices holding the single (office, year, scope) slice; options as for `Slices`."""
    return Slices(survey, scope=scope, years=[year], office=office if office is not None else ALL_OFFICES, q=q, **options)
