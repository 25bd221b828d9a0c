"""Form intake: expand, validate and explode submitted forms into response rows.

A form (one row of `survey_forms`) names an office, a service type, the ticked
services (possibly 'Other/s' with typed services), the charter answers and a
list of nine item answers per final service. Accepted forms become one
response row per final service; rejected ones carry the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import DEFAULT, WRITE_IN_CHOICE, Questionnaire
from servq.functions.dates import FIRST_YEAR, LAST_YEAR
from servq.functions.text import WHITESPACE, blank_to_null, is_blank, trim_ws
from servq.session import broadcast_if_small

ITEMS = 9


def unique_forms(forms: DataFrame) -> DataFrame:
    """One row per submission_key (redelivered forms are exact copies)."""
    return forms.dropDuplicates(["submission_key"])


def final_services(services: str = "services", other: str = "service_other") -> F.Column:
    """Ticked services with 'Other/s' replaced by the typed ones, repeats removed.

    Typed services are split on ';' or ',', trimmed and blanks dropped; they are
    only read when 'Other/s' is ticked. First occurrences are kept.
    """
    ticked = F.coalesce(F.col(services), F.array().cast("array<string>"))
    typed = F.filter(
        F.transform(F.split(F.coalesce(F.col(other), F.lit("")), "[;,]"), lambda s: F.btrim(s, F.lit(WHITESPACE))),
        lambda s: s != "",
    )
    chosen = F.when(
        F.array_contains(ticked, WRITE_IN_CHOICE),
        F.concat(F.array_remove(ticked, WRITE_IN_CHOICE), typed),
    ).otherwise(ticked)
    return F.array_distinct(chosen)


def expand_service_selection(forms: DataFrame) -> DataFrame:
    return forms.withColumn("final_services", final_services())


def reject_reason(q: Questionnaire = DEFAULT) -> F.Column:
    """The first validation rule a form breaks, null for a valid form."""
    unaware = F.coalesce(F.col("cc1").startswith(q.unaware_prefix), F.lit(False))
    ticked = F.col("services")
    has_other = F.coalesce(F.array_contains(ticked, WRITE_IN_CHOICE), F.lit(False))
    empty_item = F.exists(
        F.coalesce(F.col("ratings"), F.array().cast("array<array<string>>")),
        lambda r: F.coalesce(F.exists(r, lambda x: x == ""), F.lit(False)),
    )
    return (
        F.when(is_blank("cc1"), F.lit("cc1"))
        .when(is_blank("cc2") & ~unaware, F.lit("cc2"))
        .when(is_blank("cc3") & ~unaware, F.lit("cc3"))
        .when(F.col("transaction_date").isNull(), F.lit("transaction_date"))
        .when(is_blank("office"), F.lit("office"))
        .when(is_blank("service_type"), F.lit("service_type"))
        .when(ticked.isNull() | (F.size(ticked) == 0), F.lit("services"))
        .when(has_other & is_blank("service_other"), F.lit("service_other"))
        .when(F.size(final_services()) == 0, F.lit("no_service"))
        .when(empty_item, F.lit("ratings"))
    )


def validate_forms(forms: DataFrame, q: Questionnaire = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(accepted forms, rejected (submission_key, reject_reason))."""
    checked = forms.withColumn("reject_reason", reject_reason(q))
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull()).select("submission_key", "reject_reason")
    return accepted, rejected


def apply_skip_logic(df: DataFrame, q: Questionnaire = DEFAULT) -> DataFrame:
    """Null cc2 and cc3 of respondents unaware of the charter (cc1 option 4)."""
    unaware = F.coalesce(F.col("cc1").startswith(q.unaware_prefix), F.lit(False))
    return df.withColumn("cc2", F.when(~unaware, F.col("cc2"))).withColumn(
        "cc3", F.when(~unaware, F.col("cc3"))
    )


def filled_items(position: F.Column, copy_overall: bool = False, q: Questionnaire = DEFAULT) -> F.Column:
    """The nine answers of the service at 1-based `position`, unanswered ones defaulted."""
    answers = F.get(F.col("ratings"), position - 1)

    def item(j: int) -> F.Column:
        value = F.get(answers, F.lit(j))
        if copy_overall and j > 0:
            value = F.coalesce(value, F.get(answers, F.lit(0)))
        return F.coalesce(value, F.lit(q.default_answer))

    return F.array(*[item(j) for j in range(ITEMS)])


def explode_services(forms: DataFrame) -> DataFrame:
    """One row per (form, final service) with its 1-based `position`."""
    return forms.select(
        "*", F.posexplode(final_services()).alias("_pos0", "service_name")
    ).withColumn("position", (F.col("_pos0") + 1).cast("int")).drop("_pos0")


def fill_ratings(forms: DataFrame, copy_overall: bool = False, q: Questionnaire = DEFAULT) -> DataFrame:
    exploded = explode_services(forms)
    return exploded.select("submission_key", "position", filled_items(F.col("position"), copy_overall, q).alias("items"))


def first_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Per (code, type, trimmed service): sequence numbers of the first catalog row."""
    first = F.min(F.struct("catalog_pos", "seq_office", "seq_services"))
    return (
        catalog.where(F.col("office").isNotNull())
        .groupBy(
            F.col("office").alias("_k_office"),
            F.col("type").alias("_k_type"),
            trim_ws("services").alias("_k_service"),
        )
        .agg(first.alias("_first"))
        .select("_k_office", "_k_type", "_k_service", "_first.seq_office", "_first.seq_services")
    )


def attach_catalog_keys(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds seq_office, seq_services and office_code to expanded form rows.

    Matched on the form's office, service type and trimmed service, exactly;
    without a match the sequences are null and the code is the form's office.
    """
    keys = broadcast_if_small(first_catalog_keys(catalog))
    cond = [
        F.col("office") == keys["_k_office"],
        F.col("service_type") == keys["_k_type"],
        trim_ws("service_name") == keys["_k_service"],
    ]
    return (
        rows.join(keys, cond, "left")
        .withColumn("office_code", F.col("office"))
        .drop("_k_office", "_k_type", "_k_service")
    )


def office_aliases(catalog: DataFrame) -> DataFrame:
    """(alias, resolved_name, resolved_display): each code, name and display name
    mapped to the first catalog row carrying it, ordered by display name, type,
    service, then catalog position."""
    # Catalog order puts missing values last, as a sorted listing does.
    order = F.struct(
        F.col("office_display_name").isNull(), F.col("office_display_name"),
        F.col("type").isNull(), F.col("type"),
        F.col("services").isNull(), F.col("services"),
        F.col("catalog_pos"),
    )
    refs = catalog.select(
        order.alias("_order"),
        "office",
        "office_name",
        "office_display_name",
        F.explode(F.array_distinct(F.array("office", "office_name", "office_display_name"))).alias("alias"),
    ).where(F.col("alias").isNotNull())
    first = refs.groupBy("alias").agg(
        F.min(F.struct("_order", "office", "office_name", "office_display_name")).alias("_f")
    )
    name = F.coalesce(F.col("_f.office_name"), F.col("_f.office"), F.col("alias"))
    return first.select(
        "alias",
        name.alias("resolved_name"),
        F.coalesce(F.col("_f.office_display_name"), name).alias("resolved_display"),
    )


def resolve_offices(df: DataFrame, catalog: DataFrame, reference: F.Column) -> DataFrame:
    """Adds `reference`, `resolved_name` and `resolved_display` (unmatched pass through)."""
    aliases = broadcast_if_small(office_aliases(catalog))
    with_ref = df.withColumn("reference", reference)
    joined = with_ref.join(aliases, with_ref["reference"] == aliases["alias"], "left")
    return (
        joined.withColumn("resolved_name", F.coalesce("resolved_name", "reference"))
        .withColumn("resolved_display", F.coalesce("resolved_display", "reference"))
        .drop("alias")
    )


def form_rows(accepted: DataFrame, catalog: DataFrame, q: Questionnaire = DEFAULT) -> DataFrame:
    """Response-log rows of accepted forms, one per final service (without row_seq)."""
    exploded = explode_services(accepted)
    with_keys = attach_catalog_keys(exploded, catalog)
    resolved = resolve_offices(with_keys, catalog, F.col("office"))
    group_id = F.concat(
        F.lit("CSM-"), F.date_format("submitted_at", "yyyyMMddHHmmss"), F.lit("-"), F.col("submission_key")
    )
    items = filled_items(F.col("position"), q=q)
    skipped = apply_skip_logic(resolved, q)
    return skipped.select(
        F.concat(group_id, F.lit("-"), F.format_string("%02d", F.col("position"))).alias("submission_id"),
        group_id.alias("submission_group_id"),
        F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ss").alias("submitted_at"),
        F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
        blank_to_null(trim_ws("name")).alias("name"),
        blank_to_null(trim_ws("email")).alias("email"),
        "age_group",
        "sex",
        "region",
        "client_type",
        "seq_office",
        "office_code",
        F.col("resolved_name").alias("office_name"),
        F.col("resolved_display").alias("office_display_name"),
        "service_type",
        "seq_services",
        "service_name",
        F.array_join(final_services(), "; ").alias("selected_services_all"),
        "cc1",
        "cc2",
        "cc3",
        *[items[j].alias(f"sqd_{j}") for j in range(ITEMS)],
        blank_to_null(trim_ws("remarks")).alias("remarks"),
        "submission_key",
        "position",
        F.when(F.year("transaction_date").between(FIRST_YEAR, LAST_YEAR), F.year("transaction_date")).alias("dashboard_year"),
    )


def ingest_forms(forms: DataFrame, catalog: DataFrame, q: Questionnaire = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(response rows of accepted forms, rejected forms) for a batch of forms.

    Each submission_key is taken once. Rows carry `dashboard_year` for the
    partitioned log; row_seq is left to the sink.
    """
    accepted, rejected = validate_forms(unique_forms(forms), q)
    return form_rows(accepted, catalog, q), rejected
