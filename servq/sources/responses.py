"""The response log: current layout, legacy layout and the import template.

Every layout is brought to the current 31-column layout plus `row_seq`, the
row's position in its log. `conform_response_log` then adds the columns every
report keys on: `office` (the code), `dashboard_year` and
`dashboard_response_id`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from servq.config import RESPONSE_COLUMNS
from servq.functions.dates import with_reporting_year
from servq.functions.text import blank_to_null

# Legacy headers and the current columns they stand for.
LEGACY_RENAMES = {"office": "office_code", "type": "service_type", "services": "service_name"}

LOG_COLUMNS = RESPONSE_COLUMNS + ("row_seq",)

# A response log's columns: all text but the row's position.
LOG_SCHEMA = ", ".join(f"{c} string" for c in RESPONSE_COLUMNS) + ", row_seq long"

# The columns of a conformed log; a stored one may have no files to read them from.
CONFORMED_SCHEMA = (
    ", ".join(f"{c} string" for c in RESPONSE_COLUMNS if c not in ("office_name", "office_display_name"))
    + ", row_seq long, office string, office_name string, office_display_name string, dashboard_response_id string, dashboard_year int"
)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_current_layout(df: DataFrame) -> DataFrame:
    """Any log layout as the current 31 columns plus row_seq, absent columns null.

    Legacy `office`, `type` and `services` stand in for `office_code`,
    `service_type` and `service_name` only when the current column is absent.
    """
    present = set(df.columns)

    def source(c: str) -> str:
        if c in present:
            return f"CAST({_quoted(c)} AS STRING)"
        legacy = next((k for k, v in LEGACY_RENAMES.items() if v == c and k in present), None)
        if legacy is not None:
            return f"CAST({_quoted(legacy)} AS STRING)"
        return "CAST(NULL AS STRING)"

    seq = "CAST(row_seq AS BIGINT)" if "row_seq" in present else "CAST(NULL AS BIGINT)"
    return df.selectExpr(*[f"{source(c)} AS {c}" for c in RESPONSE_COLUMNS], f"{seq} AS row_seq")


def nullify_blanks(df: DataFrame, na_literal: bool = False) -> DataFrame:
    """Empty or white-space-only text becomes null; other values are kept byte for byte.

    With `na_literal`, the text 'NA' (how spreadsheets write a missing value) is
    null too. Non-text columns are unchanged. Idempotent.
    """
    # Trimming the end as well would read the whole text of every value.
    blank = "trim(LEADING ' \t\r\n' FROM {c}) = ''"

    def fix(name: str) -> str:
        c = _quoted(name)
        cond = blank.format(c=c) + (f" OR {c} = 'NA'" if na_literal else "")
        return f"CASE WHEN {cond} THEN NULL ELSE {c} END AS {c}"

    return df.selectExpr(
        *[fix(f.name) if isinstance(f.dataType, StringType) else _quoted(f.name) for f in df.schema.fields]
    )


def response_id(df: DataFrame) -> F.Column:
    """First non-blank of group id, submission id, submission time, else row_seq as text."""
    cols = [c for c in ("submission_group_id", "submission_id", "submitted_at") if c in df.columns]
    return F.coalesce(*[blank_to_null(F.col(c)) for c in cols], F.col("row_seq").cast("string"))


def conform_response_log(*logs: DataFrame) -> DataFrame:
    """One conformed table over any number of logs in any layout.

    Blank text and the literal 'NA' become null. `office` is the office code;
    the name falls back to the code and the display name to the name, then the
    code. `dashboard_year` is read from transaction_date (never submitted_at)
    and `dashboard_response_id` identifies the row's submission.
    """
    current = [nullify_blanks(to_current_layout(log), na_literal=True) for log in logs]
    df = reduce(lambda a, b: a.unionByName(b), current)
    conformed = df.select(
        *[c for c in RESPONSE_COLUMNS if c not in ("office_name", "office_display_name")],
        "row_seq",
        F.col("office_code").alias("office"),
        F.coalesce("office_name", "office_code").alias("office_name"),
        F.coalesce("office_display_name", "office_name", "office_code").alias("office_display_name"),
        response_id(df).alias("dashboard_response_id"),
    )
    return with_reporting_year(conformed, "transaction_date", "dashboard_year")


def load_import_template(rows: DataFrame, position: str = "_pos") -> DataFrame:
    """Template rows as response-log rows, each its own submission.

    With p the row's 1-based file position: row_seq = -p (never clashing with a
    log's positive values) and both ids are 'IMP-<p>'. There is no office code,
    catalog sequence or submission time, so these rows are never listed; the
    display name is the typed office name and the service list is the service.
    """
    present = set(rows.columns)
    p = F.col(position).cast("long")
    ident = F.concat(F.lit("IMP-"), p.cast("string"))
    fixed = {
        "submission_id": ident,
        "submission_group_id": ident,
        "submitted_at": F.lit(None),
        "seq_office": F.lit(None),
        "office_code": F.lit(None),
        "seq_services": F.lit(None),
        "office_display_name": F.col("office_name") if "office_name" in present else F.lit(None),
        "selected_services_all": F.col("service_name") if "service_name" in present else F.lit(None),
    }
    cols = []
    for c in RESPONSE_COLUMNS:
        if c in fixed:
            cols.append(fixed[c].cast("string").alias(c))
        else:
            cols.append((F.col(c) if c in present else F.lit(None)).cast("string").alias(c))
    return rows.select(*cols, (-p).alias("row_seq"))
