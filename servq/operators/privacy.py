"""Survey answers that can be shared without revealing who gave them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import DEFAULT
from servq.operators.demographics import PROFILE_COLUMNS
from servq.session import broadcast_if_small, stored

WITHHELD = "Withheld"
SERVICE = ("dashboard_year", "office", "service_type", "service_name")
ANSWERS = ("cc1", "cc2", "cc3", *DEFAULT.sqd_columns)


def _sizes(rows: DataFrame, keys, name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count_distinct("dashboard_response_id").alias(name))


def _with(rows: DataFrame, sizes: DataFrame, keys, name: str) -> DataFrame:
    """Adds each row's group size; nulls are values, and a row without a group has null."""
    r, s = rows.alias("r"), broadcast_if_small(sizes).alias("s")
    return r.join(s, [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in keys], "left").select("r.*", f"s.{name}")


def withhold_small_groups(rows: DataFrame, least: int = 5) -> DataFrame:
    """The answers by service and profile, each combination standing for at least `least` submissions.

    Smaller services are left out. A smaller profile of a service is replaced by
    'Withheld'. If all rows withheld in a service are too few together, its other
    profiles are withheld as well.
    """
    profile = [*SERVICE, *PROFILE_COLUMNS]
    narrow = stored(rows.select(*profile, *ANSWERS, "dashboard_response_id"), "answers-to-share")
    large = _with(narrow, _sizes(narrow, SERVICE, "in_service"), SERVICE, "in_service").where(F.col("in_service") >= least)
    sized = stored(_with(large, _sizes(large, profile, "in_profile"), profile, "in_profile"), "sized-answers")
    together = _sizes(sized.where(F.col("in_profile") < least), SERVICE, "withheld")
    hidden = (F.col("in_profile") < least) | F.coalesce(F.col("withheld") < least, F.lit(False))
    shown = _with(sized, together, SERVICE, "withheld").withColumns({c: F.when(hidden, F.lit(WITHHELD)).otherwise(F.col(c)) for c in PROFILE_COLUMNS})
    return shown.select(*profile, *ANSWERS)
