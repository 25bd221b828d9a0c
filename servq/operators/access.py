"""Which offices a dashboard user may see, enforced as a join on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import ALL_OFFICES
from servq.functions.text import match_key, trim_ws
from servq.session import broadcast_if_small, small_table

ALL_SCOPE = "all"
ALL_LABEL = "All Offices"


def match_keys(catalog: DataFrame) -> DataFrame:
    """Per catalog row: case- and punctuation-free keys of code, name and display name."""
    return catalog.select(
        "catalog_pos",
        match_key("office").alias("office_key"),
        match_key("office_name").alias("name_key"),
        match_key("office_display_name").alias("display_key"),
    )


def offices_by_key(catalog: DataFrame) -> DataFrame:
    """(key, office, office_name, office_display_name) of the first catalog office carrying each match key."""
    names = F.array_distinct(F.array(match_key("office"), match_key("office_name"), match_key("office_display_name")))
    refs = catalog.where(F.col("office").isNotNull()).select("catalog_pos", "office", "office_name", "office_display_name", F.explode(names).alias("key"))
    first = F.min(F.struct("catalog_pos", "office", "office_name", "office_display_name")).alias("_f")
    return refs.where("key != ''").groupBy("key").agg(first).select("key", "_f.office", "_f.office_name", "_f.office_display_name")


def with_catalog_office(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows that name their office in `office_name` only, with the catalog's code and names for it.

    Case, padding and punctuation of the name do not matter. Rows that have a
    code, and those without a match, stay as they are.
    """
    names = ("office", "office_name", "office_display_name")
    found = broadcast_if_small(offices_by_key(catalog).select("key", *[F.col(c).alias(f"_{c}") for c in names]))
    joined = rows.join(found, F.col("office").isNull() & (match_key("office_name") == found["key"]), "left")
    return joined.withColumns({c: F.when(F.col("key").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in names}).select(*rows.columns)


def resolve_grants(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """(username, office_code, valid, scope, label) for each cleaned grant.

    'all' in any case grants every office; otherwise the first catalog office
    (catalog order) whose code, name or display key equals the grant's key.
    Blank or unmatched grants are invalid.
    """
    offices = offices_by_key(catalog).select("key", F.col("office").alias("_scope"), F.col("office_display_name").alias("_label"))
    aliases = broadcast_if_small(offices)
    keyed = grants.withColumn("_key", match_key("office_code"))
    joined = keyed.join(aliases, keyed["_key"] == aliases["key"], "left")
    is_all = F.lower(trim_ws("office_code")) == ALL_SCOPE
    return joined.select(
        "username",
        "office_code",
        (is_all | F.col("_scope").isNotNull()).alias("valid"),
        F.when(is_all, F.lit(ALL_SCOPE)).otherwise(F.col("_scope")).alias("scope"),
        F.when(is_all, F.lit(ALL_LABEL)).otherwise(F.col("_label")).alias("label"),
    )


def user_scopes(resolved: DataFrame) -> DataFrame:
    """(username, selected_office) of every valid grant; 'All' for full access."""
    return resolved.where(F.col("valid")).select(
        "username",
        F.when(F.col("scope") == ALL_SCOPE, F.lit(ALL_OFFICES)).otherwise(F.col("scope")).alias("selected_office"),
    ).distinct()


def grant_sets(resolved: DataFrame) -> DataFrame:
    """(username, grant_set, selected_office): users who see the same offices share one set, named by a number."""
    scopes = user_scopes(resolved)
    everything = F.array_contains("_offices", ALL_OFFICES)
    offices = scopes.groupBy("username").agg(F.sort_array(F.collect_set("selected_office")).alias("_offices"))
    offices = offices.withColumn("_offices", F.when(everything, F.array(F.lit(ALL_OFFICES))).otherwise(F.col("_offices")))
    return offices.select("username", F.xxhash64("_offices").alias("grant_set"), F.explode("_offices").alias("selected_office"))


def restrict_to_grants(rows: DataFrame, resolved: DataFrame, username: str) -> DataFrame:
    """Rows of the offices `username` may see; each kept row once; no grant, no rows.

    A row is visible when its code, name or display name equals a granted
    office code (as the office filter matches), or the user may see all.
    """
    return with_grant_sets(rows, resolved.where(F.col("username") == F.lit(username.strip()))).drop("grant_set")


def with_grant_sets(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Adds `grant_set`: one copy of each row per distinct set of offices that includes it.

    However many users share a set, its rows are copied and aggregated once.
    """
    sets = grant_sets(resolved).select("grant_set", "selected_office").distinct()
    by_office = small_table(sets.groupBy("selected_office").agg(F.collect_set("grant_set").alias("_sets")))
    everything = by_office.where(F.col("selected_office") == ALL_OFFICES).select("_sets").collect()
    found = [F.array(*[F.lit(x) for r in everything for x in r["_sets"]]).cast("array<long>")]
    tagged = rows
    for i, c in enumerate(("office", "office_name", "office_display_name")):
        own = by_office.select(F.col("selected_office").alias(f"_office_{i}"), F.col("_sets").alias(f"_sets_{i}"))
        tagged = tagged.join(own, F.col(c) == F.col(f"_office_{i}"), "left")
        found.append(F.coalesce(F.col(f"_sets_{i}"), F.array().cast("array<long>")))
    return tagged.withColumn("grant_set", F.explode(F.array_distinct(F.concat(*found)))).select(*rows.columns, "grant_set")


def with_granted_users(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Adds `username`: one copy of each row per user allowed to see it."""
    users = grant_sets(resolved).select("username", "grant_set").distinct()
    return with_grant_sets(rows, resolved).join(broadcast_if_small(users), "grant_set").drop("grant_set")
