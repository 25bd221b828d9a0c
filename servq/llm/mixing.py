"""Mixing sources to target weights by repeating documents.

A source that should hold more of the mixture than it does is repeated, one
that should hold less is thinned. Each document is drawn a number of times
that follows a Poisson distribution with its source's rate as the mean; the
draw depends on the document's id, text and the seed alone, so a rerun or a
recomputed partition gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servq.llm.store import shuffle_parts, stored, whole_text
from servq.session import small_table


def tempered_rates(documents: DataFrame, power: float = 0.7) -> DataFrame:
    """The mean repetitions of each source for weights of (share of characters) ** power.

    The mixture has about as many characters as the documents. Sources without
    any text get rate 1. Returns source, rate.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.length(whole_text()).cast("double")).alias("size"))
    sizes = stored(sizes, "source-sizes")
    whole = sizes.agg(F.sum("size").alias("all"), F.sum(F.pow("size", F.lit(power))).alias("tempered")).first()
    scale = (whole["all"] or 0.0) / (whole["tempered"] or 1.0)
    return sizes.select("source", F.when(F.col("size") > 0, F.pow("size", F.lit(power - 1)) * scale).otherwise(1.0).alias("rate"))


def with_steps(rates: DataFrame) -> DataFrame:
    """Adds the cumulative probabilities of 0, 1, 2... repetitions, to where the rest is below 1e-16."""
    last = "cast(rate + 12 * sqrt(rate) + 20 as int)"
    return rates.withColumn(
        "steps",
        F.expr(f"""
            case when rate > 0 then aggregate(
                sequence(1, {last}),
                struct(-rate as log_p, exp(-rate) as total, array(exp(-rate)) as steps),
                (a, k) -> struct(
                    a.log_p + ln(rate) - ln(k) as log_p,
                    a.total + exp(a.log_p + ln(rate) - ln(k)) as total,
                    concat(a.steps, array(a.total + exp(a.log_p + ln(rate) - ln(k)))) as steps),
                a -> a.steps) else array(2D) end"""),
    )


def uniform(seed: int, *columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """The mixture in random order, with `copy_no` (1, 2...) and `shuffle_key`.

    `rates` has source and rate, at most one row per source; a null source is a
    source like others, and one without a row is left out. A rate of 0 leaves a
    source out. Rows with the same id and text are drawn alike. Columns of the
    documents stay as they are: one named copy_no or shuffle_key takes the place
    of the mixture's own.
    """
    steps = small_table(with_steps(rates).select(F.col("source").alias("_source"), F.col("steps").alias("_steps")))
    # The documents' columns travel in one, apart from those used here.
    drawn = documents.select(F.struct("*").alias("_row"), F.col("source").alias("_own"), uniform(seed, F.col("doc_id"), F.length(whole_text())).alias("_draw"))
    copies = (
        drawn.join(steps, F.col("_own").eqNullSafe(F.col("_source")))
        .withColumn("_count", F.expr("size(filter(_steps, x -> x <= _draw))"))
        .where("_count > 0")
        .withColumn("_copy", F.explode(F.expr("sequence(1, _count)")))
        .withColumn("_key", F.xxhash64(F.lit(seed + 1), "_row.doc_id", "_row.text", "_copy"))
    )
    own = [F.col(c).alias(name) for c, name in (("_copy", "copy_no"), ("_key", "shuffle_key")) if name not in documents.columns]
    return copies.repartition(shuffle_parts(documents.sparkSession), "_key").sortWithinPartitions("_key").select("_row.*", *own)
