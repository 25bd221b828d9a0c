"""The score that the wording of a text leads one to expect, learned from what others wrote."""

from __future__ import annotations

from math import log, sqrt

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.functions.text import distinct_words
from servq.session import stored

# Words that fewer texts use tell more about their writers than about the word.
LEAST_TEXTS = 10
# The model weighs the most frequent words, so that it fits into memory however many there are.
VOCABULARY = 1 << 15


def with_expected_score(rows: DataFrame, text: str, score: str, author: str) -> DataFrame:
    """Adds `expected_score`, from 0 to 100, to texts that carry a score.

    The authors are dealt into two halves. Each half's texts are judged by a
    linear model of the words in the other half's, so no author's own scores
    count and every author serves for learning. A word weighs only as far as
    its effect exceeds what chance brings about among so many words. Texts without a
    known word get about the mean. Null if there is no other author.
    """
    ends = rows.agg(F.min(author).alias("first"), F.max(author).alias("last")).first()
    # The first and the last author stand apart, so that neither half is empty if there are two.
    half = F.when(F.col(author) == F.lit(ends["first"]), 0).when(F.col(author) == F.lit(ends["last"]), 1).otherwise(F.pmod(F.xxhash64(author), F.lit(2)))
    # A word common to all texts has no effect; it stands for those without any.
    words = F.concat(F.array(F.lit("")), F.coalesce(distinct_words(text), F.array()))
    texts = stored(rows.withColumns({"_half": half.cast("int"), "_words": words}), "scored-texts")
    judged = [_judge(texts.where(F.col("_half") == own), texts.where(F.col("_half") != own), score, author) for own in (0, 1)]
    return judged[0].unionByName(judged[1]).select(*rows.columns, "expected_score")


def _judge(texts: DataFrame, others: DataFrame, score: str, author: str) -> DataFrame:
    size = others.agg(F.count_distinct(author).alias("authors"), F.stddev_pop(score).alias("spread"), F.count(F.lit(1)).alias("texts")).first()
    if not size["texts"]:
        return texts.withColumn("expected_score", F.lit(None).cast("double"))
    counter = CountVectorizer(inputCol="_words", outputCol="_features", binary=True, vocabSize=VOCABULARY, minDF=min(LEAST_TEXTS, size["texts"])).fit(others)
    chance = sqrt(2 * log(len(counter.vocabulary) + 1) / max(size["authors"], 1))
    model = LinearRegression(
        featuresCol="_features", labelCol=score, predictionCol="_expected", solver="l-bfgs", elasticNetParam=1.0, regParam=chance * size["spread"], maxIter=50
    ).fit(counter.transform(others))
    expected = F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("_expected"))), 2)
    return model.transform(counter.transform(texts)).withColumn("expected_score", expected).drop("_features", "_expected")
