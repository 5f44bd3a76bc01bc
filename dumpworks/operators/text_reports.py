"""Reports over profile texts: plain text and vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.html import html_to_text, words
from dumpworks.functions.plan import computed_once


def about_me_plain_text(users: DataFrame) -> DataFrame:
    return users.where(F.col("AboutMe").isNotNull()).select("Id", "site", html_to_text("AboutMe").alias("text"))


def word_counts(users: DataFrame) -> DataFrame:
    """Per word: all occurrences, and rows containing it at least once.

    Each row emits its words tagged (word, 1, 0) and its distinct words tagged
    (word, 0, 1); one explode and one partial + final aggregate count both, so
    frequent words are combined map-side.
    """
    w = F.col("w")
    tagged = F.concat(
        F.transform(w, lambda x: F.struct(x.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("u"))),
        F.transform(F.array_distinct(w), lambda x: F.struct(x.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("u"))),
    )
    return (
        users.where(F.col("AboutMe").isNotNull())
        .select(words(html_to_text("AboutMe")).alias("w"))
        .select(F.explode(tagged).alias("t"))
        .groupBy(F.col("t.word").alias("word"))
        .agg(F.sum("t.o").cast("bigint").alias("occurrences"), F.sum("t.u").cast("bigint").alias("users"))
    )


def ranked_search(users: DataFrame, query: str) -> DataFrame:
    """The rows whose AboutMe holds any word of ``query``, the most relevant first.

    ``matched`` counts the query's words in the row; ``score`` is their BM25 relevance (k1 = 1.2, b = 0.75): a word counts more
    the fewer rows hold it, the more often the row does, and the shorter the row is. One pass gathers the corpus figures,
    a number for each query word; a second one scores the rows.
    """
    asked = [r["w"] for r in users.sparkSession.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("w")).collect()]
    own = words(html_to_text("AboutMe"))
    rows = users.select("site", "Id", "DisplayName", computed_once(own).alias("w")).where("size(w) > 0")
    counts = [F.size("w") - F.size(F.array_remove("w", word)) for word in asked]
    rows = rows.select("site", "Id", "DisplayName", F.size("w").alias("d"), *(c.alias(f"f{k}") for k, c in enumerate(counts)))
    total, mean, *holding = rows.agg(F.count("*"), F.avg("d"), *(F.count_if(F.col(f"f{k}") > 0) for k in range(len(asked)))).first()
    length = 1.2 * (0.25 + 0.75 * F.col("d") / (mean or 1.0))
    score, matched = F.lit(0.0), F.lit(0).cast("long")
    for k, n in enumerate(holding):
        f = F.col(f"f{k}")
        score += math.log(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + length)
        matched += (f > 0).cast("long")
    found = rows.select("site", "Id", "DisplayName", matched.alias("matched"), score.alias("score"))
    return found.where("matched > 0").orderBy(F.desc("score"))
