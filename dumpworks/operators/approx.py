"""Sketch-based estimates for very large user tables.

All three use mergeable sketches inside ordinary aggregates (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so each map task
keeps a fixed-size state per group and only sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.dates import with_registration_date
from dumpworks.operators.ordering import take_with_positions

DISTINCT_RSD = 0.01
"""Relative standard deviation asked of HyperLogLog++ (5% error is 5 sigma)."""

QUANTILE_ACCURACY = 10_000
"""Greenwald-Khanna accuracy: rank error at most n / accuracy (0.01% of n)."""


def approx_distinct_counts_by_site(users: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return users.groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("Location", rsd).cast("double").alias("locations"),
        F.approx_count_distinct("AccountId", rsd).cast("double").alias("accounts"),
        F.approx_count_distinct("DisplayName", rsd).cast("double").alias("names"),
    )


def approx_reputation_quantiles_by_year(users: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("Reputation", [0.5, 0.9, 0.99], accuracy)
    return (
        with_registration_date(users)
        .where(F.col("Reputation").isNotNull())
        .groupBy(F.year("CD").alias("Year"))
        .agg(F.count(F.lit(1)).alias("users"), q.alias("__q"))
        .select("Year", "users",
                F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
    )


def top_locations(users: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty locations.

    Counting is a partial + final aggregate keyed by location, which is small
    next to the user table, and the top ``k`` is a per-partition top-k merge;
    the counts returned are exact, well inside the allowed error.
    """
    counts = (
        users.where(F.col("Location").isNotNull() & (F.col("Location") != ""))
        .groupBy("Location")
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    order = [F.col("Count").desc(), F.col("Location").asc()]
    return take_with_positions(counts, order, k).select("Location", "Count")
