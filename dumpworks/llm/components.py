"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns a, b of type long) its component's smallest node.

    Returns ``node, root`` for every node that is not itself the root. Nodes
    attach to their smallest neighbour until only stars are left, which takes a
    number of rounds logarithmic in the longest path. Links live in stored
    tables; only their count and checksum reach the driver. Links of a node
    with itself and repeated links change nothing; no links give no rows.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "links",
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _attach(both, "b > a")
        edges = stored(_attach(edges, "true").unionAll(_smallest(edges).select("a", "least")).where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _attach(edges: DataFrame, which: str) -> DataFrame:
    """Link the neighbours b of each node a (those for which ``which`` holds) to a's smallest neighbour."""
    return edges.join(_smallest(edges), "a").where(which).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
