"""Merkle trees over the rows of a table, with a proof of inclusion for every row.

The rows of each part of a table (a language, say) are the leaves of a tree, and the
parts' roots are the leaves of one more tree, whose root stands for the whole table.
Each level is one aggregation: conditional aggregates spread a parent's children into
one column for each slot. All columns together hash to the parent; all but a child's
own are its siblings. Siblings are then handed down from the root, one run of children
at a time, so that what neighbours have in common is joined once and not once a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.llm.common import scratch, stored


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record in lowercase hex: each field as its length in bytes, ``:`` and its text; ``-`` if null."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Give each row its place ``at`` in its tree, counted from 0, and the number of ``nodes`` there.

    Rows are sorted by range, so a tree of any size is spread over many tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)), "ordered-leaves")
    counts = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return ordered.join(counts, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row for each run of siblings: their ``digest`` and the columns ``child0``, ``child1`` and so on.

    ``nodes`` has tree, at, nodes and node (a struct with a digest). A tree of one node keeps it as it is.
    """
    children = [F.max(F.when(F.col("at") % fanout == k, F.col("node"))).alias(f"child{k}") for k in range(fanout)]
    runs = nodes.groupBy("tree", "nodes", F.expr(f"at div {fanout}").alias("at")).agg(*children)
    joined = F.sha2(F.concat_ws("", *(F.col(f"child{k}.digest") for k in range(fanout))), 256)
    return runs.withColumn("digest", F.when(F.col("nodes") == 1, F.col("child0.digest")).otherwise(joined))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The runs of every level, up to those that hold the roots."""
    levels, most = [], nodes.agg(F.max("nodes")).first()[0] or 1
    while not levels or most > 1:
        levels.append(stored(_runs(nodes, fanout), "sibling-runs", keep=True))
        most = -(-most // fanout)
        nodes = levels[-1].select("tree", "at", F.ceil(F.col("nodes") / fanout).alias("nodes"), F.struct("digest").alias("node"))
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Every leaf as ``node``, with the siblings on its ``path`` up to the top.

    ``above`` has a row for each tree: ``tree``, ``path`` (from that tree's root on) and any other columns, which
    all leaves of the tree receive.
    """

    def side(first: int, end: int) -> Column:
        return F.concat_ws("", *(F.col(f"child{k}.digest") for k in range(first, end)))

    slots = [F.struct(F.lit(k).alias("slot"), F.col(f"child{k}").alias("node"), side(0, k).alias("left"), side(k + 1, fanout).alias("right")) for k in range(fanout)]
    kept = [c for c in above.columns if c not in ("tree", "path")]
    nodes = above.withColumn("at", F.lit(0).cast("long"))
    for runs in reversed(levels):
        children = runs.join(nodes.select("tree", "at", "path", *kept), ["tree", "at"]).select(
            "tree", "at", "nodes", "path", *kept, F.explode(F.array_compact(F.array(*(F.when(s["node"].isNotNull(), s) for s in slots)))).alias("child")
        )
        step = F.array(F.struct("child.left", "child.right"))
        nodes = children.select(
            "tree", (F.col("at") * fanout + F.col("child.slot")).alias("at"), F.col("child.node").alias("node"),
            F.when(F.col("nodes") == 1, F.col("path")).otherwise(F.concat(step, F.col("path"))).alias("path"), *kept,
        )
    return nodes


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def prove(rows: DataFrame, leaf_col: str = "leaf", part_col: str = "lang", order_col: str = "doc_id", claim_col: str | None = None, fanout: int = 8) -> DataFrame:
    """Build the trees and return for each row what proves that the table holds it.

    ``leaf_col`` is the row's digest. The rows of each value of ``part_col`` form a tree in ascending order
    of ``order_col``; nodes are hashed in runs of ``fanout`` until one is left, the ``subroot``. The subroots,
    ordered by part (null first, then by bytes), form the tree of the ``root``. Returned are the columns
    ``order_col``, ``part_col``, ``leaf``, ``subroot``, ``root``, ``path`` (for each level upwards the joined digests
    ``left`` and ``right`` of the node) and ``folded_root``, which ``claim_col`` (a digest to be checked, or the leaf if
    null or not given) leads to: it equals ``root`` only if the claim is what the table holds.

    Rows that repeat an order value are leaves of their own, ordered by digest; rows without one come first. A single row
    is its own root, with an empty path. An empty table gives no rows. Other columns are ignored.
    """
    claim = F.coalesce(F.col(claim_col), F.col(leaf_col)) if claim_col else F.col(leaf_col)
    part = F.col(part_col).cast("string")
    rows = rows.select(
        F.coalesce(F.concat(F.lit("="), part), F.lit("")).alias("tree"), F.col(order_col).alias("key"), F.col(part_col).alias("part"), F.col(leaf_col).alias("digest"), claim.alias("claim")
    )
    with scratch(rows.sparkSession):
        leaves = _numbered(stored(rows, "leaves"), ["key", "digest"])
        lower = _levels(leaves.select("tree", "at", "nodes", F.struct("digest", "key", "part", "claim").alias("node")), fanout)
        subroots = _numbered(lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"), ["part"])
        upper = _levels(subroots.select("tree", "at", "nodes", F.struct("digest", "part").alias("node")), fanout)
    steps = F.array().cast("array<struct<left:string,right:string>>")
    top = _with_paths(upper, upper[-1].select("tree", steps.alias("path"), F.col("digest").alias("root")), fanout)
    found = _with_paths(lower, top.select(F.col("node.part").alias("tree"), "path", F.col("node.digest").alias("subroot"), "root"), fanout)
    return found.select(
        F.col("node.key").alias(order_col), F.col("node.part").alias(part_col), F.col("node.digest").alias("leaf"), "subroot", "root", "path",
        folded(F.col("node.claim"), F.col("path")).alias("folded_root"),
    )
