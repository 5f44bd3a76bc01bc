"""Connected components of user profiles linked by shared keys.

Profiles (site, Id) are linked when they share a network account or a
website link key. Instead of materialising every pair of profiles that share
a key (quadratic for a popular key), the graph is kept bipartite: one edge per
(profile, key). Labels propagate by alternating minimum aggregates, profile
to key and key to profile, followed by a pointer-jumping step (a profile takes
the label of its label), which shortens long chains geometrically. Each
round's labels are checkpointed, so lineage stays short and a lost executor
only recomputes one round. Rounds repeat until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.text import link_key
from dumpworks.session import checkpoint_dir


def profile_keys(users: DataFrame) -> DataFrame:
    """One row per distinct (site, Id, key): ``a:<AccountId>`` and
    ``w:<link key>`` where present."""
    acct = users.where(F.col("AccountId").isNotNull()).select(
        "site", "Id", F.concat(F.lit("a:"), F.col("AccountId").cast("string")).alias("key"))
    link = users.select("site", "Id", link_key("WebsiteUrl").alias("lk")).where(F.col("lk").isNotNull()).select(
        "site", "Id", F.concat(F.lit("w:"), F.col("lk")).alias("key"))
    return acct.unionByName(link).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes``: (site, Id); ``edges``: (site, Id, key). Returns (site, Id,
    comp_site, comp_id, size): the component's smallest node and node count."""
    checkpoint_dir(nodes.sparkSession)
    node = F.struct("site", "Id")
    labels = nodes.select("site", "Id", node.alias("label")).checkpoint(eager=True)
    edges = edges.select("site", "Id", "key").checkpoint(eager=True)
    while True:
        key_label = edges.join(labels, ["site", "Id"]).groupBy("key").agg(F.min("label").alias("kl"))
        via_keys = edges.join(key_label, "key").groupBy("site", "Id").agg(F.min("kl").alias("nl"))
        step = labels.join(via_keys, ["site", "Id"], "left").select(
            "site", "Id", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"))
        hop = step.select(F.col("label.site").alias("ls"), F.col("label.Id").alias("li"), "site", "Id", "label")
        parents = step.select(F.col("site").alias("ls"), F.col("Id").alias("li"), F.col("label").alias("pl"))
        jumped = hop.join(parents, ["ls", "li"], "left").select(
            "site", "Id", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label"))
        new_labels = jumped.checkpoint(eager=True)
        changed = (
            new_labels.alias("n").join(labels.alias("o"), ["site", "Id"])
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "site", "Id", F.col("label.site").alias("comp_site"), F.col("label.Id").alias("comp_id"), "size")


def profile_link_components(users: DataFrame) -> DataFrame:
    nodes = users.select("site", "Id").distinct()
    return connected_components(nodes, profile_keys(users))
