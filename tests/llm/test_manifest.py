"""Merkle trees against a plain version that builds them from lists."""

import os
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from dumpworks.llm import manifest, queries


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout=8):
    """The root, and for each leaf its siblings by level as (left, right)."""
    paths, nodes, members = [[] for _ in leaves], list(leaves), [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        nodes, members = [digest(*(nodes[k] for k in run)) for run in runs], [[m for k in run for m in members[k]] for run in runs]
    return (nodes or [None])[0], paths


def plain(rows, fanout=8):
    """(key, leaf) -> subroot, root, path for rows (part, key, leaf)."""
    parts = {}
    for part, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf))
    trees = [tree([leaf for _, leaf in own], fanout) for own in parts.values()]
    root, above = tree([t[0] for t in trees], fanout)
    return [(key, leaf, sub, root, path + up) for own, (sub, paths), up in zip(parts.values(), trees, above) for (key, leaf), path in zip(own, paths)]


@pytest.mark.parametrize("fanout,sizes", [(8, (1, 8, 9, 65, 600)), (2, (1, 2, 3, 17)), (8, (70,)), (8, (1,)), (3, (2,) * 30)])
def test_prove(spark, fanout, sizes):
    names = [None, "", "de", "é", "Z", *(f"x{k}" for k in range(40))]
    rows = [(part, k * 7 % 1001, digest(str(part), str(k))) for part, n in zip(names, sizes) for k in range(n)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, doc_id long, leaf string, digest string, tree int").repartition(5)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in manifest.prove(docs, fanout=fanout).collect()]
    assert sorted(found) == sorted(plain(rows, fanout))
    assert all(r.folded_root == r.root for r in manifest.prove(docs, fanout=fanout).collect())


def test_odd_rows(spark):
    same = digest("same")
    rows = [("a", 1, same), ("a", 1, same), ("a", 1, digest("other")), ("a", None, digest("no id")), (None, None, same)]
    docs = spark.createDataFrame([(*r, digest("changed") if r[1] == 1 else None) for r in rows], "lang string, doc_id long, leaf string, claim string")
    found = manifest.prove(docs, claim_col="claim").collect()
    assert sorted((r.doc_id or 0, r.leaf, r.root) for r in found) == sorted((k or 0, leaf, root) for k, leaf, _, root, _ in plain(rows))
    assert [r.folded_root == r.root for r in found] == [r.doc_id != 1 for r in found]
    assert manifest.prove(docs.where("false")).collect() == []


def test_query(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = docs.limit(3).withColumn("doc_id", -F.col("doc_id") - 1).withColumn("lang", F.lit(None).cast("string")).withColumn("text", F.lit(None).cast("string"))
    docs.select(odd.columns).unionByName(odd).write.parquet(str(tmp_path / "documents.parquet"))

    def leaf(r, text):
        return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    rows = {r.doc_id: r for r in spark.read.parquet(str(tmp_path / "documents.parquet")).collect()}
    expected = {}
    for key, own, sub, root, path in plain([(r.lang, r.doc_id, leaf(r, r.text)) for r in rows.values()]):
        text, claim = rows[key].text, own
        if crc32(str(key).encode()) % 3 == 0 and text is not None:
            claim = leaf(rows[key], "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        for left, right in path:
            claim = digest(left, claim, right)
        expected[key] = (own, sub, root, digest(*(x + y for x, y in path)), claim, claim == root)
    found = {r.doc_id: tuple(r)[1:] for r in queries.verified_documents(spark, str(tmp_path)).collect()}
    assert found == expected
    assert 0 < sum(not r[-1] for r in found.values()) < len(found) / 2
