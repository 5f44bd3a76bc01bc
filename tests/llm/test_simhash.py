"""SimHash groups against a plain version that compares all pairs of fingerprints."""

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dumpworks.llm import queries, simhash

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(300)]
BASE = random.choices(WORDS, k=400)
TEXTS = [None, "", " \n\t", "One", "one", "one two", "é x one\x0btwo  three", " ".join(BASE), " ".join(BASE), " ".join(BASE[:-1]), " ".join([*BASE, "end"])]
TEXTS += [" ".join(BASE[:k] + ["new"] + BASE[k + 1 :]) for k in range(0, 400, 10)] + [" ".join(random.choices(WORDS, k=k)) for k in range(60)]


def fingerprints(spark, texts):
    """Fingerprints from Spark's own hash of each shingle."""
    rows = []
    for k, text in enumerate(texts):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[j : j + 3]).decode() for j in range(max(1, len(words) - 2))] if words else []
        rows += [(k, s) for s in shingles]
    hashes = {k: [] for k in range(len(texts))}
    for k, h in spark.createDataFrame(rows, "k int, s string").select("k", F.xxhash64("s")).collect():
        hashes[k].append(h % (1 << 64))
    return [sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in own) > len(own)) for own in hashes.values()]


def components(ids, prints):
    root = {p: p for p in prints}
    for a, b in combinations(root, 2):
        if (a ^ b).bit_count() <= 2 and root[a] != root[b]:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
    first = {}
    for key, p in zip(ids, prints):
        first[root[p]] = min(key, first.get(root[p], key))
    return [first[root[p]] for p in prints]


def test_similar_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, bits string, name int").repartition(3)
    prints = fingerprints(spark, TEXTS)
    expected = [(f"{p:016x}", c) for p, c in zip(prints, components(range(len(TEXTS)), prints))]
    assert {r.doc_id: tuple(r)[1:] for r in simhash.similar_documents(docs).collect()} == dict(enumerate(expected))
    monkeypatch.setattr(simhash, "PART", 7)  # long texts are hashed in parts
    assert [simhash.fingerprint(t and t.encode()) for t in TEXTS] == prints


def test_every_near_pair_meets_in_a_table():
    masks = simhash.covering_masks(2)
    assert all(any(not mask >> a & 1 and not mask >> b & 1 for mask in masks) for a, b in combinations(range(64), 2))


@pytest.mark.parametrize("start", [0, (1 << 63) - 1, 0x5555555555555555])
def test_near_fingerprints(spark, start):
    prints = {start}
    for _ in range(300):  # chains and crowds of neighbours
        prints.add(random.choice(sorted(prints)) ^ 1 << random.randrange(64) ^ random.choice([0, 1 << random.randrange(64), 7 << 40]))
    prints = sorted(prints)
    docs = spark.createDataFrame([(simhash._signed(p),) for p in prints], "bits long")
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.near_fingerprints(docs).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    root = {p: p for p in prints}
    for a, b in links:
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    expected = components(range(len(prints)), prints)
    assert len(set(zip(expected, root.values()))) == len(set(expected)) == len(set(root.values()))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "quite another text"), (3, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.similar_documents(docs).collect())
    assert found == [("3", "3"), ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert simhash.similar_documents(docs.where("false")).collect() == []


def test_query(spark, small_dir):
    found = {r.doc_id: tuple(r)[1:] for r in queries.documents_by_fingerprint(spark, small_dir).collect()}
    texts = dict(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect())
    prints = fingerprints(spark, texts.values())
    assert found == {k: (f"{p:016x}", c) for k, p, c in zip(texts, prints, components(texts, prints))}
