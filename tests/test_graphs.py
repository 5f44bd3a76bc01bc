import itertools
import os

import duckdb

from dumpworks.functions.html import html_to_text, words
from dumpworks.operators import components, near_duplicates, profiles
from dumpworks.sources.tables import user_profiles
from tests.conftest import data_root


def test_components_match_union_find(spark):
    d = os.path.join(data_root(), "odd")
    rows = duckdb.connect().execute(
        f"SELECT site, Id, AccountId, WebsiteUrl FROM read_parquet('{d}/user_profiles.parquet')").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for site, i, acct, url in rows:
        node = ("n", site, i)
        find(node)
        if acct is not None:
            union(node, ("a", str(acct)))
        if url is not None:
            key = url.strip(" ").lower()
            key = key[:-1] if key.endswith("/") else key
            if key:
                union(node, ("w", key))
    comp = {}
    for site, i, _, _ in rows:
        comp.setdefault(find(("n", site, i)), set()).add((site, i))
    want = {}
    for members in comp.values():
        smallest = min(members)
        for m in members:
            want[m] = (smallest, len(members))
    got = components.profile_link_components(user_profiles(spark, d)).collect()
    assert {(r.site, r.Id): ((r.comp_site, r.comp_id), r.size) for r in got} == want


def test_near_duplicates_against_all_pairs(spark):
    # Made-up profile texts: a template copied with small edits, plus noise.
    base = " ".join(f"word{i}" for i in range(40))
    texts = [base, base + " extra", base.replace("word3", "other"), " ".join(f"w{i}" for i in range(30)),
             " ".join(f"w{i}" for i in range(25)) + " zz", base, "short text only"]
    rows = [("s", i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "site string, Id long, AboutMe string")
    prof = df.select("site", "Id", words(html_to_text("AboutMe")).alias("words"))
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicates.near_duplicate_pairs(prof, 0.7).collect()}
    sets = {i: set(t.lower().split()) for i, t in enumerate(texts) if len(set(t.split())) >= 10}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            want[(a, b)] = j
    for k, j in want.items():
        assert abs(got[k] - j) < 1e-9
    assert all(v >= 0.7 for v in got.values())


def test_latest_versions_pick(spark):
    rows = [("s", 1, "2020-01-01", 5, "a"), ("s", 1, "2020-01-02", 1, "b"), ("s", 1, None, 99, "c"),
            ("s", 2, None, None, "x"), ("s", 2, None, 3, "y")]
    df = spark.createDataFrame(rows, "site string, Id long, LastAccessDate string, Reputation long, DisplayName string")
    got = {r.Id: r.DisplayName for r in profiles.latest_user_versions(df).collect()}
    assert got == {1: "b", 2: "y"}
