"""Sketch-based estimates checked against exact answers."""

import math
import os
from collections import Counter, defaultdict

import duckdb

from dumpworks.functions.dates import lenient_date_sql
from dumpworks.operators import approx
from dumpworks.sources.tables import user_profiles
from tests.conftest import data_root


def _users(spark, sf="sf0.1"):
    d = os.path.join(data_root(), sf)
    return d, user_profiles(spark, d)


def test_distinct_counts_within_five_percent(spark):
    d, users = _users(spark)
    exact = {r[0]: r[1:] for r in duckdb.connect().execute(
        f"SELECT site, COUNT(*), COUNT(DISTINCT Location), COUNT(DISTINCT AccountId), COUNT(DISTINCT DisplayName) "
        f"FROM read_parquet('{d}/user_profiles.parquet') GROUP BY site").fetchall()}
    for r in approx.approx_distinct_counts_by_site(users).collect():
        records, *counts = exact[r.site]
        assert r.records == records
        for est, true in zip((r.locations, r.accounts, r.names), counts):
            assert (est == 0) if true == 0 else abs(est - true) <= 0.05 * true


def test_quantiles_within_one_percent_of_rank(spark):
    d, users = _users(spark)
    values = defaultdict(list)
    for year, rep in duckdb.connect().execute(
        f"SELECT CAST(year({lenient_date_sql('CreationDate')}) AS INTEGER), Reputation "
        f"FROM read_parquet('{d}/user_profiles.parquet') WHERE Reputation IS NOT NULL").fetchall():
        values[year].append(rep)
    for r in approx.approx_reputation_quantiles_by_year(users).collect():
        vals = sorted(values[r.Year])
        n = len(vals)
        assert r.users == n
        for p, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(p * n / 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.Year, p)
            assert min(abs(k - target) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n


def test_top_locations_within_bounds(spark):
    d, users = _users(spark)
    counts = Counter(loc for (loc,) in duckdb.connect().execute(
        f"SELECT Location FROM read_parquet('{d}/user_profiles.parquet') WHERE Location IS NOT NULL AND Location <> ''"
    ).fetchall())
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    got = {r.Location: r.Count for r in approx.top_locations(users).collect()}
    assert len(got) == 20
    for loc, c in got.items():
        assert abs(c - counts[loc]) <= 0.001 * n
        assert counts[loc] >= twentieth - 0.002 * n
    for loc, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert loc in got
