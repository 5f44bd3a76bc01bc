"""Relevance scores against a plain version, over made-up profiles."""

import math
import re

import pytest

from dumpworks.operators.text_reports import ranked_search

TEXTS = ["<p>Python and Spark, python!</p>", "spark", None, "", "<python>", "no match here", "PYTHON " * 30 + "x " * 50, "spark", "sparks pythons"]


@pytest.mark.parametrize("query", ["python spark", "Spark python spark", "absent", "<!>", "x"])
def test_ranked_search(spark, query):
    users = spark.createDataFrame([("s", k, f"n{k}", t, 1) for k, t in enumerate(TEXTS)], "site string, Id long, DisplayName string, AboutMe string, w int")
    rows = {k: re.findall(r"[a-z]+", re.sub("<[^>]*>", "", t or "").lower()) for k, t in enumerate(TEXTS)}
    rows = {k: w for k, w in rows.items() if w}
    mean, expected = sum(map(len, rows.values())) / len(rows), {}
    for word in set(re.findall("[a-z]+", query.lower())):
        n = sum(word in w for w in rows.values())
        for k, w in rows.items():
            if f := w.count(word):
                matched, score = expected.get(k, (0, 0.0))
                expected[k] = matched + 1, score + math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    found = ranked_search(users, query).collect()
    assert {r.Id: r.matched for r in found} == {k: m for k, (m, _) in expected.items()}
    assert all(math.isclose(r.score, expected[r.Id][1]) for r in found)
    assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
