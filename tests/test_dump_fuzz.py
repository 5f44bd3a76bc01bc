"""Randomised dump files (made up for the test, with deliberate corruption)
parsed with tiny chunks, compared with the plain-Python reading."""

import datetime as dt
import os
import random
from xml.sax.saxutils import escape, quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dumpworks.sources import tables
from dumpworks.sources.dumps import parse_dumps
from dumpworks.sources.tables import USER_FIELDS
from tests.dump_reference import read_dumps

TEXTS = ["plain", "", "  spaced  ", "a & b", "<p>x</p>", 'say "hi"', "it's", "line1\nline2", "cr\r\nlf", "ünï"]
NUMBERS = ["1", "-7", "0042", "x9", "", "99999999999999999999"]


def _record(rnd):
    fields = {}
    for f in USER_FIELDS:
        if rnd.random() < 0.25:
            continue
        fields[f] = rnd.choice(NUMBERS if f in ("Id", "Reputation", "Views", "UpVotes", "DownVotes", "AccountId", "Age")
                               else TEXTS)
    return fields


def _attribute_lines(rnd, records):
    out = ['<?xml version="1.0" encoding="utf-8"?>', "<users>"]
    for fields in records:
        attrs = " ".join(f"{k}={quoteattr(v, {chr(10): '&#xA;', chr(13): '&#xD;'})}" for k, v in fields.items())
        line = f"  <row {attrs} />"
        roll = rnd.random()
        if roll < 0.08:
            line = line[: max(5, len(line) // 2)]
        elif roll < 0.12:
            out.append("   ")
        elif roll < 0.15:
            out.append("<!-- note -->")
        out.append(line)
        if rnd.random() < 0.05:
            out.append(line)
    if rnd.random() < 0.8:
        out.append("</users>")
    return out


def _element_lines(rnd, records):
    out = ['<?xml version="1.0" encoding="utf-8"?>', "<users>"]
    for i, fields in enumerate(records):
        body = ["  <user>"] + [f"    <{k}>{escape(v)}</{k}>" for k, v in fields.items()]
        roll = rnd.random()
        if roll < 0.08 and i < len(records) - 1:
            out.extend(body)
            continue
        if roll < 0.12:
            out.append("junk between records")
        out.extend("\n".join(body + ["  </user>"]).split("\n"))
    if rnd.random() < 0.8:
        out.append("</users>")
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), chunk=st.sampled_from([2, 3, 5, 64]))
def test_random_dumps_match_reference(spark, scratch, seed, chunk):
    rnd = random.Random(seed)
    lines, files = [], []
    for k in range(4):
        form = rnd.choice(["attribute", "element"])
        name = f"dumps/s{k % 2}/2020-0{k + 1}-01/Users-000.xml"
        records = [_record(rnd) for _ in range(rnd.randint(0, 12))]
        text = _attribute_lines(rnd, records) if form == "attribute" else _element_lines(rnd, records)
        crlf = rnd.random() < 0.3
        for n, line in enumerate(text, start=1):
            if n == 1 and rnd.random() < 0.5:
                line = "﻿" + line
            lines.append((name, n, line + ("\r" if crlf else "")))
        when = dt.datetime(2020, k + 1, 3, tzinfo=dt.timezone.utc)
        files.append((name, f"s{k % 2}", dt.date(2020, k + 1, 1), form, when, len(records)))
    folder = os.path.join(scratch, f"fuzz-{seed}-{chunk}")
    spark.createDataFrame(lines, "dump_file string, line_no long, line string").write.mode("overwrite").parquet(
        os.path.join(folder, "dump_lines.parquet"))
    spark.createDataFrame(
        files, "dump_file string, site string, snapshot_date date, form string, arrived_at timestamp, declared_rows long"
    ).write.mode("overwrite").parquet(os.path.join(folder, "dump_files.parquet"))
    parsed = parse_dumps(tables.dump_lines(spark, folder), tables.dump_files(spark, folder), chunk_size=chunk)
    want_good, want_bad = read_dumps(folder)
    got = {(r.dump_file, r.line_no): tuple(r[f] for f in USER_FIELDS) for r in parsed.good_records().collect()}
    assert got == want_good
    assert {(r.dump_file, r.line_no) for r in parsed.bad_records().collect()} == want_bad
