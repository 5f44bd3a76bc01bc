"""Field presence, schema inference, reputation growth and per-site reports
recomputed in plain Python from the dump files."""

import datetime as dt
import glob
import os
import re
from collections import defaultdict

import duckdb
import pytest

from dumpworks.operators import dump_quality
from dumpworks.plans import dump_jobs
from dumpworks.sources import tables
from dumpworks.sources.dumps import parse_dumps
from tests.conftest import data_root
from tests.dump_reference import FIELDS, read_dumps


@pytest.fixture(scope="module")
def odd(spark):
    d = os.path.join(data_root(), "odd")
    raw = {}
    good, bad = read_dumps(d, raw)
    forms = dict(duckdb.connect().execute(
        f"SELECT dump_file, arg_min(form, arrived_at) FROM read_parquet('{d}/dump_files.parquet') GROUP BY 1").fetchall())
    return d, raw, good, bad, forms


def test_field_presence(spark, odd):
    d, raw, _, _, forms = odd
    parsed = parse_dumps(tables.dump_lines(spark, d), tables.dump_files(spark, d))
    got = {(r.dump_file, r.field): (r.records, r.present, r.empty)
           for r in dump_quality.field_presence(parsed, tables.dump_files(spark, d)).collect()}
    records = defaultdict(int)
    present, empty = defaultdict(int), defaultdict(int)
    for (f, _), pairs in raw.items():
        records[f] += 1
        for name in {n for n, _ in pairs}:
            present[(f, name)] += 1
        for name in {n for n, v in pairs if v == ""}:
            empty[(f, name)] += 1
    want = {}
    for f in forms:
        for name in set(FIELDS) | {n for (ff, n) in present if ff == f}:
            want[(f, name)] = (records[f], present[(f, name)], empty[(f, name)])
    assert got == want


def _kind(values):
    vals = [v.strip() for v in values if v.strip() != ""]
    if not vals:
        return "string"
    def ok(rx, v):
        return re.fullmatch(rx, v) is not None
    if all(ok(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(ok(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    def is_date(v):
        try:
            return ok(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and dt.date.fromisoformat(v) is not None
        except ValueError:
            return False
    if all(is_date(v) for v in vals):
        return "date"
    ts = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
    if all(ok(ts, v) for v in vals):
        return "timestamp"
    return "string"


def test_user_schema(spark, odd):
    d, raw, _, _, forms = odd
    values, repeated = defaultdict(list), set()
    for (f, _), pairs in raw.items():
        if forms[f] != "element":
            continue
        seen = set()
        for name, v in pairs:
            values[name].append(v)
            if name in seen:
                repeated.add(name)
            seen.add(name)
    want = {n: (f"array<{_kind(v)}>" if n in repeated else _kind(v)) for n, v in values.items()}
    got = {r.name: r.type for r in dump_jobs.user_schema_job(spark, d).collect()}
    assert got == want


def test_report_history_agrees_with_site_reports(spark, scratch):
    d = os.path.join(data_root(), "sf0.1")
    history = {(r.site, r.snapshot_date, r.report): r.rows for r in dump_jobs.site_report_history(spark, d).collect()}
    newest = {}
    for (site, snap, _) in history:
        newest[site] = max(newest.get(site, snap), snap)
    written = {(r.site, r.report): r.rows for r in dump_jobs.site_report_job(spark, d, os.path.join(scratch, "hist")).collect()}
    for (site, report), rows in written.items():
        assert history.get((site, newest[site], report), 0) == rows, (site, report)


def _frame(line):
    t = line
    if t.endswith("\r"):
        t = t[:-1]
    if t.startswith("\ufeff"):
        t = t[1:]
    t = t.strip(" \t")
    return (t == "" or (t.startswith("<?xml") and t.endswith("?>")) or t in ("<users>", "</users>")
            or (t.startswith("<!--") and t.endswith("-->")))


def test_quarantine_and_completeness_match_reference(spark, odd):
    d, _, good, bad, forms = odd
    good_lines = set()
    read_dumps(d, good_lines=good_lines)
    con = duckdb.connect()
    lines = con.execute(f"SELECT dump_file, line_no, line FROM read_parquet('{d}/dump_lines.parquet')").fetchall()
    want_q = {(f, n) for f, n, line in lines if f in forms and (f, n) not in good_lines and not _frame(line)}
    parsed = parse_dumps(tables.dump_lines(spark, d), tables.dump_files(spark, d))
    got_q = {(r.dump_file, r.line_no) for r in parsed.quarantined_lines().collect()}
    assert got_q == want_q

    declared = dict(con.execute(
        f"SELECT dump_file, arg_max(declared_rows, arrived_at) FROM read_parquet('{d}/dump_files.parquet') GROUP BY 1"
    ).fetchall())
    last = {}
    for f, n, line in sorted(lines):
        t = line[:-1] if line.endswith("\r") else line
        t = (t[1:] if t.startswith("\ufeff") else t).strip(" \t")
        if t:
            last[f] = t
    status = dump_quality.completeness(parsed, tables.dump_lines(spark, d), tables.dump_files(spark, d)).collect()
    assert {r.dump_file for r in status} == set(forms)
    for r in status:
        parsed_rows = sum(1 for (f, _) in good if f == r.dump_file)
        bad_rows = sum(1 for (f, _) in bad if f == r.dump_file)
        closed = last.get(r.dump_file) == "</users>"
        want_status = ("truncated" if not closed else "undeclared" if declared[r.dump_file] is None
                       else "mismatch" if declared[r.dump_file] != parsed_rows + bad_rows else "ok")
        assert (r.declared_rows, r.parsed_rows, r.bad_records, r.closed, r.status) == (
            declared[r.dump_file], parsed_rows, bad_rows, closed, want_status)


def test_dump_report_job_counts_and_quarantine(spark, scratch, odd):
    d, _, good, bad, _ = odd
    out = os.path.join(scratch, "dump_report_odd")
    counts = {r.report: r.rows for r in dump_jobs.dump_report_job(spark, d, out).collect()}
    rows = list(good.values())
    assert counts["AllUsers.csv"] == counts["AllUsersOrderedByReputation.csv"] == len(rows)
    assert counts["UsersCountByLocation.csv"] == len({r[6] for r in rows})
    assert counts["SearchAboutMe.csv"] == sum(1 for r in rows if r[7] is not None and "readytohelp" in r[7].lower())
    quarantined = {(r.dump_file, r.line_no) for r in spark.read.parquet(os.path.join(out, "_bad_records")).collect()}
    assert quarantined == bad
