"""Exports read back with Python's csv module, as a spreadsheet user would."""

import csv
import glob
import os

from dumpworks.operators import reports
from dumpworks.plans import dump_jobs
from dumpworks.sinks.csv import write_csv, write_single_csv
from dumpworks.sources.tables import user_profiles
from tests.conftest import data_root

# Made-up values chosen to break naive CSV handling.
TRICKY = [
    (1, 'say "hi", then\r\nleave ', "  blanks  "),
    (2, "", None),
    (3, None, "comma, inside"),
    (4, "ünïcödé\n\nand more", '"'),
]


def _read_csv_folder(path):
    rows, headers = [], set()
    for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(f, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            headers.add(tuple(next(reader)))
            rows.extend(reader)
    return headers, rows


def test_csv_round_trip_with_python_reader(spark, scratch):
    df = spark.createDataFrame(TRICKY, "Id long, AboutMe string, Location string")
    out = os.path.join(scratch, "tricky_csv")
    write_csv(df, out)
    write_csv(df, out)
    headers, rows = _read_csv_folder(out)
    assert headers == {("Id", "AboutMe", "Location")}
    want = sorted([str(i), a or "", b or ""] for i, a, b in TRICKY)
    assert sorted(rows) == want


def test_empty_report_still_has_header(spark, scratch):
    df = spark.createDataFrame([], "Location string, Count long")
    out = os.path.join(scratch, "empty_csv")
    write_csv(df, out)
    headers, rows = _read_csv_folder(out)
    assert headers == {("Location", "Count")} and rows == []


def test_single_file_in_order_and_replaced(spark, scratch):
    users = user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    folder = os.path.join(scratch, "single", "nested")
    for _ in range(2):
        path = write_single_csv(reports.reputation_order(users), folder, "AllUsersOrderedByReputation.csv")
    assert sorted(os.listdir(folder)) == ["AllUsersOrderedByReputation.csv"]
    with open(path, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["DisplayName", "Reputation"]
    want = [(r.DisplayName or "", "" if r.Reputation is None else str(r.Reputation))
            for r in reports.users_by_reputation(users).orderBy("position").collect()]
    assert [tuple(r) for r in rows[1:]] == want


def test_positions_are_a_permutation_in_order(spark):
    users = user_profiles(spark, os.path.join(data_root(), "sf0.01")).repartition(7)
    rows = reports.users_by_reputation(users).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [((r.Reputation is not None, r.Reputation or 0), (r.DisplayName is not None, r.DisplayName or "")) for r in rows]
    assert keys == sorted(keys)
    preview = reports.report_preview(users).orderBy("position").collect()
    assert [tuple(r) for r in preview] == [tuple(r) for r in rows[:20]]


def test_report_batch_writes_six_sorted_exports(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch, "batch")
    counts = {r.report: r.rows for r in dump_jobs.user_report_job(spark, d, out).collect()}
    assert set(counts) == set(reports.REPORT_FILES)
    for name, n in counts.items():
        headers, rows = _read_csv_folder(os.path.join(out, name))
        assert len(headers) == 1 and len(rows) == n
    _, years = _read_csv_folder(os.path.join(out, "UsersGroupedByRegistrationYear.csv"))
    keys = [(y != "", int(y) if y else 0) for y, _ in years]
    assert keys == sorted(keys)


def test_preview_is_a_top_k(spark):
    users = user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    top = reports.preview(reports.reputation_order(users))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert top.count() == 20
