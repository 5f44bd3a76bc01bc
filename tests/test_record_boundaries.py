"""Text around a record must make it bad, not vanish. All lines here are made up."""

import datetime

import pytest

from dumpworks.functions.entities import decode_entities
from dumpworks.sinks.csv import write_single_csv
from dumpworks.sources.dumps import parse_dumps


def _parsed(spark, form, lines):
    rows = spark.createDataFrame([("f.xml", k, line) for k, line in enumerate(lines, 1)], "dump_file string, line_no bigint, line string")
    info = [("f.xml", "s", datetime.date(2020, 1, 1), form, datetime.datetime(2020, 1, 2), 1)]
    files = spark.createDataFrame(info, "dump_file string, site string, snapshot_date date, form string, arrived_at timestamp, declared_rows bigint")
    return parse_dumps(rows, files)


def _numbers(df):
    return sorted(r["line_no"] for r in df.select("line_no").collect())


def test_text_after_a_row_is_quarantined(spark):
    lines = ["<users>", '<row Id="1" />', '<row Id="2" />junk', '<row Id="3"/><row Id="4"/>', '<row Id="5" AboutMe="a > b"/>', '<row Id="x6"/>', "</users>"]
    parsed = _parsed(spark, "attribute", lines)
    assert sorted(r["Id"] for r in parsed.good_records().collect()) == [1, 5]
    assert _numbers(parsed.quarantined_lines()) == [3, 4, 6]
    assert _numbers(parsed.quarantined_lines("well_formed")) == [3, 4]


def test_several_users_on_a_line(spark):
    lines = ["<users>", "<user><Id>1</Id></user>", "<user><Id>2</Id>", "</user><user><Id>3</Id></user>", "<user><Id>4</Id></user>", "</users>"]
    parsed = _parsed(spark, "element", lines)
    assert sorted(r["Id"] for r in parsed.good_records().collect()) == [1, 2, 3, 4]
    assert _numbers(parsed.quarantined_lines()) == []


def test_leading_zeros_in_references(spark):
    df = spark.createDataFrame([("it&#00000039;s &#x0000027;x&#x0000000041;",)], "t string")
    assert df.select(decode_entities("t")).first()[0] == "it's 'xA"


def test_failed_single_file_export_leaves_the_folder_as_it_was(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("x")
    with pytest.raises(Exception):
        write_single_csv(spark.range(3).selectExpr("raise_error('made to fail') as x"), str(tmp_path), "out.csv")
    assert [p.name for p in tmp_path.iterdir()] == ["kept.txt"]
