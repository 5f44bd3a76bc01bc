"""Records of element-form files are found by their tags. All lines here are made up."""

import datetime

import pytest

from dumpworks.sources.dumps import parse_dumps

DOCUMENT = """<?xml version="1.0"?>
<users>
<user><Id>1</Id></user><user><Id>2</Id></user>
<user><Id>3</Id>
</user><user><Id>4</Id></user ><user>
<Id>5</Id><AboutMe><![CDATA[an </user> and <!-- in text]]></AboutMe></user><!-- after -->
<!-- <user><Id>6</Id></user>
<user><Id>7</Id></user>
--><user
><Id>8</Id></user>
<user/> stray
<user><Id>9</Id>
<Location>cut short
<user><Id>10</Id><Location><!-- of no
concern -->Here</Location></user>
</user>
<user><Id>11</Id><AboutMe><![CDATA[
<user>
]]></AboutMe></user></users>
<user><Id>12</Id>
unclosed
unclosed"""


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 1000])
def test_records_are_cut_at_tags(spark, chunk):
    lines = DOCUMENT.split("\n")
    rows = spark.createDataFrame([("f.xml", k, line) for k, line in enumerate(lines, 1)], "dump_file string, line_no bigint, line string")
    info = [("f.xml", "s", datetime.date(2020, 1, 1), "element", datetime.datetime(2020, 1, 2), 1)]
    files = spark.createDataFrame(info, "dump_file string, site string, snapshot_date date, form string, arrived_at timestamp, declared_rows bigint")
    parsed = parse_dumps(rows, files, chunk_size=chunk)
    good = {r.Id: r for r in parsed.good_records().collect()}
    assert sorted(good, key=lambda k: k or 0) == [None, 1, 2, 3, 4, 5, 8, 10, 11]
    assert [good[k].line_no for k in (1, 2, 3, 4, 5, 8, 10, 11)] == [3, 3, 4, 5, 5, 9, 14, 17]
    assert (good[5].AboutMe, good[10].Location, good[11].AboutMe) == ("an </user> and <!-- in text", "Here", "\n<user>\n")
    assert sorted(r.line_no for r in parsed.bad_records().collect()) == [12, 20]
    assert sorted(r.line_no for r in parsed.quarantined_lines().collect()) == [11, 12, 13, 16, 20, 21, 22]
