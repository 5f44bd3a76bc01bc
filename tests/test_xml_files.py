"""File readers on small XML files written by the test (made-up users)."""

import datetime as dt
import os

from dumpworks.functions.dates import with_registration_date
from dumpworks.operators import reports
from dumpworks.operators.xml_schema import schema_rows
from dumpworks.sources import xml_files

# Made-up users; the last row is deliberately cut short.
ATTRIBUTE_FILE = """<?xml version="1.0" encoding="utf-8"?>
<users>
  <row Id="-7" Reputation="9" CreationDate="2019-12-31T23:59:59.999" DisplayName="Robot" Location="Alder, ZZ" AboutMe="&lt;p&gt;Likes &quot;MAPS&quot;, tea&#xD;&#xA;and rain&lt;/p&gt;&#xA;" />
  <row Id="20" Reputation="100" CreationDate="2020-01-01T00:00:00.000" DisplayName="D'Arcy" Location="Alder, ZZ" AboutMe="it's a_b, 100% sure" Age="30" />
  <row Id="21" Reputation="20" CreationDate="2020-01-15T08:00:00.000" DisplayName="Zoë" Location="alder, zz" AboutMe="&lt;a href=&quot;https://example.org/maps?a=1&amp;amp;b=2&quot;&gt;axb&lt;/a&gt;" />
  <row Id="22" Reputation="20" CreationDate="2020-02-30T10:00:00.000" DisplayName="Blank" Location="" AboutMe="" />
  <row Id="23" CreationDate="unknown" DisplayName="Sparse" />
  <row Id="24" Reputation="5" DisplayName="cut sh
</users>
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


def test_attribute_and_element_forms_agree(spark, scratch):
    src = _write(os.path.join(scratch, "xml_attr"), "Users.xml", ATTRIBUTE_FILE)
    attr = xml_files.read_attribute_users(spark, src)
    bad = [r.line for r in xml_files.unexpected_attribute_lines(spark, src).collect()]
    assert bad == ['  <row Id="24" Reputation="5" DisplayName="cut sh']
    dst = os.path.join(scratch, "xml_elem")
    xml_files.reshape_attribute_files(spark, src, dst)
    documents = xml_files.read_dump_documents(spark, dst).good_records().drop("dump_file", "line_no")
    for elem in (xml_files.read_element_users(spark, dst), documents):
        assert sorted(map(tuple, elem.collect()), key=repr) == sorted(map(tuple, attr.collect()), key=repr)
    robot = attr.where("Id = -7").first()
    assert robot.AboutMe == '<p>Likes "MAPS", tea\r\nand rain</p>\n'


def test_fixture_expectations(spark, scratch):
    src = _write(os.path.join(scratch, "xml_attr2"), "Users.xml", ATTRIBUTE_FILE)
    users = with_registration_date(xml_files.read_attribute_users(spark, src))
    assert [r.Reputation for r in reports.users_by_reputation(users).orderBy("position").collect()] == [None, 9, 20, 20, 100]
    loc = {r.Location: r.Count for r in reports.users_by_location(users).collect()}
    assert loc == {"Alder, ZZ": 2, "alder, zz": 1, None: 2}
    kept = with_registration_date(xml_files.read_attribute_users(spark, src, empty_as_null=False))
    loc = {r.Location: r.Count for r in reports.users_by_location(kept).collect()}
    assert loc == {"Alder, ZZ": 2, "alder, zz": 1, "": 1, None: 1}
    years = {r.Year: r.Count for r in reports.users_by_year(users).collect()}
    assert years == {None: 1, 2019: 1, 2020: 3}
    months = {r.MonthYear: r.Count for r in reports.users_by_month(users).collect()}
    assert months == {None: 1, "2019-12": 1, "2020-01": 2, "2020-03": 1}
    assert users.where("Id = 22").first().CD == dt.date(2020, 3, 1)
    names = lambda term, literal=False: {r.DisplayName for r in reports.search_about_me(users, term, literal).collect()}
    assert names("Maps") == {"Robot", "Zoë"}
    assert names("a_b") == {"D'Arcy", "Zoë"} and names("a_b", True) == {"D'Arcy"}
    assert names("tea%rain") == {"Robot"} and names("") == {"Robot", "D'Arcy", "Zoë"}


def test_books_and_schema_from_files(spark, scratch):
    # A made-up two-book catalog.
    catalog = """<?xml version="1.0"?>
<catalog>
   <book id="bk1" lang="en">
      <author>Last, First</author>
      <author>Other, Name</author>
      <title> A Title </title>
      <genre>Poetry</genre>
      <price>4.95</price>
      <publish_date>2000-10-01</publish_date>
      <series><name>S</name><no>2</no></series>
      <description>line one,
      line two</description>
   </book>
   <book id="bk2">
      <author>Solo, Han</author>
      <title>B</title>
      <price>5.5</price>
      <publish_date>2001-01-02</publish_date>
      <description>x</description>
   </book>
</catalog>
"""
    folder = _write(os.path.join(scratch, "catalog_xml"), "catalog.xml", catalog)
    books = {r._id: r for r in xml_files.read_books(spark, folder).collect()}
    assert books["bk1"].author == ["Last, First", "Other, Name"] and books["bk1"].title == "A Title"
    assert books["bk1"].description == "line one,\n      line two"
    assert books["bk2"].author == ["Solo, Han"] and books["bk2"]._lang is None
    schema = {r.name: r.type for r in xml_files.xml_schema_rows(spark, folder, "book").collect()}
    assert schema["price"] == "double" and schema["author"] == "array<string>" and schema["_id"] == "string"
    assert schema["series"].startswith("struct<")


def test_malformed_records_are_reported_and_not_returned(spark, scratch):
    # Made-up users; the second of each file is damaged on purpose.
    elements = "<users>\n<user><Id>1</Id></user>\n<user><Id>2</Id><Age>3</user>\n</users>\n"
    folder = _write(os.path.join(scratch, "xml_damaged"), "Users.xml", elements)
    assert [r.Id for r in xml_files.read_element_users(spark, folder).collect()] == [1]
    parsed = xml_files.read_dump_documents(spark, folder)
    assert [r.Id for r in parsed.good_records().collect()] == [1]
    assert [(r.line_no, r.dump_file.endswith("/Users.xml")) for r in parsed.bad_records().collect()] == [(3, True)]
    rows = '<users>\n<row Id="1"/>\n<row Id="2"/><row Id="3"/>\n</users>\n'
    folder = _write(os.path.join(scratch, "xml_two_rows"), "Users.xml", rows)
    assert [r.Id for r in xml_files.read_attribute_users(spark, folder).collect()] == [1]
    assert [r.line for r in xml_files.unexpected_attribute_lines(spark, folder).collect()] == ['<row Id="2"/><row Id="3"/>']


def test_inferred_types_ignore_cdata_comments_and_line_breaks(spark):
    # Made-up catalog entry.
    text = "<book><price>\n 5.95\n</price><note><![CDATA[a <b>bold</b> word]]></note><year><![CDATA[1999]]></year><!-- <gone>1</gone> --><day>2000-01-02<!-- x --></day></book>"
    entries = spark.createDataFrame([(1, text)], "entry int, text string")
    found = {r["name"]: r["type"] for r in schema_rows(entries).collect()}
    assert found == {"price": "double", "note": "string", "year": "bigint", "day": "date"}


def test_lines_of_split_files_are_numbered(spark, scratch):
    rows = [f"<row Id=\"{k}\"/>" for k in range(5000)]
    folder = _write(os.path.join(scratch, "xml_split"), "a b.xml", "\n".join(["<users>", *rows, "</users>"]))
    _write(folder, "é.xml", "<users>\n<user><Id>1</Id></user>\n<user>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        lines = xml_files.document_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        found = {(r.dump_file.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
        assert len(found) == 5005 and all(found["a%20b.xml", k + 2] == row for k, row in enumerate(rows))
        parsed = xml_files.read_dump_documents(spark, folder)
        assert (parsed.good_records().count(), parsed.bad_records().count()) == (5001, 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_schema_of_any_depth(spark):
    # Made-up entries.
    texts = [
        '<book id="1"><a><b><c at="x">1</c><c>2.5</c></b><b><d>2000-01-02</d></b></a><e/></book>',
        '<book><a lang="de"><b><d/></b></a><a><b/></a><f>7<g/></f></book>', "<book><broken></book>", "<book/>",
    ]
    found = schema_rows(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["name"]: r["type"] for r in found} == {
        "_id": "bigint", "a": "array<struct<_lang:string,b:array<struct<c:array<double>,d:date>>>>", "e": "string", "f": "struct<g:string>",
    }
