"""Edge cases of the column functions on small rows built here."""

import datetime as dt

import pytest

from dumpworks.functions.dates import lenient_date
from dumpworks.functions.entities import decode_entities
from dumpworks.functions.html import html_to_text, words
from dumpworks.functions.search import contains_term, matches_term
from dumpworks.functions.text import fold_location, website_host

DATES = [
    ("2011-03-04T05:06:07.089", dt.date(2011, 3, 4)),
    ("2011-03-04", dt.date(2011, 3, 4)),
    ("2011-3-4", dt.date(2011, 3, 4)),
    (" 2011-03-04junk", dt.date(2011, 3, 4)),
    ("2011-03-04T23:30:00-08:00", dt.date(2011, 3, 4)),
    ("2011-02-30", dt.date(2011, 3, 2)),
    ("2011-13-01", dt.date(2012, 1, 1)),
    ("2011-00-00", dt.date(2010, 11, 30)),
    ("2011-03-045", None),
    ("2011", None),
    ("2011-03", None),
    ("2011/03/04", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


def test_lenient_date(spark):
    df = spark.createDataFrame(DATES, "s string, want date")
    got = df.select("s", "want", lenient_date("s").alias("got")).collect()
    for r in got:
        assert r.got == r.want, r.s


# The profile rows below are made up for these tests.
PROFILES = [
    ("Robot", '<p>Likes "MAPS", tea\r\nand rain</p>\n'),
    ("D'Arcy", "it's a_b, 100% sure"),
    ("Zoë", '<a href="https://example.org/maps?a=1&amp;b=2">axb</a>'),
    ("Blank", ""),
    ("Sparse", None),
]


@pytest.mark.parametrize(
    "term,literal,want",
    [
        ("Maps", False, {"Robot", "Zoë"}),
        ("a_b", False, {"D'Arcy", "Zoë"}),
        ("a_b", True, {"D'Arcy"}),
        ("it's", False, {"D'Arcy"}),
        ("tea%rain", False, {"Robot"}),
        ("", False, {"Robot", "D'Arcy", "Zoë", "Blank"}),
        ("100%", True, {"D'Arcy"}),
        ("\\", False, set()),
    ],
)
def test_search(spark, term, literal, want):
    df = spark.createDataFrame(PROFILES, "DisplayName string, AboutMe string")
    pred = contains_term("AboutMe", term) if literal else matches_term("AboutMe", term)
    assert {r.DisplayName for r in df.where(pred).collect()} == want


def test_decode_once(spark):
    cases = [("a &amp;lt; b", "a &lt; b"), ("&#38;amp;", "&amp;"), ("&#x1F600;&#233;", "\U0001F600é"),
             ("&eacute; &", "&eacute; &"), ("&quot;&apos;&#39;", "\"''"), ("x&#0;", "x&#0;"), (None, None)]
    df = spark.createDataFrame(cases, "s string, want string")
    for r in df.select("want", decode_entities("s").alias("got")).collect():
        assert r.got == r.want


def test_html_to_text(spark):
    src = "  <p>Hi &amp; bye</p>\r\n\r\n\r\n<ul>\n<li>a \t b</li>\n</ul>\n 1 < 2 "
    df = spark.createDataFrame([(src,)], "s string")
    text = df.select(html_to_text("s").alias("t")).first().t
    assert text == "Hi & bye\n\na b\n\n1 < 2"
    ws = df.select(words(html_to_text("s")).alias("w")).first().w
    assert ws == ["hi", "bye", "a", "b", "1", "2"]


def test_fold_and_host(spark):
    rows = [("  Port  Averly,\tZZ ", "https://User@Example.ORG:8080/x?y"), ("", "ftp://h.example#f"),
            (None, "example.com/x"), ("A", "   "), ("B", None)]
    df = spark.createDataFrame(rows, "loc string, url string")
    got = df.select(fold_location("loc").alias("f"), website_host("url").alias("h")).collect()
    assert [r.f for r in got] == ["port averly, zz", "", None, "a", "b"]
    assert [r.h for r in got] == ["example.org", "h.example", None, None, None]
