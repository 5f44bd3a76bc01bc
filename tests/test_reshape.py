"""Attributes become elements. Compared with Python's XML parser and with the parsed source."""

import os
import threading
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from dumpworks.operators.xml_trees import attributes_to_elements, element_values
from dumpworks.sinks.csv import write_single_csv


def plain_values(element, path=""):
    path = f"{path}/{element.tag}".lstrip("/")
    own = (element.text or "") + "".join(c.tail or "" for c in element)
    found = [(path, own)] if not len(element) and not element.attrib or own.strip() else []
    found += [(f"{path}/{k}", v) for k, v in element.attrib.items()]
    return found + [x for child in element for x in plain_values(child, path)]


# Made-up elements.
ELEMENTS = [
    '<row Id="1" Odd-Name="a &amp;&#10;&#13;&lt;b&gt; \'q\'" Empty=""/>', "<row/>", "<row>text<b c='1'>in<d/>ner</b> tail</row>",
    '<book id="x"><series name="n"><no>1</no><no at="2"> 2 </no></series><!-- note --><t><![CDATA[<&]]></t></book>', "<a>" * 3000 + "</a>" * 3000,
]


@pytest.mark.parametrize("xml", ELEMENTS)
def test_every_attribute_becomes_an_element(xml):
    shaped = attributes_to_elements(xml, {})
    assert "\n" not in shaped and "\r" not in shaped
    if len(xml) < 5000:  # Python's tree functions are recursive
        assert sorted(element_values(shaped)) == sorted(plain_values(ET.fromstring(xml)))
        assert not any(e.attrib for e in ET.fromstring(shaped).iter())


@pytest.mark.parametrize("xml", ["<row Id='1'", "<row/><row/>", "<row a='1' a='2'/>", "<row>&unknown;</row>", "", "<row Id='&'/>"])
def test_malformed_elements(xml):
    assert attributes_to_elements(xml, {}) is None


def test_single_file_keeps_order_over_many_parts(spark, tmp_path):
    rows = spark.range(5000).select(F.hash("id").alias("x,y"), F.lit('a "b"\nc').alias("t")).repartition(7).orderBy("x,y")
    (tmp_path / "out.csv").write_text("old")
    write_single_csv(rows, str(tmp_path), "out.csv")
    lines = (tmp_path / "out.csv").read_text().split('\n')
    assert lines[0] == '"x,y",t' and [p.name for p in tmp_path.iterdir()] == ["out.csv"]
    values = [int(x.split(",")[0]) for x in lines[1:-1:2]]
    assert len(values) == 5000 and values == sorted(values)
    write_single_csv(rows.limit(0), str(tmp_path), "none.csv")
    assert (tmp_path / "none.csv").read_text() == '"x,y",t\n'
