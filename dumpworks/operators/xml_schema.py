"""The schema of XML elements of any depth, inferred from all of them.

Every element of every record becomes one small fact about its path: what its text could
be read as, whether it has children, whether its parent holds it twice. Facts merge in any order,
so one aggregation by path sums up the whole table, and the schema is put together from a row for each path.
"""

from __future__ import annotations

from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.operators.xml_fields import value_kinds

_KINDS = {"k_int": "bigint", "k_dec": "double", "k_date": "date", "k_ts": "timestamp"}
"""Types by the flag that all values must have, the first that fits."""


def element_facts(xml: str, attribute_prefix: str) -> list[tuple[str, str, bool, bool]]:
    """(path, trimmed text, has children, occurred before in its parent) of all elements and attributes below the root.

    A record that is not well-formed gives none.
    """
    found: list[tuple[str, str, bool, bool]] = []
    path: list[str] = []
    open_elements: list[tuple[list[str], set[str]]] = []  # text and children's names
    repeats: list[bool] = []

    def start(name, attributes):
        repeats.append(bool(open_elements) and name in open_elements[-1][1])
        if open_elements:
            open_elements[-1][1].add(name)
            path.append(name)
        found.extend(("/".join([*path, attribute_prefix + k]), v.strip(" \t\r\n"), False, False) for k, v in attributes.items())
        open_elements.append(([], set()))

    def end(_):
        text, children = open_elements.pop()
        repeated = repeats.pop()
        if path:
            found.append(("/".join(path), "".join(text).strip(" \t\r\n"), bool(children), repeated))
            path.pop()

    parser = ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda text: open_elements[-1][0].append(text)
    try:
        parser.Parse(xml, True)
    except ExpatError:
        return []
    return found


def schema_rows(records: DataFrame, attribute_prefix: str = "_") -> DataFrame:
    """Inferred schema of XML records (column ``text``): ``name``, ``type`` and ``nullable`` of each top-level field.

    Attributes become ``<prefix><name>``; an element that some parent holds twice is an array; one with children is
    a struct of these and its attributes, sorted by name. Other elements are typed by their non-empty values; their own
    attributes do not count. One row for each element path reaches the driver, as with any schema.
    """

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                rows = [x for text in part.column(0).to_pylist() for x in element_facts(text, attribute_prefix)]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["path", "value", "nested", "repeated"])

    facts = records.select("text").mapInArrow(run, "path string, value string, nested boolean, repeated boolean")
    facts = facts.select("path", "value", "nested", "repeated", *value_kinds(F.col("value")))
    fits = [F.bool_and(F.when(F.col("value") != "", F.col(k))).alias(k) for k in _KINDS]
    summary = {r["path"]: r for r in facts.groupBy("path").agg(F.bool_or("nested").alias("nested"), F.bool_or("repeated").alias("repeated"), *fits).collect()}
    children: dict[str, list[str]] = {}
    for path in sorted(summary):
        children.setdefault(path.rpartition("/")[0], []).append(path)

    def kind(path: str) -> str:
        own = summary[path]
        if own["nested"]:
            found = f"struct<{','.join(f'{x.rpartition("/")[2]}:{kind(x)}' for x in children[path])}>"
        else:
            found = next((name for flag, name in _KINDS.items() if own[flag]), "string")
        return f"array<{found}>" if own["repeated"] else found

    return records.sparkSession.createDataFrame([(path, kind(path), True) for path in children.get("", [])], "name string, type string, nullable boolean")
