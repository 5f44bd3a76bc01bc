"""Flatten nested XML entries into linked tables.

An element that repeats within its parent needs rows of its own; every other element fits into a
column of the row around it. Which elements repeat is found from all entries first. Both
steps read one entry at a time, inside tasks; only names of tables and columns reach the driver.
"""

from __future__ import annotations

from collections import Counter
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = " \t\r\n"


def repeated_paths(xml: str, root: str) -> set[str] | None:
    """Paths of elements that occur twice in one parent. None if ``xml`` is not one well-formed ``root`` element."""
    found: set[str] = set()
    open_elements: list[tuple[str, set[str]]] = [("", set())]

    def start(name, _):
        path, names = open_elements[-1]
        own = f"{path}/{name}" if path else name
        if name in names:
            found.add(own)
        names.add(name)
        open_elements.append((own, set()))

    parser = ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, lambda _: open_elements.pop()
    try:
        parser.Parse(xml, True)
    except ExpatError:
        return None
    return found if open_elements[0][1] == {root} else None


def table_rows(xml: str, tables: set[str]) -> list[tuple[str, int, int | None, dict[str, str]]]:
    """The rows of a well-formed entry: table, row number, number of the row around it, and values by column.

    ``tables`` are paths of elements, the root's included. Values are trimmed, and empty ones left out.
    A column is named by its path below the row's element; attributes have ``_`` before their name, and the
    row element's own text is ``_VALUE``. If an element is itself named like an attribute's column, it replaces that.
    """
    rows: list[tuple[str, int, int | None, dict[str, str]]] = []
    counts: Counter[str] = Counter()
    open_elements: list[tuple[str, tuple, str, list[str]]] = []  # path, row, column and text

    def start(name, attributes):
        path, row, column, _ = open_elements[-1] if open_elements else ("", None, "", [])
        path = f"{path}/{name}" if path else name
        if path in tables:
            counts[path] += 1
            row, column = (path, counts[path], row and row[1], {}), ""
            rows.append(row)
        else:
            column = f"{column}/{name}" if column else name
        for k, v in attributes.items():
            if v := v.strip(BLANK):
                row[3][f"{column}/_{k}" if column else f"_{k}"] = v
        open_elements.append((path, row, column, []))

    def end(_):
        _, row, column, text = open_elements.pop()
        if value := "".join(text).strip(BLANK):
            row[3][column or "_VALUE"] = value

    parser = ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda text: open_elements[-1][3].append(text)
    parser.Parse(xml, True)
    return rows


def entry_tables(entries: DataFrame, root: str) -> DataFrame:
    """For each of ``entries`` (file, record, xml): whether it is ``well_formed`` and which ``paths`` repeat in it."""

    def run(batches):
        for batch in batches:
            found = [repeated_paths(x or "", root) for x in batch.column(2).to_pylist()]
            paths = pa.array([sorted(x or ()) for x in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x is not None for x in found], pa.bool_()), paths], ["file", "record", "xml", "well_formed", "paths"])

    return entries.select("file", "record", "xml").mapInArrow(run, "file string, record long, xml string, well_formed boolean, paths array<string>")


def flattened(entries: DataFrame, tables: set[str]) -> DataFrame:
    """All :func:`table_rows` of well-formed ``entries``: name, file, record, row_no, parent_row_no and ``fields``, a map."""
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string())]
    names = ["name", "file", "record", "row_no", "parent_row_no", "fields"]

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                rows = [(t, f, r, n, up, list(v.items())) for f, r, xml in zip(*(c.to_pylist() for c in part.columns), strict=True) for t, n, up, v in table_rows(xml, tables)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return entries.select("file", "record", "xml").mapInArrow(run, "name string, file string, record long, row_no long, parent_row_no long, fields map<string,string>")
