"""XML elements of any shape: turn attributes into children, and list what elements hold.

Both read an element's parser events in order, so names, depth and number of its
parts may be anything. They run inside tasks, one record at a time.
"""

from __future__ import annotations

from itertools import batched
from xml.parsers.expat import ExpatError, ParserCreate
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame

_LINE_ENDS = {"\n": "&#10;", "\r": "&#13;"}


def attributes_to_elements(xml: str, rename: dict[str, str]) -> str | None:
    """The element with each attribute as a child of the same name and value, ahead of all other content.

    Elements are renamed by ``rename``; all else is kept, comments included. The result is one line, as line ends
    in text are written as references. None if ``xml`` is not a well-formed element.
    """
    out: list[str] = []

    def start(name, attributes):
        pairs = list(batched(attributes, 2))
        declared = [f' {k}="{escape(v, {chr(34): "&quot;"} | _LINE_ENDS)}"' for k, v in pairs if k.split(":")[0] == "xmlns"]
        out.append(f"<{rename.get(name, name)}{''.join(declared)}>")
        out.extend(f"<{k}>{escape(v, _LINE_ENDS)}</{k}>" for k, v in pairs if k.split(":")[0] != "xmlns")

    parser = ParserCreate()
    parser.ordered_attributes = True
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda name: out.append(f"</{rename.get(name, name)}>")
    parser.CharacterDataHandler = lambda text: out.append(escape(text, _LINE_ENDS))
    parser.CommentHandler = lambda text: out.append(f"<!--{text}-->".replace("\n", " "))
    parser.ProcessingInstructionHandler = lambda name, text: out.append(f"<?{name} {text}?>".replace("\n", " "))
    try:
        parser.Parse(xml, True)
    except ExpatError:
        return None
    return "".join(out)


def element_values(xml: str) -> list[tuple[str, str]]:
    """(path, text) of each element that has no child elements, or text of its own besides white space."""
    path: list[str] = []
    texts: list[list[str]] = []
    parents: list[bool] = []
    places: list[int] = []
    found: list[tuple[str, str] | None] = []

    def start(name, _):
        if parents:
            parents[-1] = True
        path.append(name)
        texts.append([])
        parents.append(False)
        places.append(len(found))
        found.append(None)

    def end(_):
        text = "".join(texts.pop())
        if not parents.pop() or text.strip(" \t\r\n"):
            found[places[-1]] = ("/".join(path), text)
        path.pop()
        places.pop()

    parser = ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda text: texts[-1].append(text)
    parser.Parse(xml, True)
    return [x for x in found if x]


def reshape_elements(records: DataFrame, rename: dict[str, str]) -> DataFrame:
    """Apply :func:`attributes_to_elements` to ``records`` (file, record, xml); malformed elements give null."""

    def run(batches):
        for batch in batches:
            yield batch.set_column(2, "xml", pa.array([attributes_to_elements(x, rename) for x in batch.column(2).to_pylist()], pa.string()))

    return records.select("file", "record", "xml").mapInArrow(run, "file string, record long, xml string")


def values_of(records: DataFrame) -> DataFrame:
    """One row for each value of ``records`` (file, record, xml): file, record, path and value."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                rows = [(f, r, *x) for f, r, xml in zip(*(c.to_pylist() for c in part.columns), strict=True) for x in element_values(xml)]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["file", "record", "path", "value"])

    return records.select("file", "record", "xml").mapInArrow(run, "file string, record long, path string, value string")
