"""Find the ``<user>`` elements of XML documents that are stored line by line.

A document is read in chunks of lines, many at once. What a tag means depends on what came
before: it may lie in a comment or a CDATA section, or close a record that an earlier
chunk opened. So every chunk is first reduced to how it changes that state, whatever the state
is at its start; these changes are combined in order, one small row for each chunk; and
then each chunk is cut into records, knowing its own start. Only pieces of records that
cross a chunk's end and are closed later are gathered again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = re.compile(r"<!--|<!\[CDATA\[|<user(?=[\s/>]|\Z)(?:[^<>]*/>)?|</user\s*>")
_ENDS = {"<!--": "-->", "<![CDATA[": "]]>"}
_STATES = ("", "-->", "]]>")
"""What ends the section that a place lies in: none, a comment or CDATA."""

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.DOTALL)
_FRAME = re.compile(r"\s*(?:<\?xml.*\?>|</?users>)?\s*")


def user_tags(text: str, inside: str = "") -> tuple[list[tuple[int, int, str]], str]:
    """The user tags of ``text`` outside comments and CDATA, as (start, end, kind), and what section the text ends in.

    The kind is ``open``, ``close`` or ``empty`` (a self-closed tag).
    """
    tags, at = [], 0
    while True:
        if inside:
            end = text.find(inside, at)
            if end < 0:
                return tags, inside
            at = end + len(inside)
        mark = _MARK.search(text, at)
        if not mark:
            return tags, ""
        inside, at = _ENDS.get(mark[0], ""), mark.end()
        if not inside:
            kind = "close" if mark[0].startswith("</") else "empty" if mark[0].endswith("/>") else "open"
            tags.append((mark.start(), at, kind))


def _changes(batches):
    """For each chunk and each section it may start in: the section it ends in, its first tag's kind and whether its last tag opens a record."""
    for batch in batches:
        rows = []
        for file, chunk, marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = "\n".join(m["norm"] for m in marks)
            for state in _STATES:
                tags, end = user_tags(text, state)
                rows.append((file, chunk, state, end, tags[0][2] if tags else None, bool(tags) and tags[-1][2] == "open"))
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["dump_file", "chunk", "state", "end", "first", "opens"])


def _starts(table: pa.Table) -> pa.Table:
    """How each chunk of a file starts: its section, and the chunk that opened a record which it continues."""
    changes: dict[int, dict] = {}
    for row in table.to_pylist():
        changes.setdefault(row["chunk"], {})[row["state"]] = row
    rows, closed, inside, opened = [], set(), "", None
    for chunk in sorted(changes):
        own = changes[chunk][inside]
        rows.append([chunk, inside, opened])
        if own["first"] is not None:
            if own["first"] == "close" and opened is not None:
                closed.add(opened)
            opened = chunk if own["opens"] else None
        inside = own["end"]
    return pa.table({
        "dump_file": pa.array([table.column("dump_file")[0].as_py()] * len(rows), pa.string()),
        "chunk": pa.array([r[0] for r in rows], pa.int64()),
        "inside": pa.array([r[1] for r in rows], pa.string()),
        "opened_in": pa.array([r[2] for r in rows], pa.int64()),
        "continued": pa.array([r[2] in closed for r in rows], pa.bool_()),
        "closed_later": pa.array([r[0] in closed for r in rows], pa.bool_()),
    })


def _cut(table: pa.Table) -> pa.Table:
    """The records, pieces of records and stray lines of one chunk."""
    table = table.sort_by("line_no")
    numbers, lines = table.column("line_no").to_pylist(), table.column("norm").to_pylist()
    file, chunk, inside, opened_in, continued, closed_later = (
        table.column(c)[0].as_py() for c in ("dump_file", "chunk", "inside", "opened_in", "continued", "closed_later")
    )
    text = "\n".join(lines)
    ends = list(accumulate(len(x) + 1 for x in lines))
    rows, gaps = [], []

    def add(kind: str, start: int, end: int, owner: int | None = None) -> None:
        first, last = (min(bisect_right(ends, at), len(lines) - 1) for at in (start, max(start, end - 1)))
        content = {"closed": text[start:end], "unclosed": lines[first]}.get(kind)
        rows.append((kind, owner, numbers[first], numbers[last], content))

    start, at = (-1 if opened_in is not None else None), 0  # where the open record starts; -1: in an earlier chunk
    for begin, end, kind in user_tags(text, inside)[0]:
        if kind == "close" and start is not None:
            add("closed", max(start, 0), end, opened_in if start < 0 else None)
            start, at = None, end
        elif kind != "close":
            if start is None:
                gaps.append((at, begin))
            elif start >= 0:
                add("unclosed", start, begin)
            elif begin:
                add("rest", 0, begin, opened_in)
            start = begin
            if kind == "empty":
                add("closed", begin, end)
                start, at = None, end
    if start is None:
        gaps.append((at, len(text)))
    elif start < 0:
        add("closed" if continued else "rest", 0, len(text), opened_in)
    else:
        add("closed" if closed_later else "unclosed", start, len(text), chunk)

    for begin, end in gaps:
        between = text[begin:end]
        if begin == 0 and inside == "-->":
            between = "<!--" + between
        between = _COMMENT.sub(lambda m: "\n" * m[0].count("\n"), between)
        line = bisect_right(ends, begin)
        rows += [("stray", None, numbers[line + k], numbers[line + k], None) for k, part in enumerate(between.split("\n")) if not _FRAME.fullmatch(part)]
    kinds, owners, firsts, lasts, contents = zip(*rows, strict=True) if rows else [()] * 5
    return pa.table({
        "dump_file": pa.array([file] * len(rows), pa.string()), "chunk": pa.array([chunk] * len(rows), pa.int64()), "kind": pa.array(kinds, pa.string()),
        "owner": pa.array(owners, pa.int64()), "line_no": pa.array(firsts, pa.int64()), "end_line": pa.array(lasts, pa.int64()), "text": pa.array(contents, pa.string()),
    })


def cut_documents(lines: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Cut documents (dump_file, line_no and norm, a line's text) at their user tags.

    The rows are what :func:`whole_records` puts together and, with the kind ``stray``, the lines
    with text outside records, comments and the document frame.
    """
    lines = lines.select("dump_file", "line_no", "norm", F.floor(F.col("line_no") / chunk_size).alias("chunk"))
    marked = F.col("norm").contains("user") | F.col("norm").contains("<!") | F.col("norm").contains("-->") | F.col("norm").contains("]]>")
    marks = lines.groupBy("dump_file", "chunk").agg(F.sort_array(F.collect_list(F.when(marked, F.struct("line_no", "norm")))).alias("marks"))
    changes = marks.mapInArrow(_changes, "dump_file string, chunk long, state string, end string, first string, opens boolean")
    starts = changes.groupBy("dump_file").applyInArrow(
        _starts, "dump_file string, chunk long, inside string, opened_in long, continued boolean, closed_later boolean"
    )
    cut = lines.join(starts, ["dump_file", "chunk"]).groupBy("dump_file", "chunk").applyInArrow(
        _cut, "dump_file string, chunk long, kind string, owner long, line_no long, end_line long, text string"
    )
    return cut


def whole_records(cut: DataFrame) -> DataFrame:
    """The records: dump_file, line_no (of the opening tag), end_line, text and ``closed``.

    A record that another one follows before it is closed, or that the file ends in, has its first line as text.
    """
    closed = F.col("kind") == "closed"
    own = cut.where("owner is null and kind <> 'stray'").select("dump_file", "line_no", "end_line", "text", closed.alias("closed"))
    crossing = cut.where("owner is not null").groupBy("dump_file", "owner").agg(
        F.min("line_no").alias("line_no"), F.max("end_line").alias("end_line"),
        F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("pieces"), F.bool_and(closed).alias("closed"),
    )
    return own.unionByName(crossing.select("dump_file", "line_no", "end_line", F.array_join("pieces.text", "\n").alias("text"), "closed"))
