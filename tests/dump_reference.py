"""A plain-Python reading of the dump files, one file at a time, used by the
tests as an independent statement of what the Spark parser must produce."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import duckdb

FIELDS = ["Id", "Reputation", "CreationDate", "DisplayName", "LastAccessDate", "WebsiteUrl", "Location",
          "AboutMe", "Views", "UpVotes", "DownVotes", "AccountId", "Age", "ProfileImageUrl"]
NUMERIC = {"Id", "Reputation", "Views", "UpVotes", "DownVotes", "AccountId", "Age"}


def _norm(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def _typed(values: dict) -> tuple | None:
    out = []
    for f in FIELDS:
        v = values.get(f)
        if v == "":
            v = None
        if f in NUMERIC and v is not None:
            if not re.fullmatch(r"[+-]?[0-9]+", v.strip()):
                return None
            v = int(v.strip())
            if not -(2**63) <= v < 2**63:
                return None
        out.append(v)
    return tuple(out)


def read_dumps(data_dir: str, raw: dict | None = None, good_lines: set | None = None):
    """Returns (good, bad): good maps (dump_file, line_no) to the 14 typed
    values; bad is the set of (dump_file, line_no) of bad records. When
    ``raw`` is a dict it receives, for every well-formed record, the list of
    (name, text) pairs of its attributes or children. When ``good_lines``
    is a set it receives (dump_file, line_no) of every line of a good record."""
    con = duckdb.connect()
    files = dict(con.execute(
        f"SELECT dump_file, arg_min(form, arrived_at) FROM read_parquet('{data_dir}/dump_files.parquet') GROUP BY 1"
    ).fetchall())
    lines: dict[str, list] = {}
    for f, n, line in con.execute(
        f"SELECT dump_file, line_no, line FROM read_parquet('{data_dir}/dump_lines.parquet') ORDER BY 1, 2"
    ).fetchall():
        if f in files:
            lines.setdefault(f, []).append((n, line))
    good, bad = {}, set()
    for f, rows in lines.items():
        if files[f] == "attribute":
            for n, line in rows:
                text = _norm(line)
                if not text.lstrip(" \t").startswith("<row"):
                    continue
                try:
                    root = ET.fromstring(text)
                except ET.ParseError:
                    bad.add((f, n))
                    continue
                if root.tag != "row":
                    bad.add((f, n))
                    continue
                values = dict(root.attrib)
                if raw is not None:
                    raw[(f, n)] = list(root.attrib.items())
                typed = _typed(values)
                if typed is None:
                    bad.add((f, n))
                else:
                    good[(f, n)] = typed
                    if good_lines is not None:
                        good_lines.add((f, n))
        else:
            start, buf, nums = None, [], []
            records = []
            for n, line in rows:
                text = _norm(line)
                if re.match(r"[ \t]*<user([ \t][^>]*)?/?>", text):
                    if start is not None:
                        records.append((start, buf, nums, False))
                    start, buf, nums = n, [text], [n]
                elif start is not None:
                    buf.append(text)
                    nums.append(n)
                if start is not None and ("</user>" in text or re.match(r"[ \t]*<user([ \t][^>]*)?/>", text)):
                    records.append((start, buf, nums, True))
                    start, buf, nums = None, [], []
            if start is not None:
                records.append((start, buf, nums, False))
            for n, buf, span, closed in records:
                if not closed:
                    bad.add((f, n))
                    continue
                try:
                    root = ET.fromstring("\n".join(buf))
                except ET.ParseError:
                    bad.add((f, n))
                    continue
                values = {c.tag: (c.text or "") for c in root}
                if raw is not None:
                    raw[(f, n)] = [(c.tag, c.text or "") for c in root]
                typed = _typed(values)
                if typed is None:
                    bad.add((f, n))
                else:
                    good[(f, n)] = typed
                    if good_lines is not None:
                        good_lines.update((f, k) for k in span)
    return good, bad
