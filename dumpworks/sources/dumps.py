"""User dump files, stored line by line, parsed into user records.

``dump_lines`` holds every physical line of every dump file and
``dump_files`` says which files exist and in which form:

* **attribute form** -- one self-closing ``<row Id="..." ... />`` per line;
* **element form** -- ``<user>`` records with one child per field, values
  spanning several lines.

Both are parsed by Spark's XML parser (``from_xml``), one record at a time,
so a bad record never takes its file down with it. Attribute-form records are
single lines. Element-form documents are first cut at their ``user`` tags, in
chunks of lines (see :mod:`dumpworks.sources.user_elements`), so no step holds
a whole file in one task.

The parse keeps three outputs apart:

* good records (typed, one row each, with file and line of the opening tag);
* bad records (not well-formed, cut off, or a non-integer numeric value);
* lines that belong neither to a good record nor to the document frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpworks.functions.plan import computed_once
from dumpworks.sources.tables import NUMERIC_USER_FIELDS, USER_FIELDS
from dumpworks.sources.user_elements import cut_documents, whole_records

CORRUPT = "_corrupt_record"

XML_OPTIONS = {
    "attributePrefix": "",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}
"""Options for parsing one record: attributes keep their own names, text is
kept exactly as the XML parser reports it."""

RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in USER_FIELDS] + [T.StructField(CORRUPT, T.StringType())]
)

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def normalized_line(line: Column) -> Column:
    """The line without one trailing CR and a leading byte-order mark
    (plain string functions: regular expressions cost several times more on
    every line of every dump)."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def blank_trimmed(text: Column) -> Column:
    """The text without leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def is_frame_line(trimmed: Column) -> Column:
    """Empty lines, the XML declaration, the ``users`` root tags and comments."""
    return (
        (trimmed == "")
        | (trimmed.startswith("<?xml") & trimmed.endswith("?>"))
        | trimmed.isin("<users>", "</users>")
        | (trimmed.startswith("<!--") & trimmed.endswith("-->"))
    )


def manifest(files: DataFrame) -> DataFrame:
    """One row per dump file: site, snapshot date and form of its first
    announcement. A file announced twice is still read once."""
    first = F.min_by(F.struct("site", "snapshot_date", "form"), F.col("arrived_at"))
    return (
        files.groupBy("dump_file")
        .agg(first.alias("m"), F.min("arrived_at").alias("first_arrival"))
        .select("dump_file", "m.site", "m.snapshot_date", "m.form", "first_arrival")
    )


def manifest_forms(info: DataFrame) -> dict[str, int]:
    """Number of listed files per form (one tiny aggregate of the manifest)."""
    return {r["form"]: int(r["n"]) for r in info.groupBy("form").agg(F.count(F.lit(1)).alias("n")).collect()}


def _typed(raw: Column) -> list[Column]:
    cols = []
    for f in USER_FIELDS:
        v = F.nullif(raw[f], F.lit(""))
        if f in NUMERIC_USER_FIELDS:
            v = F.trim(v).try_cast("bigint")
        cols.append(v.alias(f))
    return cols


def _numeric_problem(raw: Column) -> Column:
    bad = F.lit(False)
    for f in NUMERIC_USER_FIELDS:
        v = F.nullif(raw[f], F.lit(""))
        ok = F.trim(v).rlike(INTEGER_TEXT) & F.trim(v).try_cast("bigint").isNotNull()
        bad = bad | (v.isNotNull() & ~ok)
    return bad


def _classify(parsed: DataFrame, tag_ok: Column) -> DataFrame:
    """Add ``good`` and ``reason`` from the parse result."""
    raw = F.col("raw")
    well_formed = raw[CORRUPT].isNull() & tag_ok
    numeric_bad = _numeric_problem(raw)
    reason = (
        F.when(~tag_ok, F.lit("unclosed_or_foreign_record"))
        .when(raw[CORRUPT].isNotNull(), F.lit("malformed_record"))
        .when(numeric_bad, F.lit("non_integer_value"))
    )
    return parsed.withColumn("well_formed", well_formed).withColumn("reason", reason).withColumn(
        "good", reason.isNull()
    )


@dataclass
class ParsedDumps:
    """Result of :func:`parse_dumps`. All members are lazy DataFrames."""

    records: DataFrame
    """Every record candidate: file info, ``line_no`` (opening tag),
    ``good``, ``well_formed``, ``reason``, ``raw`` (decoded strings struct)
    and the record ``text``."""

    strays: DataFrame
    """``dump_file, line_no`` of lines outside records that are no frame lines."""

    lines: DataFrame
    """Every line of every listed file: ``dump_file, line_no, line, frame``."""

    def good_records(self, with_file_info: bool = False) -> DataFrame:
        """Typed good records: ``dump_file``, ``line_no`` and the 14 fields
        (absent or empty text is NULL; numeric fields are bigint)."""
        info = ["site", "snapshot_date"] if with_file_info else []
        return self.records.where("good").select(
            *info, "dump_file", "line_no", *_typed(F.col("raw"))
        )

    def raw_records(self) -> DataFrame:
        """Well-formed records as decoded text (empty stays ``''``, absent is
        NULL, numeric values unchecked)."""
        return self.records.where("well_formed").select(
            "dump_file", "line_no", *[F.col("raw")[f].alias(f) for f in USER_FIELDS]
        )

    def bad_records(self) -> DataFrame:
        return self.records.where(~F.col("good")).select("dump_file", "line_no", "reason", "text")

    def quarantined_lines(self, kept: str = "good") -> DataFrame:
        """Lines that are neither frame lines nor part of a ``kept`` record (``good`` or ``well_formed``).

        A line that a kept record shares with another one is kept; only a record's first and last line can be shared."""
        spans = F.when(F.col(kept), F.array("line_no", "end_line")).otherwise(F.sequence("line_no", "end_line"))
        touched = self.records.select("dump_file", F.explode(spans).alias("line_no"), F.col(kept).alias("kept"))
        bad = touched.groupBy("dump_file", "line_no").agg(F.bool_or("kept").alias("kept")).where("not kept")
        found = bad.select("dump_file", "line_no", F.lit("bad_record").alias("reason")).unionByName(
            self.strays.select("dump_file", "line_no", F.lit("outside_record").alias("reason"))
        )
        return (
            self.lines.where("not frame").join(found, ["dump_file", "line_no"])
            .groupBy("dump_file", "line_no", "line").agg(F.min("reason").alias("reason"))
        )


WHOLE_ROW = r"""^[ \t]*<row(?:\s+[^\s=<>/"']+\s*=\s*(?:"[^"]*"|'[^']*'))*+\s*(?:/>|>\s*</row\s*>)[ \t]*$"""
"""A line that is one ``row`` element and nothing else."""

FILE_COLUMNS = ["dump_file", "site", "snapshot_date", "form"]


def _attribute_form(base: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and stray lines of attribute-form files: one record per ``<row`` line."""
    attr = base.where(F.col("form") == "attribute")
    row_start = F.col("trimmed").startswith("<row")
    records = attr.where(row_start).select(
        *FILE_COLUMNS, "line_no", F.col("line_no").alias("end_line"), F.col("norm").alias("text"),
        computed_once(F.from_xml(F.col("norm"), RAW_SCHEMA, XML_OPTIONS)).alias("raw"),
    )
    return _classify(records, F.col("text").rlike(WHOLE_ROW)), attr.where(~row_start & ~F.col("frame")).select("dump_file", "line_no")


def _element_form(base: DataFrame, info: DataFrame, chunk_size: int) -> tuple[DataFrame, DataFrame]:
    """Records and stray lines of element-form files."""
    cut = cut_documents(base.where(F.col("form") == "element"), chunk_size)
    records = whole_records(cut).join(info, "dump_file").select(
        *FILE_COLUMNS, "line_no", "end_line", "text", "closed",
        computed_once(F.when(F.col("closed"), F.from_xml(F.col("text"), RAW_SCHEMA, XML_OPTIONS))).alias("raw"),
    )
    return _classify(records, F.col("closed")).drop("closed"), cut.where("kind = 'stray'").select("dump_file", "line_no")


def parse_dumps(lines: DataFrame, files: DataFrame, chunk_size: int = 1 << 16) -> ParsedDumps:
    """Parse every file listed in ``files`` (either form) from ``lines``.

    Only the forms present in the manifest are planned, so a scan of one form
    carries no empty stages for the other.
    """
    info = manifest(files)
    forms = manifest_forms(info)
    norm = normalized_line(F.col("line"))
    base = (
        lines.join(info, "dump_file")
        .withColumn("norm", norm)
        .withColumn("trimmed", blank_trimmed(norm))
        .withColumn("frame", is_frame_line(F.col("trimmed")))
    )
    parts = []
    if "attribute" in forms or "element" not in forms:
        parts.append(_attribute_form(base))
    if "element" in forms:
        parts.append(_element_form(base, info, chunk_size))
    records, strays = parts[0]
    for more_records, more_strays in parts[1:]:
        records, strays = records.unionByName(more_records), strays.unionByName(more_strays)
    return ParsedDumps(records=records, strays=strays, lines=base.select("dump_file", "line_no", "line", "frame"))


def file_frames(lines: DataFrame) -> DataFrame:
    """Per dump file: whether its last non-blank line is ``</users>``."""
    trimmed = blank_trimmed(normalized_line(F.col("line")))
    last = F.max_by(trimmed == "</users>", F.col("line_no"))
    return (
        lines.where(trimmed != "")
        .groupBy("dump_file")
        .agg(last.alias("closed"))
    )
