"""Readers for XML dump and catalog *files* (as opposed to the line tables).

* :func:`read_element_users` -- element-form files with Spark's XML reader
  and the declared user schema (parallel across files).
* :func:`read_dump_documents` -- dumps in either form, with large files split into many
  tasks, and malformed or cut-off records reported with file and line.
* :func:`read_attribute_users` -- attribute-form files, one self-closing
  ``<row .../>`` per line, read as text lines (splittable) and parsed per line;
  unexpected lines are returned by :func:`unexpected_attribute_lines` rather
  than dropped silently.
* :func:`read_books` -- catalog files, ``<book id=...>`` records.
* :func:`xml_schema_rows` -- the schema Spark's XML inference gives a file
  set, as rows of (name, type, nullable).
* :func:`reshape_attribute_files` -- rewrite attribute-form files as
  element-form documents.

Text is kept as written (no trimming, integers not re-formatted). By default
an empty element or attribute reads as NULL (``empty_as_null=True``); pass
``False`` to keep ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpworks.functions.plan import computed_once
from dumpworks.sinks.xml import write_xml
from dumpworks.sources.books import BOOK_RAW_SCHEMA, BOOK_XML_OPTIONS
from dumpworks.sources.dumps import WHOLE_ROW, ParsedDumps, blank_trimmed, normalized_line, parse_dumps
from dumpworks.sources.tables import NUMERIC_USER_FIELDS, USER_FIELDS

USER_SCHEMA = T.StructType([
    T.StructField(f, T.LongType() if f in NUMERIC_USER_FIELDS else T.StringType()) for f in USER_FIELDS
])
"""Declared schema of a user record."""

TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in USER_FIELDS])

_CORRUPT = "_corrupt_record"


def _typed(df: DataFrame, empty_as_null: bool) -> DataFrame:
    cols = []
    for f in USER_FIELDS:
        c = F.col(f)
        if empty_as_null:
            c = F.nullif(c, F.lit(""))
        if f in NUMERIC_USER_FIELDS:
            c = F.trim(c).try_cast("bigint")
        cols.append(c.alias(f))
    return df.select(*cols)


def read_element_users(spark: SparkSession, path: str, empty_as_null: bool = True, mode: str = "DROPMALFORMED") -> DataFrame:
    """Element-form user files (``<users><user>...</user></users>``).

    Records that are not well-formed are left out; :func:`read_dump_documents` lists
    them. Pass ``mode="FAILFAST"`` to stop at the first one instead."""
    reader = (
        spark.read.format("xml").option("rowTag", "user").option("ignoreSurroundingSpaces", "false")
        .option("mode", mode).schema(TEXT_SCHEMA)
    )
    return _typed(reader.load(path), empty_as_null)


def document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: dump_file (its full path), line_no and line.

    Large files are read by many tasks. Each numbers its own lines; the lines of the parts before are added to that.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("dump_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    )
    parts = raw.groupBy("dump_file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("dump_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shift = parts.select("dump_file", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(shift, ["dump_file", "block"]).select("dump_file", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_dump_documents(spark: SparkSession, path: str) -> ParsedDumps:
    """Parse all user dumps stored as XML files under ``path``, in either form.

    A file's form is that of its first record. Malformed and cut-off records are kept apart, with file and line.
    """
    lines = document_lines(spark, path)
    text = blank_trimmed(normalized_line(F.col("line")))
    form = F.when(text.rlike(r"^<row[\s/>]"), "attribute").when(text.rlike(r"<user([\s/>]|$)"), "element")
    forms = lines.groupBy("dump_file").agg(F.min_by(form, F.when(form.isNotNull(), F.col("line_no"))).alias("form"))
    unknown = [F.lit(None).cast("string").alias("site"), F.lit(None).cast("date").alias("snapshot_date")]
    return parse_dumps(lines, forms.select("dump_file", "form", *unknown, F.timestamp_seconds(F.lit(0)).alias("arrived_at")))


def _attribute_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).select(F.regexp_replace(F.regexp_replace("value", "^﻿", ""), "\r$", "").alias("line"))
    schema = T.StructType(TEXT_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
    opts = {"attributePrefix": "", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT}
    return lines.select("line", F.col("line").rlike(r"^\s*<row[\s/>]").alias("is_row"), computed_once(
        F.when(F.col("line").rlike(r"^\s*<row[\s/>]"), F.from_xml(F.col("line"), schema, opts))).alias("r")).withColumn(
        "well_formed", F.col("is_row") & F.col(f"r.{_CORRUPT}").isNull() & F.col("line").rlike(WHOLE_ROW))


def read_attribute_users(spark: SparkSession, path: str, empty_as_null: bool = True) -> DataFrame:
    """Attribute-form user files, one ``<row .../>`` per line, without
    rewriting them first. Lines are read as text, so large files split."""
    rows = _attribute_lines(spark, path).where("well_formed")
    return _typed(rows.select("r.*"), empty_as_null)


def unexpected_attribute_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of attribute-form files that are neither document frame nor a
    well-formed row: cut-short rows, junk, stray text."""
    lines = _attribute_lines(spark, path)
    t = F.trim(F.col("line"))
    frame = (t == "") | t.rlike(r"^<\?xml[^>]*\?>$") | t.isin("<users>", "</users>") | t.rlike(r"^<!--.*-->$")
    return lines.where(~F.col("well_formed") & ~frame).select("line")


def read_books(spark: SparkSession, path: str) -> DataFrame:
    """Book catalog files (``<catalog><book id="...">...</book></catalog>``)."""
    schema = T.StructType([f for f in BOOK_RAW_SCHEMA.fields if f.name != _CORRUPT])
    opts = {k: v for k, v in BOOK_XML_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    return spark.read.format("xml").option("rowTag", "book").options(**opts).schema(schema).load(path)


def schema_as_rows(df: DataFrame) -> DataFrame:
    """A DataFrame's schema as rows of (name, type, nullable), one per
    top-level field; types in Spark's simple-string form."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "name string, type string, nullable boolean")


def xml_schema_rows(spark: SparkSession, path: str, row_tag: str, attribute_prefix: str = "_") -> DataFrame:
    """The schema Spark's XML reader infers for ``path`` (an inference job
    over all records), as one row per top-level field."""
    loaded = spark.read.format("xml").option("rowTag", row_tag).option("attributePrefix", attribute_prefix).load(path)
    return schema_as_rows(loaded)


def reshape_attribute_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rewrite attribute-form files as element-form documents under ``dst``
    (root ``users``, one ``user`` per row, one child per attribute, values as
    decoded text, empty values kept). Returns the unexpected source lines."""
    rows = _attribute_lines(spark, src).where("well_formed")
    write_xml(rows.select(*[F.col(f"r.{f}").alias(f) for f in USER_FIELDS]), dst)
    return unexpected_attribute_lines(spark, src)
