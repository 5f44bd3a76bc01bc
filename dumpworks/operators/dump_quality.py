"""Data-quality views of the user dumps: field presence per file and the
completeness check of each file against its manifest entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.operators.xml_fields import attribute_pairs, child_pairs, root_attributes, root_inner
from dumpworks.sources.dumps import ParsedDumps, file_frames
from dumpworks.sources.tables import USER_FIELDS


def record_fields(parsed: ParsedDumps) -> DataFrame:
    """One row per field occurrence of every well-formed record:
    ``dump_file``, ``line_no``, ``name``, raw ``value``."""
    wf = parsed.records.where("well_formed")
    pairs = (
        F.when(F.col("form") == "attribute", attribute_pairs(root_attributes(F.col("text"), "row")))
        .otherwise(child_pairs(root_inner(F.col("text"), "user")))
    )
    return wf.select("dump_file", "line_no", F.explode(pairs).alias("p")).select(
        "dump_file", "line_no", F.col("p.name").alias("name"), F.col("p.value").alias("value")
    )


def field_presence(parsed: ParsedDumps, files: DataFrame) -> DataFrame:
    """Per file and field: well-formed records, records carrying the field,
    and records carrying it empty. Every file gets the 14 user fields."""
    occ = record_fields(parsed)
    per_record = occ.groupBy("dump_file", "line_no", "name").agg(
        F.bool_or(F.col("value") == "").alias("empty")
    )
    per_field = per_record.groupBy("dump_file", F.col("name").alias("field")).agg(
        F.count(F.lit(1)).alias("present"), F.count(F.when(F.col("empty"), 1)).alias("empty")
    )
    totals = parsed.records.where("well_formed").groupBy("dump_file").agg(F.count(F.lit(1)).alias("records"))
    listed = files.select("dump_file").distinct()
    base = listed.select("dump_file", F.explode(F.array(*[F.lit(f) for f in USER_FIELDS])).alias("field"))
    fields = base.unionByName(per_field.select("dump_file", "field")).distinct()
    return (
        fields.join(totals, "dump_file", "left")
        .join(per_field, ["dump_file", "field"], "left")
        .select(
            "dump_file", "field",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
        )
    )


def completeness(parsed: ParsedDumps, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per announced file: declared rows (latest announcement), parsed and bad
    records, whether the document is closed, and a status."""
    declared = files.groupBy("dump_file").agg(F.max_by("declared_rows", "arrived_at").alias("declared_rows"))
    counts = parsed.records.groupBy("dump_file").agg(
        F.count(F.when(F.col("good"), 1)).alias("parsed_rows"),
        F.count(F.when(~F.col("good"), 1)).alias("bad_records"),
    )
    closed = file_frames(lines)
    out = (
        declared.join(counts, "dump_file", "left")
        .join(closed, "dump_file", "left")
        .select(
            "dump_file", "declared_rows",
            F.coalesce("parsed_rows", F.lit(0)).cast("bigint").alias("parsed_rows"),
            F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
            F.coalesce("closed", F.lit(False)).alias("closed"),
        )
    )
    status = (
        F.when(~F.col("closed"), "truncated")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != F.col("parsed_rows") + F.col("bad_records"), "mismatch")
        .otherwise("ok")
    )
    return out.withColumn("status", status)
