"""CSV exports that spreadsheets and RFC 4180 readers read back intact.

Spark's CSV defaults escape quotes with a backslash and trim values; here
quotes are doubled and blanks kept, so multi-line HTML with quotes, commas,
CR and LF survives. Nested columns are written as JSON text.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpworks.sinks.joined import join_parts, staging_folder

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
"""Options for writing: header row, doubled quotes, blanks kept, UTF-8."""

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
"""Options for reading such files back with Spark."""


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Struct, array and map columns as JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a folder of CSV part files with a header, replacing
    earlier output at ``path``. An empty result still gets a header file."""
    writer = flat_for_csv(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_single_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as exactly one CSV file ``folder/name``, in ``df``'s order, replacing an older one.

    Every task writes its own rows; the parts are joined in the order of ``df``'s partitions. If the write fails,
    the folder stays as it was.
    """
    target = f"{folder.rstrip('/')}/{name}"
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with staging_folder(df.sparkSession, folder) as staging:
        flat_for_csv(df).write.options(**CSV_WRITE_OPTIONS | {"header": "false"}).csv(staging)
        join_parts(df.sparkSession, staging, target, header.getvalue())
    return target


def read_csv(spark, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_records(spark, path: str, columns: int) -> DataFrame:
    """The records of one CSV file as ``position`` (0 for the header) and ``fields``, their values as text."""
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(columns)])
    rows = spark.read.options(**CSV_READ_OPTIONS | {"header": "false"}).schema(schema).csv(path)
    return rows.select(F.monotonically_increasing_id().alias("position"), F.array(*(F.coalesce(c, F.lit("")) for c in rows.columns)).alias("fields"))
