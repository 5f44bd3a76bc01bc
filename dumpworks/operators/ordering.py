"""Global row positions for sorted reports.

``row_number()`` over a window without ``PARTITION BY`` moves every row into
one task. Instead the data is range-sorted across many partitions, each row
gets ``monotonically_increasing_id()`` (partition index in the upper 31 bits,
row index within the partition in the lower 33), and a table with one row per
partition supplies the offset to add. That table is bounded by the partition
count, so broadcasting it is safe. The sorted rows are checkpointed first so
that the counts and the ids come from the same materialised partitions even
if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.session import checkpoint_dir

_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based bigint ``name`` column."""
    checkpoint_dir(df.sparkSession)
    rid = "__rid"
    ordered = df.orderBy(*order).withColumn(rid, F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col(rid), _ROW_BITS)
    offsets = (
        ordered.groupBy(part.alias("__part"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("__part", "__offset")
    )
    within = F.col(rid).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    cols = [c for c in df.columns]
    return (
        ordered.join(F.broadcast(offsets), part == F.col("__part"))
        .select((F.col("__offset") + within + 1).cast("bigint").alias(name), *cols)
    )


def take_with_positions(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with positions 1..n (a top-k, planned as
    ``TakeOrderedAndProject`` so each partition keeps only its own top ``n``)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias(name), *df.columns)
