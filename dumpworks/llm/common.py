"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.session import checkpoint_dir

ROWS = 1000
"""Most rows of a batch that a task holds as Python objects or sends back at once."""


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path in the checkpoint folder, which every executor can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables ``stored`` inside the ``with`` block at its end, except those to keep.

    What leaves the block must not depend on them: store it with ``keep``.
    """
    path = shared_path(spark, "scratch")
    before = _scratch.set(path)
    try:
        yield
    finally:
        _scratch.reset(before)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Cuts the lineage: work behind the table is not repeated when it is read
    several times or when an executor is lost.
    """
    spark = df.sparkSession
    path = shared_path(spark, purpose)
    if not keep and (folder := _scratch.get()):
        path = f"{folder}/{path.rsplit('/', 1)[1]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned as it is and joined by a shuffle. ``df`` should
    be stored, as its rows are counted.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file to encode with: ``path``, or the one called ``name`` in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``. At the end, memory that Arrow holds unused is given back, as a worker outlives its task."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
    pa.default_memory_pool().release_unused()
