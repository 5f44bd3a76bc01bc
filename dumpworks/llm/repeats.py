"""Remove byte strings that occurred before, in the same or an earlier document.

Every string of the given length is represented by its least k-gram (by hash), so
equal strings have equal representatives. Neighbouring strings with one
representative form a block, and blocks are compared first: a block that equals an
earlier one is a repeat as a whole. Only where different blocks share a representative
are their strings compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.llm.common import scratch, stored
from dumpworks.llm.shingles import substring_hashes

LENGTH = 100
"""Bytes of a string that counts as repeated."""

GRAM = 40
"""Bytes of the k-gram that represents a string."""

BROADCAST_SPANS = 4_000_000
"""Most ranges of positions that are sent to every task; more are joined with the texts by a shuffle."""

_POSITION = np.uint64((1 << 28) - 1)


def _codes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def representatives(codes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Where the least k-gram of each string of ``length`` bytes starts; of equal ones, the first."""
    starts = np.arange(len(codes) - gram + 1)
    keys = substring_hashes(codes, starts, starts + gram) & ~_POSITION | starts.astype(np.uint64)
    width = length - gram + 1
    padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    padded[: len(keys)] = keys
    ahead = np.minimum.accumulate(padded.reshape(-1, width), axis=1).ravel()
    back = np.minimum.accumulate(padded.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(codes) - length + 1
    return (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & _POSITION).astype(np.int64)


def _blocks(length: int, gram: int):
    def run(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes = _codes(text)
                if len(codes) >= length:
                    least = representatives(codes, length, gram)
                    first = np.flatnonzero(np.diff(least, prepend=-1))
                    last = np.append(first[1:], len(least))
                    found.append((substring_hashes(codes, least[first], least[first] + gram), substring_hashes(codes, first, last + length - 1), np.full(len(first), doc), first, last))
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype.itemsize == 8 else x) for x in columns], ["gram", "block", "doc", "first", "last"])

    return run


def _strings(length: int):
    def run(batches):
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 3]
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts = np.concatenate([np.arange(s["first"], s["last"]) for s in spans])
                found.append((substring_hashes(_codes(text), starts, starts + length).view(np.int64), np.full(len(starts), doc), starts))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["string", "doc", "first"])

    return run


def _nth(*keys: str) -> Column:
    """Which occurrence of its key a row is, from 1."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy("doc", "first"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Starts of all strings of ``length`` bytes that occurred before, as ranges ``doc, first, last`` (exclusive).

    Neighbouring strings are one range, so a repeated passage is a single row.

    ``docs`` has ``doc`` (a distinct long, which gives the order) and ``text``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.mapInArrow(_blocks(length, gram), "gram long, block long, doc long, first long, last long").repartition(parts, "gram")
    kinds = blocks.groupBy("gram", "block").agg(F.min(F.struct("doc", "first", "last")).alias("low"), F.max(F.struct("doc", "first", "last")).alias("high"))
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max(F.expr("low <> high")).alias("repeated"))
    mixed = mixed.where("kinds > 1 or repeated").select("gram", "kinds")
    # Equal blocks have equal k-grams, so they already lie in one partition.
    numbered = blocks.join(mixed, "gram").withColumn("nth", _nth("gram", "block")).where("nth > 1 or kinds > 1")
    shared = stored(numbered.select("doc", "first", "last", F.expr("nth > 1").alias("later")), "shared-blocks")

    spans = shared.where("not later").groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    strings = docs.join(spans, "doc").select("doc", "text", "spans").mapInArrow(_strings(length), "string long, doc long, first long")
    later = strings.repartition(parts, "string").withColumn("nth", _nth("string")).where("nth > 1")
    ranges = shared.where("later").select("doc", "first", "last").unionByName(later.select("doc", "first", F.expr("first + 1").alias("last")))
    # Ranges never overlap. Without a gap between them, the end less all lengths so far stays the same.
    so_far = F.sum(F.col("last") - F.col("first")).over(Window.partitionBy("doc").orderBy("first"))
    runs = ranges.withColumn("run", F.col("last") - so_far).groupBy("doc", "run")
    return runs.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def _cut(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                codes = _codes(text)
                turns = np.zeros(len(codes) + 1, np.int64)
                if spans:
                    np.add.at(turns, [s["first"] for s in spans], 1)
                    np.add.at(turns, [s["last"] + length - 1 for s in spans], -1)
                gone = np.cumsum(turns)[:-1] > 0
                kept = codes[~gone].tobytes()
                rows.append((len(codes), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document; strings are
    judged on the input. Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed runs), ``kept_sha256``
    and ``kept`` (the remaining bytes, which may cut a character). Null texts count as empty. Rows that repeat an
    id are documents of their own, ordered by text, and rows without an id come first.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = rows.agg(F.count("*"), F.count("doc_id"), F.countDistinct("doc_id")).first()
    if len(set(counts)) == 1 and dict(rows.dtypes)["doc_id"] in ("int", "bigint"):
        rows = rows.withColumn("doc", F.col("doc_id").cast("long"))
    else:  # number the rows; the order must hold for every later reading
        rows = stored(rows.orderBy("doc_id", "text").withColumn("doc", F.monotonically_increasing_id()), "numbered-documents")
    with scratch(docs.sparkSession):
        spans = repeated_spans(rows.select("doc", "text"), length).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        spans = stored(spans, "repeats", keep=True)
    kind = dict(rows.dtypes)["doc_id"]
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS
    marked = rows.join(F.broadcast(spans) if few else spans, "doc", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(_cut(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
