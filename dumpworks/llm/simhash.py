"""Near-duplicate groups by SimHash fingerprints, found without missing a pair.

Covering locality-sensitive hashing: every bit of a fingerprint gets a vector of
``radius + 1`` binary digits, and each non-zero vector ``v`` makes one table, which hashes
the bits whose vectors have an odd product with ``v``. However two fingerprints within the
radius differ, some ``v`` is orthogonal to the vectors of all differing bits, so the
pair collides in that table. Only colliding fingerprints are looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dumpworks.llm.common import scratch, stored
from dumpworks.llm.components import connected_components

SEED = 42
"""Seed of the shingles' hashes, that of Spark's ``xxhash64``."""

RADIUS = 2
"""Most bits in which linked fingerprints differ."""

PART = 1 << 18
"""Words of a long text that are hashed at once."""


def _words(text: bytes) -> Iterator[list[bytes]]:
    while text:
        words = text.split(None, PART)
        text = words.pop() if len(words) > PART else b""
        yield words


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The SimHash of a text's ``width``-word shingles, repeats included, as an unsigned number.

    A bit is set if it is set in more than half the shingles' hashes. A-Z is lower-cased. A text of fewer words
    is one shingle; one without words, or null, has the fingerprint 0.
    """
    ones, count, last = np.zeros(64, np.int64), 0, []
    for words in _words((text or b"").lower()):
        last += words
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*(last[k:] for k in range(width)))), repeat(SEED)), np.uint64)
        if len(hashes):
            ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            count += len(hashes)
            last = last[len(hashes) :]
    if last and not count:
        return xxh64_intdigest(b" ".join(last), SEED)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(text, width) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return run


def covering_masks(radius: int) -> list[int]:
    """The bits that each table hashes; any ``radius`` bits are left out together by at least one table."""
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(64) if (vectors[bit % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (distinct longs in column ``bits``) with at most ``RADIUS`` differing bits.

    Two fingerprints differ in at most two bits exactly if changing at most one bit in each can make them equal.
    Those that collide in a table therefore meet under their changed forms, where at most 65 distinct
    fingerprints can meet, however many collided.
    """
    masks = F.array(*(
        F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("hash"), F.lit(_signed(~m % (1 << 64))).alias("free"))
        for k, m in enumerate(covering_masks(RADIUS))
    ))
    keys = prints.select("bits", F.explode(masks).alias("key")).select("bits", "key.*")
    shared = keys.groupBy("table", "hash").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    met = keys.join(shared.select("table", "hash"), ["table", "hash"]).groupBy("bits").agg(F.bit_or("free").alias("free"))
    changes = F.filter(F.array(*(F.lit(_signed(1 << bit)) for bit in range(64))), lambda bit: bit.bitwiseAND(F.col("free")) != 0)
    forms = met.select("bits", F.explode(F.array_append(changes, F.lit(0).cast("long"))).alias("change"))
    groups = forms.groupBy(F.col("bits").bitwiseXOR(F.col("change")).alias("form")).agg(F.collect_list("bits").alias("met")).where("size(met) > 1")
    return groups.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a < b")


def similar_documents(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``RADIUS`` differing bits.

    Returns for each row ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest id that links
    lead to. Texts that are null or without words have the fingerprint 0 and are linked like any other. Rows
    that repeat an id are documents of their own; rows without one are grouped, but name a group only by another's id
    (null if none has one). Equal fingerprints are compared once, however many documents share them.
    """
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = stored(found.mapInArrow(_fingerprints(width), "doc_id long, bits long"), "fingerprints")
    with scratch(docs.sparkSession):
        prints = stored(found.groupBy("bits").agg(F.min("doc_id").alias("name")), "distinct-fingerprints")
        roots = connected_components(near_fingerprints(prints))
        rooted = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
        names = rooted.groupBy("root").agg(F.min("name").alias("component_id"))
        groups = stored(rooted.join(names, "root").select("bits", "component_id"), "fingerprint-groups", keep=True)
    return found.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
