"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Shingle hashes are the universe, and each size band cuts it into ranges
(segments). Two sets as similar as asked differ in at most ``H`` shingles, so
by the pigeonhole principle they agree in one of ``H + 1`` segments, or, where a
segment is given the weight of two, differ there by one shingle at most. Each
set is indexed under the keys of its segments and, for segments of weight two,
also under the keys of the segment without each one of its shingles. How many
segments get which weight follows from a cost estimate for each band.
Sets that share a key are candidates, and every candidate is verified on its
shingles, so no link is missed and none is wrong (up to collisions of 64-bit
hashes).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.llm.common import scratch, small, stored
from dumpworks.llm.components import connected_components
from dumpworks.llm.shingles import mix, shingle_set

BAND_RATIO = 1.3
"""Growth of set sizes from one band to the next."""

CANDIDATE_COST = 8
"""Cost of a needless candidate, in index entries."""

COMMON_SHINGLE = 0.02
"""Estimated chance that a shingle of a document is in an unrelated one."""

BUCKET_SHINGLES = 1_000_000
"""Shingles of the sets whose index entries are matched together in one bucket, about."""

BLOCK_SHINGLES = 300_000
"""Shingles of the sets that are compared together as one block, about."""

BROADCAST_ROWS = 2_000_000
"""Most ids of candidate documents that are broadcast to the scan of the texts."""


@dataclass(frozen=True)
class Band:
    """How sets of ``low`` to ``high`` shingles, and larger ones similar to them, are indexed."""

    number: int
    low: int
    high: int
    double: int
    single: int
    spare: int


def band_limits(largest: int) -> list[tuple[int, int]]:
    """Size bands that cover 1 to ``largest``."""
    out, low = [], 1
    while low <= largest:
        high = max(low, math.ceil(low * BAND_RATIO) - 1)
        out.append((low, high))
        low = high + 1
    return out


def _agreement(mean: float, dropped: float) -> float:
    """How likely two unrelated sets agree in a segment of ``mean`` shingles, if the smallest ``dropped`` share is not indexed."""
    chance, total = math.exp(-mean), 0.0
    for size in range(int(4 * mean) + 9):
        total += max(chance - dropped, 0) * COMMON_SHINGLE**size
        dropped = max(dropped - chance, 0)
        chance *= mean / (size + 1)
    return total * math.exp(-mean)


def allocate(number: int, low: int, high: int, sets: int, similar: tuple[int, int]) -> Band:
    """Choose the segments of a band that holds ``sets`` sets.

    ``double`` segments weigh two and ``single`` ones weigh one; the weights add
    up to more than the largest difference by ``spare``. Similar sets then agree in
    more than ``spare`` single segments (or nearly in a double one), so each can leave out its
    ``spare`` smallest single segments: the largest one in which they agree is never among
    them. The choice with the fewest expected index entries and needless candidates wins.
    """
    num, den = similar
    most = (den - num) * (high + high * den // num) // (den + num)
    best = None
    for double in range((most + 1) // 2 + 1) if most <= 16 else (0,):
        kept = most + 1 - 2 * double
        for spare in sorted({math.ceil(kept * share / 20) for share in range(11)}) if kept > 0 else (0,):
            single = max(kept, 0) + spare
            mean = low / (double + single)
            needless = sets * (max(kept, 0) * _agreement(mean, spare / max(single, 1)) + double * (1 + mean) ** 2 * _agreement(mean, 0))
            cost = max(kept, 0) + double * (1 + mean) + CANDIDATE_COST * needless
            if best is None or cost < best[0]:
                best = cost, Band(number, low, high, double, single, spare)
    return best[1]


def size_bands(sets: DataFrame, similar: tuple[int, int]) -> list[Band]:
    """Lay out the bands for sets with the given sizes (column n_shingles)."""
    scale = F.floor(F.log("n_shingles") / math.log(BAND_RATIO))
    found = {r[0]: r[1:] for r in sets.groupBy(scale).agg(F.count("*"), F.max("n_shingles")).collect()}
    limits = band_limits(max((largest for _, largest in found.values()), default=0))
    held = [found.get(math.floor(math.log(low) / math.log(BAND_RATIO)), (1, 0))[0] for low, _ in limits]
    return [allocate(k, low, high, n, similar) for k, ((low, high), n) in enumerate(zip(limits, held, strict=True))]


def segment_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """The keys under which a set is indexed in a band."""
    count = band.double + band.single
    edges = np.array([(k << 64) // count for k in range(1, count)], np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(shingles, edges), [len(shingles)]))
    parts = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(parts, dtype=np.uint64)))
    whole = sums[cuts[1:]] - sums[cuts[:-1]]
    salt = mix(np.arange(count, dtype=np.uint64) + np.uint64((band.number + 1) << 32))
    sizes = np.diff(cuts)[band.double :]
    kept = np.argsort(sizes, kind="stable")[band.spare :] + band.double
    keys = [(whole + salt)[np.concatenate((np.arange(band.double), kept))]]
    if band.double:
        inner = slice(0, cuts[band.double])
        home = np.repeat(np.arange(band.double), np.diff(cuts[: band.double + 1]))
        keys.append(whole[home] - parts[inner] + salt[home])
    return mix(np.concatenate(keys)).view(np.int64)


SET_PART = (1 << 32) - 1
"""The part of a set's fingerprint that index entries hold."""


def set_id(shingles: np.ndarray) -> int:
    """A fingerprint of a set; equal sets have equal ones."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def _parts(batches, rows: int = 500):
    """The batches in parts of few rows, so that what is made of a part stays small."""
    for batch in batches:
        yield from (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def _described(width: int):
    def run(batches):
        for batch in _parts(batches):
            sets = [(len(s), set_id(s) if len(s) else None) for s in (shingle_set(text.as_py(), width) for text in batch.column(1))]
            sizes, names = zip(*sets, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["doc_id", "text_id", "n_shingles", "set_id"])

    return run


def _indexed(width: int, bands: list[Band], similar: tuple[int, int], buckets: int):
    """Index entries of the texts, gathered by bucket.

    The upper half of a key chooses the bucket. An entry is the lower half and, below it, the
    lower half of the set's fingerprint; what these halves confuse is only compared in vain.
    """
    num, den = similar
    home = np.repeat(np.arange(len(bands)), [b.high - b.low + 1 for b in bands])
    half = np.uint64(32)

    def run(batches):
        for batch in _parts(batches, 2000):
            places, entries, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], set()
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), width)
                if (n := len(shingles)) and (name := set_id(shingles) & SET_PART) not in seen:
                    seen.add(name)
                    for b in bands[home[-(-num * n // den) - 1] : home[n - 1] + 1]:
                        if b.high * den // num > b.low:
                            keys = segment_keys(shingles, b).view(np.uint64)
                            places.append((keys >> half) * np.uint64(buckets) >> half)
                            entries.append(keys << half | np.uint64(name))
            place = np.concatenate(places).astype(np.int32)
            order = np.argsort(place, kind="stable")
            found, first = np.unique(place[order], return_index=True)
            ends = pa.py_buffer((np.append(first, len(place)) * 8).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(found), [None, ends, pa.py_buffer(np.concatenate(entries)[order])])
            yield pa.RecordBatch.from_arrays([pa.array(found), packed], ["bucket", "entries"])

    return run


def _matched(table: pa.Table) -> pa.Table:
    """The sets of one bucket that share a key, once for each group of sets: the group, its first set and each set."""
    entries = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("entries")]))
    keys, sets = entries >> np.uint64(32), entries & np.uint64(SET_PART)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sizes = np.diff(np.append(first, len(keys)))
    groups = np.add.reduceat(mix(sets + np.uint64(1)), first)
    kept = np.flatnonzero(sizes > 1)
    kept = kept[np.unique(groups[kept], return_index=True)[1]]
    which = np.isin(np.arange(len(first)), kept)
    inside = np.repeat(which, sizes)
    sizes = sizes[which]
    columns = np.repeat(groups[which], sizes), np.repeat(sets[first[which]], sizes), sets[inside]
    return pa.table([pa.array(c.view(np.int64)) for c in columns], ["key", "first", "part"])


def _compared(width: int, similar: tuple[int, int]):
    """Compare every set of one block with every set of the other, or a block's sets with each other.

    Returns for each set the smallest set it is joined to within the two blocks
    and its number of links there, counting each copy of a linked set.
    """
    num, den = similar

    def run(table: pa.Table) -> pa.Table:
        side, ids, copies = (table.column(c).to_numpy() for c in ("side", "set_id", "copies"))
        order = np.lexsort((ids, side))
        side, ids, copies = side[order], ids[order], copies[order]
        texts = table.column("text")
        sets = [shingle_set(texts[k].as_py(), width) for k in order]
        lengths = np.array([len(s) for s in sets])
        across = int(side.sum())
        low = len(sets) - across if across else 0  # the sets looked up: those of the second block, or all
        owner = np.repeat(np.arange(low, len(sets)), lengths[low:])
        every = np.concatenate(sets[low:])
        by = np.argsort(every, kind="stable")
        owner, (values, first) = owner[by], np.unique(every[by], return_index=True)
        ends = np.append(first, len(every))
        root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for k in range(low or len(sets)):
            at = np.searchsorted(values, sets[k])
            at = at[values[np.minimum(at, len(values) - 1)] == sets[k]] if len(values) else at[:0]
            spans = ends[at + 1] - ends[at]
            hits = np.repeat(ends[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            common = np.bincount(owner[hits], minlength=len(sets))
            near = np.flatnonzero(den * common >= num * (lengths[k] + lengths - common))
            near = near[near > k]
            links[k] += copies[near].sum()
            links[near] += copies[k]
            joined = np.unique(root[np.append(near, k)])
            root[np.isin(root, joined)] = joined[0]
        return pa.table({"a": ids, "b": ids[root], "n_links": links})

    return run


def _visits(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Which sets go to which other block to be compared with its sets: set_id, block and part.

    Of two blocks, the one whose visiting sets are smaller sends them. Parts keep the visitors of a block bounded.
    """
    keyed = members.join(placed.select("set_id", "n_shingles", F.col("block").alias("home")), "set_id")
    hosts = keyed.select("key", F.col("home").alias("block")).distinct()
    pair = F.least("home", "block").alias("low"), F.greatest("home", "block").alias("high")
    visits = keyed.join(hosts, "key").where("home <> block").select("set_id", "n_shingles", "home", "block", *pair).distinct()
    visits = stored(visits, "visits")
    upward = F.col("home") < F.col("block")
    ways = visits.groupBy("low", "high").agg((F.sum(F.when(upward, F.col("n_shingles")).otherwise(-F.col("n_shingles"))) <= 0).alias("upward"))
    visits = visits.join(ways, ["low", "high"]).where(upward == F.col("upward"))
    parts = visits.groupBy("block").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    return stored(visits.join(parts, "block").select("set_id", "block", F.pmod("set_id", "parts").cast("int").alias("part")), "visitors")


def _linked(members: DataFrame, sets: DataFrame, texts: DataFrame, width: int, similar: tuple[int, int]) -> DataFrame:
    """Verify all sets that share a key; ``members`` holds key, set_id and what names the key's first set.

    Sets gather in blocks of bounded size around the set that most others share
    a key with, and are compared as a whole. Of two blocks that share keys, only the sets of one that do so visit
    the other. A group of ``n`` near copies thus costs ``n`` rows for each of its blocks, not ``n * n`` pairs.
    """
    stars = members.select(F.col("first").alias("hub"), "set_id").distinct()
    hubs = stars.join(stars.groupBy("hub").count(), "hub").groupBy("set_id").agg(F.max(F.struct("count", "hub")).getField("hub").alias("hub"))
    hubs = stored(hubs.join(sets, "set_id"), "hubs")
    parts = hubs.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    placed = hubs.join(parts, "hub").select(
        "set_id", F.col("doc_id").alias("id"), F.col("text_id").alias("at"), "copies", "n_shingles", F.xxhash64("hub", F.pmod("set_id", "parts")).alias("block")
    )
    placed = stored(placed, "blocks")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.col("at"))
    own = texts.join(small(placed, BROADCAST_ROWS), same).select("block", "set_id", "copies", "text")
    own = stored(own.dropDuplicates(["set_id"]), "block-texts")
    guests = _visits(members, placed)
    several = placed.groupBy("block").count().where("count > 1").select("block", F.lit(-1).alias("part"))
    first = guests.select("block", "part").distinct().unionByName(several).join(own, "block").withColumn("side", F.lit(0))
    second = guests.join(own.drop("block"), "set_id").withColumn("side", F.lit(1))
    compared = first.unionByName(second).groupBy("block", "part").applyInArrow(_compared(width, similar), "a long, b long, n_links long")
    return stored(compared.where("a <> b or n_links > 0"), "links")


def similar_documents(
    docs: DataFrame, width: int = 5, similar: tuple[int, int] = (80, 100), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by similar word shingles.

    Two documents are linked when ``den * |common| >= num * |union|`` for
    ``similar = (num, den)``. Returns one row for each row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``n_links`` (documents it is linked with). Texts that are null or hold no word are linked with nothing. Rows that
    repeat an id count as documents of their own that share a name. A row without
    an id is compared like any other; its component is named by the other members, and
    is null if none has an id. Other columns of ``docs`` are ignored.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_id"))
    described = stored(docs.mapInArrow(_described(width), "doc_id long, text_id long, n_shingles long, set_id long"), "shingle-sets")
    with scratch(docs.sparkSession):
        sets = described.where("set_id is not null").groupBy("set_id").agg(
            F.min(F.struct("doc_id", "text_id")).alias("doc"), F.min("doc_id").alias("name"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")
        )
        sets = stored(sets.select("set_id", "doc.*", "name", "n_shingles", "copies"), "distinct-sets")
        bands = size_bands(sets, similar)

        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(4 * parts, (sets.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES)
        index = docs.select("text").mapInArrow(_indexed(width, bands, similar, buckets), "bucket int, entries binary")
        shared = index.groupBy("bucket").applyInArrow(_matched, "key long, first long, part long").distinct()
        named = sets.select("set_id", F.col("set_id").bitwiseAND(F.lit(SET_PART)).alias("part"))
        members = stored(shared.join(named, "part").select("key", "first", "set_id"), "shared-keys")

        linked = _linked(members, sets, docs, width, similar)
        roots = connected_components(linked)
        counts = linked.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("n_links"))

        # One row for each distinct set; documents, of which many may share a set, are joined once and last.
        rooted = (
            sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .join(counts, "set_id", "left")
            .select("set_id", "name", F.coalesce("root", "set_id").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        )
        names = rooted.groupBy("root").agg(F.min("name").alias("component_id"))
        groups = stored(rooted.join(names, "root").select("set_id", "component_id", "n_links"), "groups", keep=True)
    return described.join(groups, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
