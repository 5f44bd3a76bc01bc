"""Approximate nearest neighbours with a hierarchical small-world graph for each shard.

Vectors are dealt to shards of bounded size. A shard's graph has layers: each holds a
sixteenth of the nodes below it, and a search descends from the smallest. Layers are flat
arrays of neighbour numbers. Every query is sought in every shard, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.llm.common import stored

SHARD_ROWS = 20_000
"""Distinct vectors in a shard, about."""

QUERY_BLOCK = 50_000
"""Queries sought at once in a shard."""

DEGREE = 32
"""Neighbours of a node in the lowest layer; new nodes choose half as many."""

BREADTH = 128
"""Candidates kept while searching, for queries and for the place of a new node."""

_STEP = 512


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The best nodes found for each query, best first, and their inner products; -1 where there are fewer.

    All queries advance together, each by its four best nodes not yet expanded.
    """
    rows = np.arange(len(queries))[:, None]
    ids = np.full((len(queries), breadth), -1)
    ids[:, : entries.shape[1]] = entries
    near = np.full(ids.shape, -np.inf, np.float32)
    near[:, : entries.shape[1]] = np.einsum("qd,qkd->qk", queries, vectors[entries])
    near[ids < 0] = -np.inf
    closed = ids < 0
    seen = np.zeros((len(queries), len(vectors) + 1), np.int16)
    seen[rows, ids] = -1
    while True:
        waiting = np.where(closed, -np.inf, near)
        best = np.argpartition(-waiting, 4, axis=1)[:, :4] if breadth > 4 else np.argsort(-waiting, axis=1)
        active = np.isfinite(np.take_along_axis(waiting, best, 1))
        if not active.any():
            break
        closed[rows, best] = True
        found = np.where(active[:, :, None], links[np.take_along_axis(ids, best, 1)], -1).reshape(len(queries), -1)
        fresh = (found >= 0) & (seen[rows, found] == 0)
        found[~fresh] = -1
        order = np.arange(1, found.shape[1] + 1, dtype=np.int16)[None, :]
        seen[rows, found] = order  # of a node found twice, one stays
        fresh &= seen[rows, found] == order
        scores = np.full(found.shape, -np.inf, np.float32)
        q, k = np.nonzero(fresh)
        scores[q, k] = np.einsum("nd,nd->n", queries[q], vectors[found[q, k]])
        ids, near = np.hstack((ids, np.where(fresh, found, -1))), np.hstack((near, scores))
        closed = np.hstack((closed, ~fresh))
        top = np.argpartition(-near, breadth - 1, axis=1)[:, :breadth]
        ids, near, closed = (np.take_along_axis(x, top, 1) for x in (ids, near, closed))
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _chosen(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's candidates (best first) that point in different directions, then the best others."""
    own = vectors[ids]
    among = np.einsum("qad,qbd->qab", own, own)
    picked = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        hidden = (picked & (among[:, k] > near[:, k, None])).any(axis=1)
        picked[:, k] = ~hidden & (ids[:, k] >= 0) & (picked.sum(axis=1) < count)
    order = np.argsort(np.where(ids < 0, 2, ~picked), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(ids, order, 1)


def _layer(vectors: np.ndarray, nodes: np.ndarray, entries: np.ndarray, degree: int) -> np.ndarray:
    """Link ``nodes`` by adding them in order, a block at a time; ``entries`` are where to start looking for each."""
    links = np.full((len(vectors) + 1, degree), -1, np.int32)
    weights = np.full(links.shape, -np.inf, np.float32)
    done = 0
    while done < len(nodes):
        new = nodes[done : done + min(_STEP, max(done, _STEP // 2))]
        own = vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        close = np.argsort(-among, axis=1)[:, : degree // 2]
        ids, near = new[close], np.take_along_axis(among, close, 1)
        ids = np.where(np.isfinite(near), ids, -1)
        if done:
            start = np.where(np.isin(entries[done : done + len(new)], nodes[:done]), entries[done : done + len(new)], nodes[0])
            older, scores = _beam(vectors, links, own, start[:, None], BREADTH)
            ids, near = np.hstack((ids, older[:, : 2 * degree])), np.hstack((near, scores[:, : 2 * degree]))
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        mine = _chosen(vectors, ids, near, degree // 2)
        a, b = np.repeat(new, mine.shape[1]), mine.ravel()
        a, b = a[b >= 0], b[b >= 0]
        pairs = np.unique(np.concatenate((a * (len(vectors) + 1) + b, b * (len(vectors) + 1) + a)))
        a, b = np.divmod(pairs, len(vectors) + 1)
        touched = np.unique(a)
        old = np.repeat(touched, degree), links[touched].ravel(), weights[touched].ravel()
        a, b, w = (np.concatenate(x) for x in zip((a, b, np.einsum("nd,nd->n", vectors[a], vectors[b])), old, strict=True))
        kept = b >= 0
        a, b, w = a[kept], b[kept], w[kept]
        _, first = np.unique(a * (len(vectors) + 1) + b, return_index=True)
        a, b, w = a[first], b[first], w[first]
        order = np.lexsort((-w, a))
        a, b, w = a[order], b[order], w[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        kept = rank < degree
        links[touched], weights[touched] = -1, -np.inf
        links[a[kept], rank[kept]], weights[a[kept], rank[kept]] = b[kept], w[kept]
        done += len(new)
    return links


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of a graph, smallest first: their nodes and the neighbours of every node of the shard."""
    sizes = [len(vectors)]
    while sizes[-1] > DEGREE:
        sizes.append(sizes[-1] // 16)
    order = np.random.default_rng(7).permutation(len(vectors))
    layers: list[tuple[np.ndarray, np.ndarray]] = []
    for size in reversed(sizes):
        nodes = order[: max(size, 1)]
        layers.append((nodes, _layer(vectors, nodes, _entries(vectors, layers, vectors[nodes]), DEGREE)))
    return layers


def _entries(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """The nearest node that each query finds on its way down ``layers``."""
    if not layers:
        return np.zeros(len(queries), int)
    found = np.full(len(queries), layers[0][0][0])
    for _, links in layers:
        for k in range(0, len(queries), _STEP):
            found[k : k + _STEP] = _beam(vectors, links, queries[k : k + _STEP], found[k : k + _STEP, None], 8)[0][:, 0]
    return found


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the nodes with about the largest inner products with each query; -1 where there are fewer."""
    start, out = _entries(vectors, layers[:-1], queries), []
    for k in range(0, len(queries), _STEP):
        at = start[k : k + _STEP, None] if len(layers) > 1 else np.full((len(queries[k : k + _STEP]), 1), layers[-1][0][0])
        out.append(_beam(vectors, layers[-1][1], queries[k : k + _STEP], at, max(BREADTH, 2 * count))[0][:, :count])
    return np.concatenate(out)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _indexed(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    """A shard as one row. A further component makes all vectors equally long, so that large inner products mean small distances."""
    table = table.sort_by("first")
    vectors = _matrix(table.column("vector")).astype(np.float32)
    squares = np.einsum("nd,nd->n", vectors, vectors)
    level = np.hstack((vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]))
    layers = build_graph(level)
    row = {
        "shard": [key[0].as_py()],
        "first": [table.column("first").to_pylist()],
        "level": [level.tobytes()],
        "nodes": [[nodes.astype(np.int64).tobytes() for nodes, _ in layers]],
        "links": [[links.tobytes() for _, links in layers]],
    }
    return pa.table(row, schema=pa.schema([("shard", pa.int64()), ("first", pa.list_(pa.int64())), ("level", pa.binary()), ("nodes", pa.list_(pa.binary())), ("links", pa.list_(pa.binary()))]))


def _searched(count: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "first": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        first = np.array(index.column("first")[0].as_py())
        level = np.frombuffer(index.column("level")[0].as_py(), np.float32).reshape(len(first), -1)
        layers = [
            (np.frombuffer(n, np.int64), np.frombuffer(k, np.int32).reshape(len(first) + 1, -1))
            for n, k in zip(index.column("nodes")[0].as_py(), index.column("links")[0].as_py(), strict=True)
        ]
        sought = _matrix(queries.column("vector"))
        found = search_graph(level, layers, np.hstack((sought, np.zeros((len(sought), 1)))).astype(np.float32), count)
        q, k = np.nonzero(found >= 0)
        node = found[q, k]
        scores = np.einsum("nd,nd->n", sought[q].astype(np.float64), level[node, :-1].astype(np.float64))
        return pa.table({"query_id": queries.column("query_id").to_numpy()[q], "first": first[node], "score": scores})

    return run


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def nearest(vectors: DataFrame, is_query: str, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors of every row for which the SQL condition ``is_query`` holds.

    Nearness is the inner product. Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller id. Copies of a vector are indexed once, and all of them can be found. Vectors that
    are null, empty or zero, or hold null or non-finite components, and rows without an id take no part, nor do those
    of another length than most. Of rows that repeat an id, each is sought and found by itself.
    """
    spark = vectors.sparkSession
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("sought")).where(good & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length["n"] if length else 0))
    copies = rows.withColumn("k", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("k") <= count + 1)
    distinct = stored(copies.groupBy("vector").agg(F.min("id").alias("first"), F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")

    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    dealt = distinct.select("first", "vector", F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))
    index = stored(dealt.groupBy("shard").applyInArrow(_indexed, "shard long, first array<long>, level binary, nodes array<binary>, links array<binary>"), "graphs")
    queries = rows.where("sought").select(F.col("id").alias("query_id"), "vector")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("shard", F.explode(_numbers(shards)))
    copied = index.withColumn("block", F.explode(_numbers(blocks)))
    found = copied.groupBy("shard", "block").cogroup(every.groupBy("shard", "block")).applyInArrow(_searched(count + 1), "query_id long, first long, score double")

    named = found.join(distinct.select("first", "ids"), "first").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return named.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
