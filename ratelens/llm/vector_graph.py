"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Distinct vectors are dealt at random to shards of bounded size. A shard's task builds a graph:
vectors enter in batches; a greedy search through the graph so far proposes neighbours for
each, and pruning keeps those that are not much closer to a neighbour kept before than to the
vector itself (by the factor ``RELAXED``), so edges lead in different directions. Queries walk
every shard's graph with a beam: they are sent to the shards in blocks and read in batches, so no
task holds all of them, and the results are merged by score.

Largest inner product becomes smallest distance by one more component that gives all vectors
the same length. Scores are computed again in double precision from the given vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

DEGREE = 32
BEAM = 64
RELAXED = 1.2
#: Vectors that enter a graph, or queries that walk it, together.
BATCH = 512


def beam_search(queries: np.ndarray, points: np.ndarray, graph: np.ndarray, beam: int = BEAM, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nearest points found and their squared distances, nearest
    first. ``graph`` holds each point's neighbours, -1 where there are none. Each step follows
    the ``wide`` nearest points not yet followed, for all queries at once."""
    n, rows = len(points), np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)[:, None]
    starts = np.linspace(0, n - 1, min(n, 8)).astype(np.int64)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    ids = np.full((len(queries), beam), n)
    dist = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    new = np.broadcast_to(np.unique(starts), (len(queries), len(np.unique(starts))))
    while True:
        fresh = ~seen[rows, new]
        seen[rows, new] = True
        at = np.where(fresh, new, 0)
        d = norms[at] - 2 * np.einsum("ijk,ik->ij", points[at], queries) + own
        d = np.where(fresh, d, np.inf)
        ids, dist, done = np.hstack([ids, new]), np.hstack([dist, d]), np.hstack([done, ~fresh])
        order = np.argsort(dist, axis=1, kind="stable")[:, :beam]
        ids, dist, done = (np.take_along_axis(x, order, 1) for x in (ids, dist, done))
        if done.all():
            return ids, dist
        follow = np.argsort(done, axis=1, kind="stable")[:, :wide]
        nodes = np.where(np.take_along_axis(done, follow, 1), n, np.take_along_axis(ids, follow, 1))
        np.put_along_axis(done, follow, True, 1)
        new = np.where(nodes[:, :, None] < n, graph[np.minimum(nodes, n - 1)], -1).reshape(len(queries), -1)
        new = np.where(new < 0, n, new)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n  # a point proposed twice counts once


def prune(own: np.ndarray, ids: np.ndarray, points: np.ndarray, degree: int = DEGREE, relaxed: float = RELAXED) -> np.ndarray:
    """For each vector of ``own``, up to ``degree`` of its candidates ``ids`` (-1: none), nearest
    first, without those that a kept one stands for."""
    rows = np.arange(len(own))
    there = points[np.maximum(ids, 0)]
    to_own = np.where(ids >= 0, ((there - own[:, None]) ** 2).sum(axis=2), np.inf)
    norms = (there ** 2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    kept = np.full((len(own), degree), -1)
    for k in range(degree):
        nearest = to_own.argmin(axis=1)
        found = np.isfinite(to_own[rows, nearest])
        if not found.any():
            break
        kept[found, k] = ids[rows, nearest][found]
        covered = relaxed ** 2 * between[rows, nearest] <= to_own
        to_own = np.where(covered, np.inf, to_own)
        to_own[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """The neighbours of each point, -1 where there are fewer than ``degree``."""
    n = len(points)
    graph = np.full((n, degree), -1)
    first = min(n, 2 * degree)
    ids = np.broadcast_to(np.arange(first), (first, first)).copy()
    np.fill_diagonal(ids, -1)
    graph[:first] = prune(points[:first], ids, points, degree)
    at = first
    while at < n:
        new = np.arange(at, min(n, at + min(at, BATCH)))
        found, _ = beam_search(points[new], points[:at], graph[:at], beam)
        # Points that enter together may be each other's nearest.
        among = points[new] @ points[new].T
        np.fill_diagonal(among, -np.inf)
        mates = new[np.argsort(-among, axis=1)[:, : degree // 2]]
        graph[new] = prune(points[new], np.hstack([np.where(found < at, found, -1), mates]), points, degree)
        source, slot = np.nonzero(graph[new] >= 0)
        target, source = graph[new][source, slot], new[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, begin, many = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), many.max(initial=1)), -1)
        back[np.repeat(np.arange(len(nodes)), many), np.arange(len(target)) - np.repeat(begin, many)] = source
        for i in range(0, len(nodes), BATCH):
            part = nodes[i: i + BATCH]
            both = np.hstack([graph[part], back[i: i + BATCH]])
            for a in range(degree, both.shape[1], degree):  # links back, as many at once as a point keeps
                graph[part] = prune(points[part], np.hstack([graph[part], both[:, a: a + degree]]), points, degree)
        at += len(new)
    return graph


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 16384,
                    block_rows: int = 1 << 18, beam: int = 160) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries`` the ``k`` vectors found with the
    largest inner product, the query's own id left out, ties to the smaller vec_id.

    A wider ``beam`` finds more of the true neighbours and takes longer. Both tables have
    ``vec_id`` and ``embedding``. Rows with a null id or vector, a zero vector,
    or a component that is null or not finite take no part; nor do vectors whose length differs
    from most. Of equal vectors the graph holds one, with its ``k + 1`` smallest ids, which is
    all that a result can need.
    """
    sound = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
             "and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    rows = vectors.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 0
    rows = rows.where(F.size("embedding") == size)
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    firsts = rows.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = stored(spark, firsts.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    total = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.expr("aggregate(embedding, 0D, (a, x) -> a + x * x)")).alias("m")).first()
    shards, longest = max(1, round(total["n"] / shard_rows)), total["m"] or 0.0

    def level(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(axis=1)))[:, None]]).astype(np.float32)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(group["embedding"].to_numpy())
        graph = build_graph(level(x)).astype("<i4")
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "vectors": [x.astype("<f8").tobytes()], "graph": [graph.tobytes()],
                             "ids": [[list(map(int, i)) for i in group["ids"]]]})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    graphs = stored(spark, dealt.groupBy("shard").applyInPandas(
        build, "shard int, vectors binary, graph binary, ids array<array<bigint>>"), "vector-graphs")

    asked = queries.where(sound).where(F.size("embedding") == size).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")).distinct()
    # A task reads a shard's graph, then the queries of a block, a batch at a time. Blocks are much
    # larger than shards, so mostly queries move.
    blocks = max(1, -(-asked.count() // block_rows))
    nothing = [F.lit(None).cast(graphs.schema[c].dataType).alias(c) for c in ("vectors", "graph", "ids")]
    visits = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), *nothing,
                          F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks).cast("bigint")).alias("block"), "vec_id", "embedding")
    hosts = graphs.select("shard", "vectors", "graph", "ids", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                          F.lit(0).cast("bigint").alias("vec_id"), F.array().cast("array<double>").alias("embedding"))
    met = (hosts.unionByName(visits).repartition(shards * blocks, "shard", "block")
           .sortWithinPartitions("shard", "block", F.col("vectors").isNull()))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host = None
        for batch in batches:
            for _, part in batch.groupby(["shard", "block"]):
                if part["vectors"].iloc[0] is not None:
                    first = part.iloc[0]
                    x = np.frombuffer(first["vectors"], "<f8").reshape(-1, size)
                    host = x, np.frombuffer(first["graph"], "<i4").reshape(len(x), -1), level(x), first["ids"]
                    part = part.iloc[1:]
                x, links, flat, ids = host
                for a in range(0, len(part), BATCH):
                    askers, q = part["vec_id"].iloc[a: a + BATCH], np.stack(part["embedding"].iloc[a: a + BATCH].to_numpy())
                    found, _ = beam_search(np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32), flat, links, beam)
                    out = []
                    for asker, one, near in zip(askers.tolist(), q, found):
                        near = near[near < len(x)]
                        scores = (x[near] * one).sum(axis=1)
                        best = sorted((-s, i) for s, n in zip(scores.tolist(), near) for i in ids[n] if i != asker)[:k]
                        out += [(asker, i, -s) for s, i in best]
                    yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = met.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
