"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping.

A document is its set of word shingles. The steps:

1. Documents with the same set are one node from the start, however many there are.
2. A SuperMinHash signature: every shingle ranks all positions in its own pseudo-random
   order, and a position keeps the smallest (rank + fraction) any shingle gives it. Ranks are
   handed out in rounds; once every position holds a value below the next rank, no further
   round can change anything and the document is done.
3. Nodes that agree on all rows of a band share a key. Only keys with several nodes go on, and
   of keys with the same nodes only one. Where nodes meet, their signatures say which may be
   similar enough; those are clusters of candidates.
4. The full shingle sets of a cluster's nodes come together once, and are compared there.
5. Confirmed links are grouped by union-find, first within parts of the links, then between
   the groups that share a node.

Steps 3 and 4 connect nodes in the same way. A key's or cluster's nodes are dealt over blocks of
bounded size. Within a block, only links that join two groups are passed on, so links grow with
the nodes and not with their pairs. Where there are several blocks, the node with most links of
each then visits all others, which joins the variants of one original, and after that every
node that is not in the largest group does. So each pair is compared, unless it is in one
group already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.grouping import Groups, group_links
from ratelens.llm.tables import stored

POSITIONS = 127  # a prime, so that steps of any size visit all positions
BANDS, ROWS = 25, 5
#: Signatures compared with each other at once.
BLOCK = 4096
#: Shingles of the full sets compared with each other at once.
BLOCK_ITEMS = 1_000_000
#: Estimated similarity may fall short of the threshold by so much (over four deviations).
SLACK = 0.14

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.full(size, b % 2**64, np.uint64)]).cumprod(dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans of ``data`` (bytes) from ``starts`` to ``ends``."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[: len(data)], dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words (A-Z in lower case); of the
    whole sequence if it is shorter; none without a word."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes = span_hashes(data, starts, ends)
    n = min(words, len(hashes))
    runs = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        runs = _mix(runs + hashes[k: k + len(runs)])
    return np.unique(runs)


def signature(items: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes: rank in the upper bits, a random
    fraction below. Each item visits the positions in steps of its own."""
    m = np.uint64(positions)
    low = np.full(positions, np.iinfo(np.uint64).max, np.uint64)
    first, step = _mix(items + np.uint64(1)) % m, _mix(items + np.uint64(2)) % (m - np.uint64(1)) + np.uint64(1)
    for rank in range(positions):
        at = (first + np.uint64(rank) * step) % m
        value = (_mix(items + np.uint64(3 + rank)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(low, at.astype(np.int64), value)
        if int(low.max()) >> 56 <= rank:
            break
    return low


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document: its set's size and digest (null if empty), band keys and signature."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            items = shingles(text)
            if not len(items):
                rows.append((0, None, None, None))
                continue
            sig = _mix(signature(items))
            keys = np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = _mix(keys * np.uint64(31) + sig[k: k + BANDS * ROWS: ROWS])
            rows.append((len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                         keys.view(np.int64), (sig >> np.uint64(56)).astype(np.uint8).tobytes()))
        out = pd.DataFrame(rows, columns=["n_shingles", "node", "bands", "sig"])
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object))
        out.insert(1, "text_hash", batch["text_hash"].to_numpy())
        yield out.astype({"doc_id": "Int64"})


class SimilarSignatures:
    """Signatures that others are compared with."""

    def __init__(self, signatures: list[bytes], threshold: float):
        self.own, self.least = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1), threshold - SLACK

    def near(self, signature: bytes) -> np.ndarray:
        """For each signature, whether its set may be similar enough to that of ``signature``."""
        return (self.own == np.frombuffer(signature, np.uint8)).mean(axis=1) >= self.least


class SimilarSets:
    """Sets of 64-bit hashes (sorted, not empty) that others are compared with."""

    def __init__(self, sets: list[bytes], threshold: float):
        self.sizes, self.threshold = np.array([len(s) // 8 for s in sets]), threshold
        self.known, self.items = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def near(self, other: bytes) -> np.ndarray:
        """For each set, whether its Jaccard similarity with ``other`` reaches the threshold."""
        items = np.frombuffer(other, np.uint64)
        at = np.minimum(np.searchsorted(self.known, items), len(self.known) - 1)
        shared = np.zeros(len(self.known), np.int8)
        shared[at[self.known[at] == items]] = 1
        common = np.add.reduceat(shared[self.items], self.starts, dtype=np.int64)
        return common >= self.threshold * (self.sizes + len(items) - common) - 1e-9


class Block:
    """The nodes at home in one block, with their groups."""

    def __init__(self, rows: list, similar):
        self.nodes, self.similar = [r.node for r in rows], similar([r.value for r in rows])
        self.group, self.merged = np.array([r.group for r in rows]), Groups()

    def visit(self, row) -> tuple[list[tuple], int]:
        """Links of ``row`` to one node of every other group that it belongs to, and the number of
        nodes it is close to."""
        mine = self.merged.root(int(row.group))
        close = self.similar.near(row.value)
        others = np.flatnonzero(close & (self.group != mine))
        groups, first = np.unique(self.group[others], return_index=True)
        for group in groups.tolist():
            self.merged.join(group, mine)
        if len(groups):
            self.group[np.isin(self.group, np.append(groups, mine))] = self.merged.root(mine)
        return [(row.node, self.nodes[i]) for i in others[first]], int(close.sum())


def _links(similar, visits: bool):
    """Links of the nodes in each block, from a stream sorted by key, block and whether a row visits:
    those of visitors or, without ``visits``, those among the nodes at home. The latter add a
    link of the node with most links to itself."""

    def at_home(rows: list) -> list[tuple]:
        if visits or len(rows) < 2:
            return []
        block, links, most, centre = Block(rows, similar), [], 0, None
        for row in rows:
            if (block.group == block.group[0]).all():
                break
            found, close = block.visit(row)
            links += found
            if close > most:
                most, centre = close, row.node
        return links + [(centre, centre)] if links else []

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, rows, block = None, [], None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if here != (row.key, row.block):
                    found += at_home(rows)
                    here, rows, block = (row.key, row.block), [], None
                if not row.visits:
                    rows.append(row)
                    continue
                if rows:  # a block may have no node of its own
                    block = block or Block(rows, similar)
                    found += block.visit(row)[0]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
        if found := at_home(rows):
            yield pd.DataFrame(found, columns=["a", "b"])

    return links


def connected(spark: SparkSession, members: DataFrame, values, similar) -> DataFrame:
    """``node, root`` for every node that is close to another one with the same key.

    ``members`` has ``key, blocks, node``: each key's nodes and the number of blocks they are dealt
    over. ``values(nodes)`` adds the ``value`` that ``similar`` compares.
    """
    block, columns = F.pmod(F.xxhash64("node", F.lit("block")), "blocks"), ["key", "block", "visits", "node", "group", "value"]

    def met(rows: DataFrame, visits: bool) -> DataFrame:
        placed = rows.select(*columns).repartition("key", "block").sortWithinPartitions("key", "block", "visits")
        return stored(spark, placed.mapInPandas(_links(similar, visits), "a binary, b binary"), "links")

    home = members.withColumns({"block": block, "visits": F.lit(False)})
    links = met(values(home.withColumn("group", F.xxhash64("node"))), visits=False)
    groups = group_links(spark, links)
    several = stored(spark, home.where("blocks > 1"), "large-groups")
    if several.isEmpty():
        return groups
    of_nodes = stored(spark, values(several.select("node").distinct()).select("node", "value"), "compared-values")
    for centres in (True, False):
        grouped = several.join(groups, "node", "left").withColumn("group", F.xxhash64(F.coalesce("root", "node"))).drop("root")
        sizes = grouped.groupBy("key", "group").count().groupBy("key").agg(F.max_by("group", "count").alias("largest"), F.count(F.lit(1)).alias("groups"))
        grouped = grouped.join(sizes.where("groups > 1").select("key", "largest"), "key")
        if centres:
            away = grouped.join(links.where("a = b").select(F.col("a").alias("node")).distinct(), "node", "left_semi")
        else:  # of two groups, one is not the largest
            away = grouped.where("group <> largest")
        away = away.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)), "visits": F.lit(True)})
        rows = grouped.unionByName(away).join(of_nodes, "node")
        more = met(rows, visits=True)
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = group_links(spark, links)
    return groups


def candidate_clusters(spark: SparkSession, nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, root``: nodes (node, bands, sig) connected by shared bands and similar signatures."""
    banded = nodes.select("node", F.explode("bands").alias("key"))
    keys = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"), F.max("node").alias("last"),
                                     F.bit_xor(F.xxhash64("node")).alias("all"))
    keys = keys.where("n > 1").groupBy("n", "first", "last", "all").agg(F.min("key").alias("key"))
    keys = stored(spark, keys.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "shared-bands")
    members = stored(spark, banded.join(keys, "key").select("key", "blocks", "node"), "band-members")
    return connected(spark, members, lambda rows: rows.join(nodes.select("node", F.col("sig").alias("value")), "node"),
                     partial(SimilarSignatures, threshold=threshold))


def confirmed_groups(spark: SparkSession, rows: DataFrame, nodes: DataFrame, clusters: DataFrame, threshold: float) -> DataFrame:
    """``node, root``: nodes of one cluster connected by full shingle sets that are similar enough."""

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t).tobytes())

    texts = rows.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "text")

    def values(members: DataFrame) -> DataFrame:
        ones = members.join(nodes.select("node", "one.*"), "node")
        found = texts.join(ones, F.col("h").eqNullSafe(F.col("text_hash")) & F.col("d").eqNullSafe(F.col("doc_id")))
        return found.withColumn("value", full_set("text")).drop("d", "h", "text", "doc_id", "text_hash")

    sized = clusters.join(nodes.select("node", "n"), "node").withColumn("key", F.xxhash64("root"))
    sizes = sized.groupBy("key").agg(F.ceil(F.sum("n") / BLOCK_ITEMS).alias("blocks"))
    members = stored(spark, sized.select("key", "node").join(sizes, "key"), "clusters")
    return connected(spark, members, values, partial(SimilarSets, threshold=threshold))


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept, group`` for every row of ``docs``.

    Documents whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or
    more are linked; ``component_id`` is the smallest doc_id that can be reached over links
    and ``kept`` is true for its document. ``group`` identifies the group (null without
    words). Texts without words are linked with nothing. Rows with a null doc_id take part
    and never give the component_id unless all of a group are null.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    features = stored(spark, rows.mapInPandas(
        _features, "doc_id bigint, text_hash bigint, n_shingles bigint, node binary, bands array<bigint>, sig binary"),
        "shingle-signatures")
    nodes = (features.where("node is not null").groupBy("node")
             .agg(F.first("bands").alias("bands"), F.first("sig").alias("sig"), F.min("n_shingles").alias("n"),
                  F.min_by(F.struct("doc_id", "text_hash"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one")))
    nodes = stored(spark, nodes, "shingle-sets")
    groups = confirmed_groups(spark, rows, nodes, candidate_clusters(spark, nodes, threshold), threshold)
    rooted = (nodes.select("node", "one.doc_id").join(groups, "node", "left")
              .select("node", "doc_id", F.coalesce("root", "node").alias("group")))
    least = rooted.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    # One row per set of shingles that has copies or links; all others are their own component.
    members = stored(spark, rooted.join(least, "group").select("node", "group", "component_id"), "components")
    found = features.select("doc_id", "text_hash", "n_shingles", "node").join(members, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"), "group")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` of which no near copy with a smaller doc_id exists: exactly one of
    each group, and every text without words."""
    found = near_duplicates(spark, docs, threshold).where("kept")
    single = found.where("group is null").select("doc_id", "text_hash").distinct()
    one = (found.where("group is not null").groupBy("group")
           .agg(F.min(F.struct("doc_id", "text_hash")).alias("one")).select("one.*", F.lit(True).alias("alone")))
    chosen = stored(spark, one.unionByName(single.withColumn("alone", F.lit(False))), "kept-documents")
    chosen = chosen.withColumnsRenamed({"doc_id": "d", "text_hash": "h"})
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    key = [F.col("row.doc_id"), F.xxhash64("row.text")]
    joined = rows.join(chosen, key[0].eqNullSafe(F.col("d")) & (key[1] == F.col("h")))
    place = F.row_number().over(Window.partitionBy("d", "h").orderBy("alone"))
    return joined.withColumn("place", place).where("place = 1 or not alone").select("row.*")
