"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of a text's word
shingles. Fingerprints that differ in few bits are linked. The steps:

1. Equal fingerprints are one node from the start, however many documents share them.
2. A fingerprint has six parts. Four differing bits leave two parts equal at least, so linked
   fingerprints meet under one of the 15 pairs of parts. Only keys that several nodes share go on.
3. Where nodes meet, each has a table of its Hamming distances to reference fingerprints
   (pivots). Two distances to one pivot differ by no more than the fingerprints themselves, so
   a pair with a larger difference at any pivot is discarded. Survivors are verified.
4. A key with very many nodes is dealt over blocks of bounded size. Nodes that are not in the
   key's largest group after a first pass then visit its other blocks.
5. A block keeps its own union-find and passes on only links that join two groups, so links
   grow with the nodes of a group and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.grouping import Groups, group_links
from ratelens.llm.tables import stored

#: Bits in which linked fingerprints may differ. The key parts below are made for it.
DISTANCE = 4
_PARTS = [((1 << high) - 1) & ~((1 << low) - 1) for low, high in zip((0, 11, 22, 33, 44, 54), (11, 22, 33, 44, 54, 64))]
#: What two equal parts of six have in common, as signed numbers.
MASKS = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(_PARTS, 2)]
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 12, dtype=np.uint64)
#: Fingerprints of one key that are compared within one task at once.
BLOCK = 4096
#: Shingles hashed before their bits are added up.
SLICE = 1 << 15


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The SimHash of a UTF-8 text's shingles of ``words`` words, A-Z in lower case; of the whole
    sequence if it is shorter; 0 without a word."""
    found = (text or b"").lower().split()  # bytes split at ASCII white space alone
    if not found:
        return 0
    data, digest = b" ".join(found), xxhash.xxh64_digest
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    n = min(words, len(found))
    starts = np.concatenate([[0], ends[: len(found) - n] + 1]).tolist()
    ends = ends[n - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), SLICE):
        hashes = b"".join([digest(data[a:b], 42) for a, b in zip(starts[i: i + SLICE], ends[i: i + SLICE])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def pivot_distances(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints (rows) to the pivots."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)


def _near(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) are linked: pivots discard, survivors are verified."""
    kept = np.flatnonzero(np.abs(table[i] - table[j]).max(axis=1) <= DISTANCE) if len(i) else i
    return kept[np.bitwise_count(prints[i[kept]] ^ prints[j[kept]]) <= DISTANCE]


def links_within(place: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join groups among fingerprints with the same ``place`` (sorted)."""
    table = pivot_distances(prints)
    order = np.lexsort([table[:, 0], place])
    place, prints, table = place[order], prints[order], table[order]
    group, links, at = np.arange(len(place)), [], np.arange(len(place))
    for step in range(1, len(place)):
        at = at[at + step < len(place)]
        # In order of the first pivot's distance, once a difference is too large all later ones are.
        at = at[(place[at] == place[at + step]) & (table[at + step, 0] - table[at, 0] <= DISTANCE)]
        if not len(at):
            break
        apart = at[group[at] != group[at + step]]
        for a in apart[_near(prints, table, apart, apart + step)].tolist():
            if group[a] != group[a + step]:
                group[group == group[a + step]] = group[a]
                links.append((a, a + step))
    signed = prints.view(np.int64).tolist()
    return [(signed[a], signed[b]) for a, b in links]


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stream, sorted by key and block, in tables that end where a block does."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < 4 * BLOCK:
            continue
        rows = pd.concat(held, ignore_index=True)
        place = rows[["key", "block"]].to_numpy()
        changes = np.flatnonzero((place[1:] != place[:-1]).any(axis=1))
        end = int(changes[-1]) + 1 if len(changes) else 0
        if end:
            yield rows[:end]
        held = [rows[end:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def _links_at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_blocks(batches):
        place = rows[["key", "block"]].to_numpy()
        number = np.cumsum(np.concatenate([[0], (place[1:] != place[:-1]).any(axis=1)])) if len(place) else np.zeros(0, np.int64)
        links = links_within(number, rows["fingerprint"].to_numpy().view(np.uint64))
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])


def _links_of_visitors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of visitors with residents of other groups, from a stream sorted by key, block and
    whether a row visits. Only the residents of one block are held."""
    here, home, groups = None, [], Groups()
    for batch in batches:
        links = []
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        place = batch[["key", "block", "visits"]].astype("int64").to_numpy()
        group = batch["group"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1, [len(place)]])
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if here != (now := tuple(place[a, :2])):
                here, home, groups = now, [], Groups()
            if not place[a, 2]:
                home.append((prints[a:b], pivot_distances(prints[a:b]), group[a:b].copy()))
                continue
            if not home:  # a block may have no node of its own
                continue
            if len(home) > 1:
                home = [tuple(np.concatenate(x) for x in zip(*home))]
            own, table, of = home[0]  # groups of residents, kept up to date with the links found
            both, tables = np.concatenate([own, prints[a:b]]), np.concatenate([table, pivot_distances(prints[a:b])])
            for i in range(a, b):
                mine = groups.root(int(group[i]))
                others = np.flatnonzero(of != mine)
                near = others[_near(both, tables, others, np.full(len(others), len(own) + i - a))]
                joined, first = np.unique(of[near], return_index=True)
                for k, theirs in zip(near[first], joined.tolist()):
                    links.append((int(own[k].view(np.int64)), int(prints[i].view(np.int64))))
                    groups.join(theirs, mine)
                if len(joined):
                    of[np.isin(of, np.append(joined, mine))] = groups.root(mine)
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])


def simhash_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is a signed 64-bit number, ``component_id`` the smallest doc_id that can be
    reached over links of at most four differing bits. Texts that are null or have no word
    have fingerprint 0 and are linked like any other. Repeated rows stay repeated, further
    columns are ignored whatever their names, an empty table gives an empty result, and
    a null doc_id gives the component_id only where a whole group has no other.
    """

    @F.pandas_udf("bigint")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    prints = stored(spark, docs.select("doc_id", prints_of(F.col("text").cast("binary")).alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(MASKS)]))
    keyed = stored(spark, nodes.select("fingerprint", keys.alias("key")), "fingerprint-keys")
    sizes = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    met = stored(spark, keyed.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks")), "shared-keys")
    at_home = met.repartition("key", "block").sortWithinPartitions("key", "block").select("key", "block", "fingerprint")
    links = stored(spark, at_home.mapInPandas(_links_at_home, "a bigint, b bigint"), "fingerprint-links")
    groups = group_links(spark, links)
    more = stored(spark, _across_blocks(met.where("blocks > 1"), groups), "fingerprint-links")
    if not more.isEmpty():
        groups = group_links(spark, links.unionByName(more))
    rooted = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(spark, rooted, "fingerprint-groups")
    members = stored(spark, rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
                     .select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _across_blocks(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between nodes of different groups that share a key but not a block."""
    grouped = (met.join(groups, F.col("fingerprint") == F.col("node"), "left")
               .select("key", "block", "blocks", "fingerprint", F.coalesce("root", "fingerprint").alias("group")))
    largest = (grouped.groupBy("key", "group").count().groupBy("key")
               .agg(F.max_by("group", "count").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    rows = grouped.join(largest.select("key", "largest"), "key")
    home = rows.select("key", "block", F.lit(False).alias("visits"), "fingerprint", "group")
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    visitors = rows.where("group <> largest").select("key", blocks.alias("block"), F.lit(True).alias("visits"), "fingerprint", "group")
    both = home.unionByName(visitors).repartition("key", "block").sortWithinPartitions("key", "block", "visits")
    return both.mapInPandas(_links_of_visitors, "a bigint, b bigint")
