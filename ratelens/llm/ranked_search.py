"""The highest-scoring documents for each of a set of queries, over all documents.

A document's score for a query is the sum of its terms' impacts: rare terms weigh more, and
repeats count less and less, the sooner the longer the document is. The steps:

1. One pass finds, for every document, its length and how often it holds each query term.
2. Tasks take the documents in shards. A query term's posting list in a shard holds documents, in
   the order of their ids, and impacts. A sparse table over it gives the maximum of any range.
3. For any interval of documents, the sum of the lists' maxima bounds every score in it. The
   intervals with the highest bounds are split first, each at the document with the
   greatest single impact, which is scored. What cannot reach the best found so far is left
   alone. No document is passed over otherwise, so results are exact.
4. The best of all tasks are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import stored
from ratelens.llm.words import word_lists

#: Queries answered in one pass over the documents.
QUERIES = 2000
#: Documents indexed together.
SHARD = 32_768
#: Intervals split at once.
WAVE = 256
#: ASCII letters (in lower case), digits and all bytes of other characters; all else is blank.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """A text's terms: runs of letters, digits and characters beyond ASCII."""
    return word_lists((text or b"").translate(_TERM_BYTES))


class PostingLists:
    """The posting lists of one shard. ``docs`` are the ids in ascending order, ``lengths`` their
    numbers of terms; ``owner, term, count`` say which document (by place) holds which term."""

    def __init__(self, docs, lengths, owner, term, count, weights, n_docs: int, n_terms: int):
        self.docs = docs
        norm = np.array([20 * (50 + 50 * n * n_docs // n_terms) for n in lengths.tolist()], np.int64)
        order = np.argsort(term, kind="stable")
        self.place, count = owner[order], count[order].astype(np.int64)
        self.impact = weights[term[order]] * (1_000_000_000 * count // (1000 * count + norm[self.place]))
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def search(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and document ids of this shard and those given (best first)."""
        a, b = self.starts[query], self.starts[query + 1]
        lists = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if x < y]
        if not lists:
            return scores, ids
        impact = np.concatenate([self.impact[x:y] for x, y in lists])
        place = np.concatenate([self.place[x:y] for x, y in lists])
        size = len(self.docs) + 1
        first = np.arange(len(lists)) * size  # makes the places of all lists one ascending sequence
        keys = place + np.repeat(first, [y - x for x, y in lists])
        # Row h: where the first maximum of the 2**h postings from each one on is.
        longest = max(y - x for x, y in lists)
        top = np.zeros((longest.bit_length(), len(keys)), np.int32)
        top[0] = np.arange(len(keys))
        for h in range(1, len(top)):
            reach = 1 << h - 1
            left, right = top[h - 1, :-reach], top[h - 1, reach:]
            top[h, :-reach] = np.where(impact[right] > impact[left], right, left)

        def split(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            """Rows (bound, lo, hi, place of the greatest impact) of the intervals with a posting."""
            x, y = (np.searchsorted(keys, at[:, None] + first) for at in (lo, hi))
            some = y > x
            h = np.frexp(np.maximum(y - x, 1))[1] - 1
            left, right = top[h, np.minimum(x, len(keys) - 1)], top[h, np.maximum(y - (1 << h), 0)]
            best = np.where(impact[right] > impact[left], right, left)
            most = np.where(some, impact[best], 0)
            at = place[best[np.arange(len(lo)), most.argmax(axis=1)]]
            return np.column_stack([most.sum(axis=1), lo, hi, at])[some.any(axis=1)]

        open_ = split(np.array([0]), np.array([size - 1]))
        while True:
            if len(scores) == k:  # what may still come before the last of the best
                open_ = open_[(open_[:, 0] > scores[-1]) | ((open_[:, 0] == scores[-1]) & (self.docs[open_[:, 1]] < ids[-1]))]
            open_ = open_[open_[:, 0] > 0]
            if not len(open_):
                return scores, ids
            if len(open_) > WAVE:
                order = np.argpartition(-open_[:, 0], WAVE)
                now, later = open_[order[:WAVE]], open_[order[WAVE:]]
            else:
                now, later = open_, open_[:0]
            _, lo, hi, at = now.T
            x = np.minimum(np.searchsorted(keys, at[:, None] + first), len(keys) - 1)
            found = np.where(keys[x] == at[:, None] + first, impact[x], 0).sum(axis=1)
            scores, ids = np.append(scores, found[found > 0]), np.append(ids, self.docs[at[found > 0]])
            order = np.lexsort([ids, -scores])[:k]
            scores, ids = scores[order], ids[order]
            lo, hi = np.concatenate([lo, at + 1]), np.concatenate([at, hi])
            open_ = np.concatenate([later, split(lo[lo < hi], hi[lo < hi])])


def ranked_search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query (item_id, text) the ``k`` documents (doc_id,
    text) with the highest scores above 0, equal scores by ascending doc_id.

    A query's terms count once each. Queries and documents that are null, empty or without a term
    find nothing and are not found. Equal rows of ``queries`` are one query; repeated rows of
    ``docs`` are ranked each for itself; rows with a null doc_id are passed over. Empty
    tables give an empty result, and further columns are ignored whatever their names.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    rows = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator()
    rows = ((r["item_id"], {t for part in terms(r["text"]) for t in part}) for r in rows)
    results = []
    while block := list(islice(rows, QUERIES)):
        results.append(_answers(spark, docs, block, kind, k))
    if not results:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _answers(spark: SparkSession, docs: DataFrame, queries: list[tuple], kind: str, k: int) -> DataFrame:
    number = {t: i for i, t in enumerate(sorted(set().union(*[q for _, q in queries])))}
    vocabulary = spark.sparkContext.broadcast(number)

    @F.pandas_udf("n bigint, terms array<int>, counts array<int>")
    def postings(texts: pd.Series) -> pd.DataFrame:
        get, out = vocabulary.value.get, []
        for text in texts:
            n, held = 0, []
            for part in terms(text):
                ids = np.fromiter(map(get, part, repeat(-1)), np.int32, len(part))
                n += len(part)
                held.append(ids[ids >= 0])
            out.append((n, *np.unique(np.concatenate(held or [np.zeros(0, np.int32)]), return_counts=True)))
        return pd.DataFrame(out, columns=["n", "terms", "counts"])

    indexed = docs.where("doc_id is not null").select("doc_id", postings(F.col("text").cast("binary")).alias("found"))
    indexed = stored(spark, indexed.select("doc_id", "found.*").where("n > 0"), "postings")
    n_docs, n_terms = indexed.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for r in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[r["term"]] = floor(1000 * log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    shared = spark.sparkContext.broadcast((weights, [(i, np.array(sorted(number[t] for t in q), np.int64)) for i, q in queries]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        held: list[pd.DataFrame] = []

        def look_up() -> None:
            shard = pd.concat(held, ignore_index=True).sort_values("doc_id", kind="stable")
            held.clear()
            sizes = shard["terms"].map(len).to_numpy()
            lists = PostingLists(shard["doc_id"].to_numpy(), shard["n"].to_numpy(), np.repeat(np.arange(len(shard)), sizes),
                                 np.concatenate(shard["terms"].tolist()), np.concatenate(shard["counts"].tolist()),
                                 weights, n_docs, n_terms)
            for i, (_, query) in enumerate(queries):
                best[i] = lists.search(query, *best[i], k)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SHARD:
                look_up()
        if sum(map(len, held)):
            look_up()
        for i, (scores, ids) in enumerate(best):
            if len(scores):
                yield pd.DataFrame({"query": i, "item_id": [queries[i][0]] * len(ids), "doc_id": ids, "score": scores})

    found = indexed.where(F.size("terms") > 0).mapInPandas(search, f"query int, item_id {kind}, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
