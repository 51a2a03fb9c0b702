"""Ranked search on small made-up texts, compared with scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ratelens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id string, score string, n string"


def term_list(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def score_all(docs, queries, k):
    counts = [(i, Counter(term_list(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in queries:
        found = []
        for i, c, n in counts:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(term_list(text)) if c[t])
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(12)
    words = ["".join(r.choice("abdeikmnorst") for _ in range(4)) for _ in range(150)]
    words += ["Été", "x1", "東京", "THE"]
    pick = lambda n: " ".join(words[min(int(r.expovariate(0.03)), 153)] for _ in range(n))
    docs = [(i, pick(r.randint(1, 120))) for i in range(500, 100, -1)]
    docs += [(i, docs[7][1]) for i in range(40)]  # forty copies tie
    docs += [(50, None), (51, ""), (52, "!!! --"), (53, "x" * 70_000), (54, "the-THE_the")]
    queries = [(i, pick(r.randint(1, 40))) for i in range(12)] + [(20, None), (21, "..."), (22, "unheard"), (23, docs[7][1])]
    return docs, queries


@pytest.mark.parametrize("shard, k", [(1 << 15, 50), (64, 5)])
def test_results_equal_scoring_every_document(spark, texts, monkeypatch, shard, k):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "WAVE", 8)
    monkeypatch.setattr(ranked_search, "QUERIES", 10)
    docs, queries = texts
    table = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in docs] + [(None, "some text", "x", "y", "z")], DOCS).repartition(3)
    asked = spark.createDataFrame(queries + queries[:2], "item_id bigint, text string")
    found = [tuple(r) for r in ranked_search.ranked_search(spark, table, asked, k).collect()]
    assert sorted(found) == sorted(score_all(docs, queries, k))


def test_empty_tables(spark, texts):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert ranked_search.ranked_search(spark, docs, none).collect() == []
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.ranked_search(spark, docs.limit(0), asked).collect() == []
