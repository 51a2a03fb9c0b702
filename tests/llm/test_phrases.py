"""Characteristic phrases of small made-up texts, compared with counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ratelens.llm import phrases

SCHEMA = "text string, lang string, n string, path string, word string"


def plain(rows, least, k):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    words = ["a", "of", "THE", "Été", "東京", "x-1", "it's", "go", "on", "by", "up", "\x1c", " "]
    fixed = ["new york city hall steps", "once upon a time", "go go go go go go", "by the by"]
    text = lambda: "".join(r.choice(fixed if r.random() < 0.2 else words) + r.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"])
                           for _ in range(r.randint(1, 60)))
    return [(text(), r.choice(["en", "fr", None])) for _ in range(300)] + [(None, "en"), ("", None), (" .. \n", "xx"), ("y" * 70_000, "fr")]


@pytest.mark.parametrize("nodes, counted, k", [(phrases.NODES, phrases.COUNTED, 2000), (150, 1000, 20)])
def test_phrases_equal_those_of_a_plain_count(spark, rows, monkeypatch, nodes, counted, k):
    monkeypatch.setattr(phrases, "NODES", nodes)
    monkeypatch.setattr(phrases, "COUNTED", counted)
    monkeypatch.setattr(phrases, "SPAN", counted)
    docs = spark.createDataFrame([(t, lang, "x", "y", "z") for t, lang in rows + rows[:20]], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in phrases.characteristic_phrases(spark, docs, min_count=12, k=k).collect())
    assert found == plain(rows + rows[:20], 12, k)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 9_000_000_000_001, 15_999_999_999_989, 9_000_000_000_003, 9_100_000_000_007
    found = phrases._scored(spark.createDataFrame([([1, 2], a)], "path array<int>, n bigint"),
                            spark.createDataFrame([("en", "a", left, 1), ("en", "b", right, 2)], "lang string, word string, n bigint, number bigint"),
                            spark.createDataFrame([("en", n)], "lang string, total bigint"), 5).first()
    assert found.score == 1000 * a * n // (left * right) and (found.l, found.r) == (left, right)


def test_double_array_holds_exactly_its_phrases():
    r = np.random.default_rng(2)
    known = {tuple(p[: r.integers(2, 5)]) for p in r.integers(1, 40, (3000, 4)).tolist()}
    known |= {p[:i] for p in known for i in range(2, len(p))}
    rows = np.array([p + (0,) * (4 - len(p)) for p in known], np.int32)
    base, parent, end = phrases.double_array(rows, 40)
    assert len(set(end.tolist())) == len(known)
    for p in r.integers(1, 41, (4000, 4)).tolist() + list(known):
        node = np.array([p[0]])
        for i, w in enumerate(p[1:], 2):
            node = phrases.step(base, parent, node, np.array([w]))
            assert (node[0] > 0) == (tuple(p[:i]) in known)
            if not node[0]:
                break


def test_empty_table(spark):
    assert phrases.characteristic_phrases(spark, spark.createDataFrame([], SCHEMA)).collect() == []
