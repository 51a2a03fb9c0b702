"""Repeated lines and source mixing against plain versions of their rules, and all stages on small odd documents."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratelens.llm import mixing, repeated_lines
from test_text_operators import ODD, SCHEMA, WORD, documents, sentence

SPACE = " \t\n\x0b\x0c\r"
SMALL = {c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def key_of(line: str) -> str:
    return "".join(SMALL.get(c, c) for c in line.strip(SPACE))


@pytest.mark.parametrize("seed", range(3))
def test_repeated_lines_equal_their_rule(spark, seed):
    r = random.Random(seed)
    shared = ["x" * 39, "x" * 40, "É" * 40, "é" * 40, " " + "y" * 39, "K" + "z" * 39, "K" + "z" * 39] + [sentence(i, 9)[:45].ljust(45, "q") for i in range(12)]
    styles = [str, lambda x: f" \t{x}\r", lambda x: "".join(c.upper() if c.isascii() else c for c in x)]
    rows = [(r.randrange(40), "\n".join(r.choice(styles)(r.choice(shared)) if r.random() < 0.5 else sentence(r.randrange(9999), 8)
                                        for _ in range(r.randint(1, 7)))) for _ in range(60)]
    rows += rows[:5] + [(50, None), (51, ""), (52, "\n\n"), (None, shared[1])]
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= 40 and doc_id is not None:
                holders[key_of(line)].add(doc_id)
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(own := holders.get(key_of(x), ())) < 5 or max(own) == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    found = repeated_lines.drop_repeated_lines(spark, documents(spark, [(i, t, None, None) for i, t in rows]), filter_bits=1 << 20).collect()
    assert sorted(((x.row.doc_id, x.n_lines, x.n_dropped, x.row.text) for x in found), key=str) == sorted(want, key=str)
    assert sum(x[2] for x in want) > 20


@pytest.mark.parametrize("sources", ["aab", "abcdefg", "aaaaaaaaab"])
def test_mix_equals_its_rule(spark, sources):
    r = random.Random(len(sources))
    rows = [(i, sentence(i, r.choice([1, 3, 30, 200])), None, r.choice(sources)) for i in range(300)] + [(999, sentence(1, 500), None, None)]
    docs = documents(spark, rows + ODD)
    found = mixing.mix_sources(spark, docs).withColumn("key", mixing.sampling_key(F.col("row.doc_id"), F.col("row.text"))).collect()
    size = defaultdict(int)
    for x in found:
        assert x.size == len(WORD.findall(x.row.text or ""))
        size[x.row.source] += x.size
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left = {}, sum(size.values())
    while open_ := [s for s in names if s not in target]:  # full sources first, the excess is shared again
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] >= 3 * size[s]]
        target |= {s: 3 * size[s] for s in full} or {s: level * weight[s] for s in open_}
        left -= sum(3 * size[s] for s in full)
    for s in names:
        own = sorted((x for x in found if x.row.source == s), key=lambda x: x.key)
        assert all(x.target == pytest.approx(target[s]) and x.source_size == size[s] for x in own)
        epochs = int(target[s] / size[s] + 1e-9)
        rest, before = target[s] - epochs * size[s], 0
        for x in own:
            if abs(before + x.size / 2 - rest) > 1e-6 and x.size:
                assert x.copies == epochs + (before + x.size / 2 <= rest)
            before += x.size


def test_all_stages_on_odd_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    menu = "Home, products, services and our contact page"
    texts = {i: f"{sentence(i, 80)}\n{menu}" for i in range(20, 60)}
    copies = {100 + i: f"{sentence(20, 80)} w{i}\n{menu}" for i in range(10)}  # near copies without a line in common
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in (texts | copies).items()] + ODD + [(70, menu, "en", "a"), (71, sentence(7, 5000), "en", None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {x.doc_id for x in found}
    assert kept <= {i for i, *_ in rows} and len(kept & set(range(21, 60))) > 20 and len(kept & {20, *copies}) <= 1
    assert not kept & {1, 2, 3, 5, 70}  # no letters, or nothing but a shared line
    filled = defaultdict(list)
    for x in found:
        filled[x.sequence_id].append((x.offset, x.length))
    for pieces in filled.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048

    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
