"""SimHash groups on small made-up rows, compared with all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ratelens.llm import fingerprints
from ratelens.llm.grouping import Groups

SCHEMA = "doc_id bigint, text string, fingerprint string, node string, key string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    groups, ids = Groups(), sorted(prints)
    for a in ids:
        for b in ids:
            if a <= b and (prints[a] ^ prints[b]).bit_count() <= 4:
                groups.join(a, b)
    return {i: groups.root(i) for i in ids}


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in fingerprints.simhash_groups(spark, docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints)


@pytest.fixture
def texts():
    r = random.Random(5)
    words = ["".join(r.choice("abdeikmnorst") for _ in range(5)) for _ in range(400)]
    base = [[r.choice(words) for _ in range(300)] for _ in range(4)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "ONE\ttwo "), (6, "Été   x y z"), (7, "x" * 70_000)]
    for i in range(10, 90):  # copies of four texts with up to a tenth of the words changed
        text = list(base[i % 4])
        for _ in range(r.randint(0, 6)):
            text[r.randrange(300)] = r.choice(words)
        rows.append((i, " ".join(text)))
    return rows


def test_groups_equal_those_of_all_pairs(spark, texts):
    check(spark, texts)


def test_groups_do_not_depend_on_the_size_of_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 3)
    check(spark, texts)


def test_links_reach_four_bits_and_no_further():
    r = np.random.default_rng(3)
    start = int(r.integers(0, 1 << 62))
    prints = {0: start}
    for i in range(1, 60):  # a chain: each differs from an earlier one in one to six bits
        flips = r.choice(64, int(r.integers(1, 7)), replace=False)
        prints[i] = prints[int(r.integers(0, i))] ^ sum(1 << int(b) for b in flips)
    values = np.array([prints[i] for i in prints], np.uint64)
    groups = Groups()
    for a, b in fingerprints.links_within(np.zeros(60, np.int64), values):
        groups.join(a % 2**64, b % 2**64)
    want = plain_components(prints)
    assert len({groups.root(prints[i]) for i in prints}) == len(set(want.values()))
    assert all((groups.root(prints[i]) == groups.root(prints[j])) == (want[i] == want[j]) for i in prints for j in prints)


def test_every_linked_pair_shares_a_key():
    r = random.Random(9)
    for _ in range(500):
        a = r.getrandbits(64)
        b = a ^ sum(1 << k for k in r.sample(range(64), 4))
        assert any(a & m % 2**64 == b & m % 2**64 for m in fingerprints.MASKS)


def test_empty_table(spark):
    assert fingerprints.simhash_groups(spark, spark.createDataFrame([], SCHEMA)).collect() == []
