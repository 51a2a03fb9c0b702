"""Review topics on made-up themes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ratelens import runners
from ratelens.plans import topics

REVIEW = "id bigint, sentence string, category string, aspect string, sentiment string"


def made_up_words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("aăbcdđeghiklmnoôtuư") for _ in range(6)) + "xyz"[seed % 3] for _ in range(n)]


@pytest.mark.parametrize("sizes, longest", [((500, 500), 5), ((500, 6000), 5), ((700, 900), 18)])
def test_themes_without_a_common_word_are_told_apart(spark, sizes, longest):
    r, rows = random.Random(sum(sizes)), []
    theme_of = {}
    for theme, size in enumerate(sizes):
        own = made_up_words(20, theme)
        theme_of |= dict.fromkeys(own, theme)
        rows += [(len(rows) + i, " ".join(r.choice(own) for _ in range(r.randint(5, longest))), None if longest > 5 else "ROOM", None, None) for i in range(size)]
    reviews = spark.createDataFrame(rows, REVIEW)
    stops = spark.createDataFrame([("the",)], "sw string")
    learned = topics.learn_topics(reviews, stops)
    found = topics.assign_topics(reviews, stops, learned).collect()
    members = defaultdict(Counter)
    for x in found:
        members[x.topic][theme_of[x.sentence.split()[0]]] += 1
    assert len(found) == len(rows) and sum(min(c[0], c[1]) for c in members.values()) <= 0.05 * min(sizes)
    typical = defaultdict(set)
    for x in topics.typical_words(learned).collect():
        typical[x.category, x.topic].add(theme_of[x.word])
    assert all(len(themes) == 1 for themes in typical.values())


def test_odd_rows_and_reruns(spark, odd_dir):
    rows = [(1, "Clean room", "ROOM", None, None), (None, "clean ROOM", "ROOM", None, None), (1, "Clean room", "ROOM", None, None), (2, "the", "ROOM", None, None),
            (3, None, "ROOM", None, None), (4, " 12 ", None, None, None), (5, "Clean room", None, None, None), (6, "alone", "", None, None)]
    stops = spark.createDataFrame([("the",)], "sw string")
    reviews = spark.createDataFrame(rows, REVIEW)
    found = topics.assign_topics(reviews, stops, topics.learn_topics(reviews, stops)).collect()
    assert Counter((x.id, x.category) for x in found) == {(1, "ROOM"): 2, (None, "ROOM"): 1, (5, None): 1, (6, ""): 1}
    assert len({x.topic for x in found if x.category == "ROOM"}) == 1
    empty = reviews.limit(0)
    assert topics.assign_topics(empty, stops, topics.learn_topics(empty, stops)).count() == 0

    table = spark.read.parquet(f"{odd_dir}/hotel_reviews.parquet")
    stops = spark.read.parquet(f"{odd_dir}/stop_words.parquet")
    first = Counter(map(tuple, runners.review_topics(spark, odd_dir).collect()))
    mixed = table.repartition(7, "sentiment")
    assert first == Counter(map(tuple, topics.assign_topics(mixed, stops, topics.learn_topics(mixed, stops)).collect()))
