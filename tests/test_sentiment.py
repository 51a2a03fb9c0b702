"""Learned sentiment labels on made-up reviews."""

from __future__ import annotations

import random

import pytest

from ratelens import runners
from ratelens.plans.sentiment import LABELS, label_sentiment

SCHEMA = "id long, sentence string, category string, aspect string, sentiment string"


def share_wrong(rows):
    held = [r for r in rows if r.held_out]
    return sum(r.predicted != r.sentiment for r in held) / len(held), len(held)


@pytest.fixture(scope="module")
def filler():
    r = random.Random(2)
    return ["".join(r.choice("abdeikmnorst") for _ in range(4)) for _ in range(800)]


def test_words_that_decide_are_learned(spark, filler):
    r = random.Random(3)
    telling = dict(zip(("sạch", "dirty", "okay"), LABELS))
    rows = []
    for i in range(12_000):
        word = r.choices(list(telling), (6, 3, 1))[0]
        text = r.sample(filler, r.randint(0, 12)) + [word.upper() if i % 3 else word]
        r.shuffle(text)
        rows.append((i, " ".join(text), "ROOMS", None, telling[word]))
    found = label_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()
    wrong, n = share_wrong(found)
    assert n == 1200 and wrong < 0.01


def test_chance_is_not_learned(spark, filler):
    r = random.Random(4)
    rows = [(i, " ".join(r.sample(filler, 12)), r.choice("ABC"), r.choice("XY"), r.choices(LABELS, (5, 4, 1))[0]) for i in range(12_000)]
    wrong, _ = share_wrong(label_sentiment(spark.createDataFrame(rows, SCHEMA)).collect())
    always = sum(s != "positive" for i, *_, s in rows if i % 10 == 0) / 1200
    assert wrong <= always + 0.02


def test_held_out_labels_change_nothing_and_all_wanted_rows_are_labelled(spark):
    rows = [(i, "good" if i % 2 else "bad", "A", "B", "positive" if i % 2 else "negative") for i in range(300)]
    odd = [(None, "GOOD", "A", "B", "pos"), (None, None, None, None, None), (7, "", "A", "B", "Positive"), (7, "", "A", "B", "Positive"),
           (None, "bad", "A", "B", "negative"), (10, "good", "A", "B", "positive ")]
    turned = [(i, s, c, a, "neutral" if i % 10 == 0 else label) for i, s, c, a, label in rows]
    results = []
    for data in (rows, turned):
        found = label_sentiment(spark.createDataFrame(data + odd, SCHEMA)).collect()
        assert len(found) == 30 + 5 and sum(r.held_out for r in found) == 30
        assert all(r.predicted in LABELS for r in found)
        results.append(sorted((str(r.id), str(r.sentence), r.predicted) for r in found))
    assert results[0] == results[1]
    assert ("None", "GOOD", "positive") in results[0]


def test_without_labels(spark):
    assert label_sentiment(spark.createDataFrame([], SCHEMA)).collect() == []
    assert label_sentiment(spark.createDataFrame([(1, "x", None, None, None)], SCHEMA).select("*")).first().predicted == "neutral"


def test_error_on_the_review_table(spark, sf001, odd_dir):
    found = runners.review_sentiment_model_job(spark, sf001).collect()
    wrong, n = share_wrong(found)
    reviews = spark.read.parquet(f"{sf001}/hotel_reviews.parquet")
    learned = reviews.where("sentiment in ('positive', 'negative', 'neutral') and (id is null or id % 10 <> 0)")
    common = learned.groupBy("sentiment").count().orderBy("count", ascending=False).first()[0]
    always = sum(r.sentiment != common for r in found if r.held_out) / n
    assert wrong <= always + 0.02
    assert runners.review_sentiment_model_job(spark, odd_dir).count() > 0
