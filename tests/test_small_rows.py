"""What is shuffled per rating or word is small."""

from __future__ import annotations

from ratelens.plans import audience, topics


def test_words_carry_no_sentence(spark):
    reviews = spark.createDataFrame([(1, "sạch đẹp " * 200, "ROOM")], "id long, sentence string, category string")
    mentions = topics._mentions(reviews, spark.createDataFrame([("the",)], "sw string"))
    rows = mentions.collect()
    assert {r.word for r in rows} == {"sạch", "đẹp"} and all(len(r.key) == 32 for r in rows)


def test_ratings_meet_plain_traits(spark, monkeypatch):
    seen, join = [], audience.skew_join
    monkeypatch.setattr(audience, "skew_join", lambda facts, dim, key: seen.append(dict(dim.dtypes)) or join(facts, dim, key))
    raters = spark.createDataFrame([(1, "F", 20, 3, 1), (2, "M", 40, None, 2)], "user_id long, gender string, age int, occupation_id int, line_no long")
    ratings = spark.createDataFrame([(1, 7, 4.0), (2, 7, 4.0)], "user_id long, movie_id long, rating double")
    assert {round(r.adjusted_mean, 6) for r in audience.audience_effects(ratings, raters).collect()} == {4.0}
    assert seen == [{"user_id": "bigint", "gender": "string", "age_group": "string", "occupation_id": "string"}]
