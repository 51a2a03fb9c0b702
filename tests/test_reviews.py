"""Review-text analyses: DuckDB comparisons on whole tables and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, data_root
from ratelens.catalog import table
from ratelens.plans import reviews as V

REVIEW = "id BIGINT, sentence STRING, category STRING, aspect STRING, sentiment STRING"


def _tok(t):
    return V.review_tokens(t("hotel_reviews"), t("stop_words"))


CASES = {
    "review_tokens": (_tok, V.REVIEW_TOKENS_SQL),
    "frequent_words": (lambda t: V.frequent_words(_tok(t)), V.FREQUENT_WORDS_SQL),
    "word_frequency_ranking": (lambda t: V.word_frequency_ranking(_tok(t)), V.WORD_FREQUENCY_RANKING_SQL),
    "reviews_per_category": (lambda t: V.reviews_per_category(t("hotel_reviews")), V.REVIEWS_PER_CATEGORY_SQL),
    "reviews_per_aspect": (lambda t: V.reviews_per_aspect(t("hotel_reviews")), V.REVIEWS_PER_ASPECT_SQL),
    "aspect_sentiment_counts": (lambda t: V.aspect_sentiment_counts(t("hotel_reviews")),
                                V.ASPECT_SENTIMENT_COUNTS_SQL),
    "most_negative_aspect": (lambda t: V.most_negative_aspect(t("hotel_reviews")), V.MOST_NEGATIVE_ASPECT_SQL),
    "most_positive_aspect": (lambda t: V.most_positive_aspect(t("hotel_reviews")), V.MOST_POSITIVE_ASPECT_SQL),
    "word_label_counts": (lambda t: V.word_label_counts(_tok(t)), V.WORD_LABEL_COUNTS_SQL),
    "top_positive_words": (lambda t: V.top_positive_words(_tok(t)), V.TOP_POSITIVE_WORDS_SQL),
    "top_negative_words": (lambda t: V.top_negative_words(_tok(t)), V.TOP_NEGATIVE_WORDS_SQL),
    "top_category_words": (lambda t: V.top_category_words(_tok(t)), V.TOP_CATEGORY_WORDS_SQL),
    "aspect_negative_share": (lambda t: V.aspect_negative_share(t("hotel_reviews")), V.ASPECT_NEGATIVE_SHARE_SQL),
    "review_label_cooccurrence": (lambda t: V.review_label_cooccurrence(t("hotel_reviews")),
                                  V.REVIEW_LABEL_COOCCURRENCE_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    folder = str(data_root() / folder_name)
    build, sql = CASES[name]
    assert_same_bag(build(lambda n: table(spark, folder, n)), folder, sql)


def test_laws_on_whole_table(spark, sf001):
    reviews, stops = table(spark, sf001, "hotel_reviews"), table(spark, sf001, "stop_words")
    tokens = V.review_tokens(reviews, stops)
    assert tokens.where(~F.col("word").rlike(r"^\p{Ll}[\p{L}]*$") & (F.lower("word") != F.col("word"))).count() == 0
    assert tokens.join(stops, tokens.word == stops.sw, "left_semi").count() == 0
    per_cat = V.reviews_per_category(reviews).agg(F.sum("num_comments")).first()[0]
    per_asp = V.reviews_per_aspect(reviews).agg(F.sum("num_comments")).first()[0]
    assert per_cat == per_asp
    ranks = [r["rank"] for r in V.word_frequency_ranking(tokens).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEW)


def _stops(spark, words):
    return spark.createDataFrame([(w,) for w in words], "sw STRING")


def test_tokenising(spark):
    reviews = _reviews(spark, [
        (1, "Phòng RẤT sạch, wi-fi 5*!", "C", "A", "positive"),
        (2, "123 !!", "C", "A", "positive"), (3, "", "C", "A", "positive"), (4, None, "C", "A", "positive"),
        (5, "it is the end", "C", "A", "positive"),
        (6, "phòng", "C", "A", "positive"),  # decomposed: the combining mark splits the word
    ])
    got = [(r["id"], r["word"]) for r in V.review_tokens(reviews, _stops(spark, ["the", "the", "it is"])).collect()]
    assert sorted(got) == sorted([(1, "phòng"), (1, "rất"), (1, "sạch"), (1, "wi"), (1, "fi"), (5, "it"),
                                  (5, "is"), (5, "end"), (6, "pho"), (6, "ng")])


def test_null_ids_are_not_counted(spark):
    reviews = _reviews(spark, [(1, "a", "C", "X", "positive"), (1, "a", "C", "X", "positive"),
                               (None, "a", "C", "X", "positive"), (None, "b", "D", "Y", "negative")])
    cats = {r["category"]: r["num_comments"] for r in V.reviews_per_category(reviews).collect()}
    assert cats == {"C": 2, "D": 0}
    tokens = V.review_tokens(reviews, _stops(spark, ["zzz"]))
    assert {r["word"]: r["freq"] for r in V.word_frequency_ranking(tokens).collect()} == {"a": 2, "b": 0}


def test_threshold_is_strict(spark):
    rows = [(i, "x", "C", "A", "positive") for i in range(500)] + \
           [(i, "y", "C", "A", "positive") for i in range(501)]
    tokens = V.review_tokens(_reviews(spark, rows), _stops(spark, ["zzz"]))
    assert [tuple(r) for r in V.frequent_words(tokens).collect()] == [("y", 501)]


def test_top_k_keeps_k_with_ties_by_word(spark):
    rows = [(1, w, "C", "A", "positive") for w in "fedcba"] + [(2, "b b", None, "A", "positive")]
    tokens = V.review_tokens(_reviews(spark, rows), _stops(spark, ["zzz"]))
    top = V.top_positive_words(tokens)
    assert sorted(r["word"] for r in top.where(F.col("category") == "C").collect()) == list("abcde")
    assert [tuple(r) for r in top.where(F.col("category").isNull()).collect()] == [("b", None, "positive", 2)]
    assert V.top_negative_words(tokens).count() == 0


def test_top_aspect_ties_and_labels(spark):
    reviews = _reviews(spark, [(1, "a", "C", "ROOMS", "negative"), (2, "a", "C", "HOTEL", "negative"),
                               (3, "a", "C", None, "negative"), (4, "a", "C", None, "negative"),
                               (5, "a", "C", "HOTEL", "Negative"), (6, "a", "C", "ROOMS", "negative"),
                               (7, "a", "C", "HOTEL", "negative")])
    assert [tuple(r) for r in V.most_negative_aspect(reviews).collect()] == [(1, "HOTEL", "negative", 2)]
    assert V.most_positive_aspect(reviews).count() == 0


def test_word_ranking_is_total_and_spread_over_partitions(spark):
    rows = [(i, f"w{chr(97 + i % 26)}{chr(97 + (i // 26) % 26)}", "C", "A", "positive") for i in range(3000)]
    reviews = _reviews(spark, rows).repartition(7)
    tokens = V.review_tokens(reviews, _stops(spark, ["zzz"]))
    ranked = V.word_frequency_ranking(tokens).collect()
    expect = sorted(((r["freq"], r["word"]) for r in ranked), key=lambda t: (-t[0], t[1].encode()))
    assert [(r["freq"], r["word"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expect
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))


def test_frequent_words_keeps_every_word_above_the_threshold(spark):
    # Far more frequent words than rare ones, each just above or at the threshold.
    tokens = spark.range(300 * 41).selectExpr("id", "concat('w', id % 300) AS word").where("id % 300 < 200 OR id < 12000")
    got = {r["word"]: r["freq"] for r in V.frequent_words(tokens, threshold=40).collect()}
    assert got == {f"w{i}": 41 for i in range(200)}


def test_characteristic_words_by_share(spark):
    rows = [(1, "good", "food", "positive")] * 6 + [(1, "room", "food", None)] * 6 + [(2, "room", None, "negative")] * 18 + [(None, "good", "food", "positive")]
    tokens = spark.createDataFrame(rows, "id bigint, word string, category string, sentiment string")
    got = {tuple(r)[:5]: r["lift"] for r in V.category_characteristic_words(tokens).collect()}
    assert got == {("food", "category", 1, "good", 6): 2.5, ("food", "category", 2, "room", 6): 0.625,
                   ("food", "positive", 1, "good", 6): 2.0, (None, "category", 1, "room", 18): 1.25, (None, "negative", 1, "room", 18): 1.0}


def test_label_cooccurrence_compares_labels_exactly(spark):
    rows = [(1, "good room", "hotel", "room", "positive"), (2, "bad room", "hotel", "room", "negative"),
            (3, "ok room", "hotel", "room", "neutral"), (4, "fine", "hotel", "room", "Positive"),
            (5, "fine", "hotel", "room", None), (None, "no id", "hotel", "room", "positive"),
            (6, "staff", None, "service", "positive"), (None, "lost", "food", "taste", "negative")]
    got = {(r["category"], r["aspect"]): tuple(r)[2:] for r in
           V.review_label_cooccurrence(_reviews(spark, rows)).collect()}
    assert got == {("hotel", "room"): (1, 1, 1, 2, 5), (None, "service"): (1, 0, 0, 0, 1),
                   ("food", "taste"): (0, 0, 0, 0, 0)}
