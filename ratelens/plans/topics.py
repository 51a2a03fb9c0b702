"""Themes that guests write about within each review category.

Words of one theme stand beside the same other words. So each category's common words are
described by the words they share sentences with, and words described alike form a theme. The first
themes are sought where descriptions have least in common, so themes without a common word are
always told apart. Spark counts the pairs of words; what is left to learn from is a table whose
size depends on the number of common words alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.text import words
from ratelens.operators.skew import skew_join
from ratelens.session import ensure_checkpoint_dir

#: Words of each category that themes are made of: those in the most sentences.
COMMON = 500
#: The most common of them, which a theme may start from.
STARTS = 100
#: A word's weights for all themes add up to this.
WHOLE = 1_000_000


def word_weights(together: np.ndarray, k: int) -> np.ndarray:
    """Whole-number weights (word, theme) from the sentences that each two words share; the diagonal
    holds the sentences of each word."""
    n = np.diag(together).astype(float)
    pairs = together - np.diag(n)
    company = pairs.sum(axis=1)
    expected = np.maximum(np.outer(company, company) / max(company.sum(), 1), 1e-9)
    near = np.maximum(pairs - expected, 0) / np.sqrt(expected)  # beyond what common words share by chance
    alone = ~near.any(axis=1)
    near[alone] = (pairs / np.sqrt(n))[alone]
    alone = ~near.any(axis=1)
    near[alone, alone] = 1  # a word without company describes itself
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    near += near @ near  # company of the company, so that words that always go together are alike
    near /= np.linalg.norm(near, axis=1, keepdims=True)

    starts = np.argsort(-n, kind="stable")[:STARTS]
    chosen, rest = [starts[0]], near.copy()
    while len(chosen) < k:
        axis = rest[chosen[-1]] / np.linalg.norm(rest[chosen[-1]])
        rest -= np.outer(rest @ axis, axis)
        left = np.linalg.norm(rest[starts], axis=1).round(6)
        if not left.max():
            break
        chosen.append(starts[np.argmax(left)])

    themes = near[chosen]
    for _ in range(20):
        alike = (near @ themes.T).round(9)
        nearest = np.where(alike.max(axis=1) > 0, alike.argmax(axis=1), -1)
        for t in set(nearest.tolist()) - {-1}:
            total = near[nearest == t].sum(axis=0)
            themes[t] = total / np.linalg.norm(total)
    share = (near @ themes.T).round(9) ** 4
    return (WHOLE * share / np.maximum(share.sum(axis=1, keepdims=True), 1e-300)).round().astype(np.int64)


def _keyed(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``kind``, the category as text that is never null, ``said``, the words, and ``key``,
    a short digest of both that stands for them where there is a row per word."""
    kind = F.coalesce(F.concat(F.lit("="), "category"), F.lit(""))
    said = F.array_join(words(F.col("sentence")), " ")
    return reviews.select("id", "sentence", "category", kind.alias("kind"), said.alias("said"),
                          F.md5(F.concat(kind, F.lit("\n"), said)).alias("key")).where(said != "")


def _mentions(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``kind, key, word``: the different words, without stop words, of all different sentences."""
    said = F.array_distinct(F.split("said", " "))
    found = _keyed(reviews).select("kind", "key", "said").distinct().select("kind", "key", F.explode(said).alias("word"))
    return found.join(stop_words.select(F.col("sw").alias("word")), "word", "left_anti")


def learn_topics(reviews: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """``kind, word, topic, weight, n``: how strongly each category's common words speak for each of up to
    ``k`` topics, and the number of different sentences that hold the word."""
    ensure_checkpoint_dir(reviews.sparkSession)
    mentions = _mentions(reviews, stop_words)
    order = Window.partitionBy("kind").orderBy(F.desc("n"), "word")
    common = (mentions.groupBy("kind", "word").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON).select("kind", "word"))
    known = mentions.join(common, ["kind", "word"]).groupBy("kind", "key").agg(F.collect_set("word").alias("words"))
    pairs = (known.select("kind", "words", F.explode("words").alias("a")).select("kind", "a", F.explode("words").alias("b"))
             .groupBy("kind", "a", "b").agg(F.count(F.lit(1)).alias("n")))

    def learn(found: pd.DataFrame) -> pd.DataFrame:
        own, a = np.unique(found["a"].to_numpy(str), return_inverse=True)
        together = np.zeros((len(own), len(own)))
        together[a, np.searchsorted(own, found["b"].to_numpy(str))] = found["n"]
        word, topic = np.nonzero(weights := word_weights(together, k))
        return pd.DataFrame({"kind": found["kind"].iloc[0], "word": own[word], "topic": topic + 1, "weight": weights[word, topic],
                             "n": np.diag(together)[word].astype(np.int64)})

    return pairs.groupBy("kind").applyInPandas(learn, "kind string, word string, topic bigint, weight bigint, n bigint").checkpoint()


def typical_words(topics: DataFrame, count: int = 10) -> DataFrame:
    """``category, topic, rank, word``: the most common words of those that speak for each topic more than
    for others."""
    most = F.max("weight").over(Window.partitionBy("kind", "word"))
    topics = topics.withColumn("most", most).where("weight = most")
    order = Window.partitionBy("kind", "topic").orderBy(F.desc(F.col("weight") * F.col("n")), "word")
    category = F.when(F.col("kind") != "", F.expr("substring(kind, 2)"))
    return (topics.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select(category.alias("category"), "topic", "rank", "word"))


def assign_topics(reviews: DataFrame, stop_words: DataFrame, topics: DataFrame) -> DataFrame:
    """``id, sentence, category, topic`` for every review with a word that is no stop word.

    The topic is the one that the sentence's words speak for most, the lowest if tied, and 1 if none of
    them is common. It depends on category and words alone, so repeated rows agree. Null
    categories have topics of their own.
    """
    votes = (_mentions(reviews, stop_words).join(topics, ["kind", "word"], "left")
             .groupBy("key", F.coalesce("topic", F.lit(1)).alias("topic")).agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("weight")))
    main = votes.groupBy("key").agg(F.max_by("topic", F.struct("weight", -F.col("topic"))).alias("topic"))
    return skew_join(_keyed(reviews).drop("kind", "said"), main, "key").select("id", "sentence", "category", F.col("topic").cast("bigint").alias("topic"))
