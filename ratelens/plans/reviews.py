"""Review-text analyses over ``hotel_reviews`` and a stop-word list.

A review table has one row per (sentence, label): ``id, sentence, category, aspect,
sentiment``, so a sentence with three labels appears three times and its words count
under each label row. Counts are occurrences, not documents, and count only rows with a
non-null ``id``. Labels are compared exactly: 'Positive' and 'positive ' are not
'positive', and a null label forms a group of its own.

Plan shape: tokens are produced by a generator in the scan's stage and stop words are
removed with an anti join against the (small) list, so tokenising never shuffles. Every
count is a partial hash aggregate. Top-k per group filters on a literal k, so Spark
limits each group on both sides of the shuffle; the global word ranking numbers rows
from a range-partitioned sort instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.text import words
from ratelens.operators.aggregates import count_ids
from ratelens.operators.ranking import positions, top_k_per_group, top_one

TOKEN_COLUMNS = ["id", "word", "category", "aspect", "sentiment"]


def review_tokens(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per kept word occurrence, with the review row's id and labels.

    Words are lower-cased runs of Unicode letters; a word equal to a stop-word entry
    (compared exactly) is dropped. A null or empty sentence gives no rows.
    """
    toks = reviews.select("id", F.explode(words(F.col("sentence"))).alias("word"),
                          "category", "aspect", "sentiment")
    stops = stop_words.select(F.col("sw").alias("word"))
    return toks.join(stops, "word", "left_anti").select(*TOKEN_COLUMNS)


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences per word, counting token rows with a non-null id."""
    return count_ids(tokens, ["word"], "freq")


def frequent_words(tokens: DataFrame, threshold: int = 500) -> DataFrame:
    """Words whose occurrence count is strictly greater than ``threshold``."""
    return word_frequencies(tokens).where(F.col("freq") > threshold)


def category_characteristic_words(tokens: DataFrame, k: int = 5, min_count: int = 5) -> DataFrame:
    """The ``k`` words most characteristic of each category and of its positive and negative
    reviews: ``category, contrast, rank, word, num, lift``.

    ``lift`` is a word's share of the tokens in question over its share of the tokens compared
    with: those of all categories, or for a sentiment those of its category. Words with fewer
    than ``min_count`` tokens are left out; ties go to the larger count, then to the word.
    """
    kinds = {"category": F.lit(1), "positive": F.when(F.col("sentiment") == "positive", 1),
             "negative": F.when(F.col("sentiment") == "negative", 1)}
    counts = (tokens.where(F.col("id").isNotNull()).groupBy("category", "word")
              .agg(*[F.count(c).alias(f"n_{name}") for name, c in kinds.items()]))
    sizes = counts.groupBy(F.col("category").alias("of")).agg(*[F.sum(f"n_{name}").alias(f"all_{name}") for name in kinds])
    sizes = sizes.withColumn("total", F.sum("all_category").over(Window.partitionBy()))  # one row per category
    everywhere = counts.groupBy("word").agg(F.sum("n_category").alias("everywhere"))
    joined = counts.join(everywhere, "word").join(sizes, F.col("category").eqNullSafe(F.col("of")))
    contrasts = F.explode(F.array(*[
        F.struct(F.lit(name).alias("contrast"), F.col(f"n_{name}").alias("num"), F.col(f"all_{name}").alias("size"),
                 F.col("everywhere" if name == "category" else "n_category").alias("in_all"),
                 F.col("total" if name == "category" else "all_category").alias("all_size")) for name in kinds]))
    rows = joined.select("category", "word", contrasts.alias("c")).select("category", "word", "c.*").where(F.col("num") >= min_count)
    order = [F.desc(F.col("num") / F.col("in_all")), F.desc("num"), F.asc("word")]
    rank = F.row_number().over(Window.partitionBy("category", "contrast").orderBy(*order))
    lift = (F.col("num") / F.col("size")) / (F.col("in_all") / F.col("all_size"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "category", "contrast", F.col("rank").cast("bigint").alias("rank"), "word", "num", lift.alias("lift"))


def review_compound_words(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Pairs of words that stand side by side: ``first_word, second_word, freq, lift``.

    Vietnamese writes many words as two syllables, which counts of single tokens split. Only
    white space may lie between the two, and neither may be a stop word. ``lift`` is how much
    more often they meet than by chance, given how often each is first or second in a pair.
    """
    runs = reviews.where(F.col("id").isNotNull()).select(
        F.explode(F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}\x09-\x0D ]+"), 0)).alias("run"))
    in_run = runs.select(words(F.col("run")).alias("w")).where(F.size("w") > 1)
    neighbours = F.transform(F.slice("w", F.lit(1), F.size("w") - 1),
                             lambda x, i: F.struct(x.alias("first_word"), F.get("w", i + 1).alias("second_word")))
    counts = (in_run.select(F.explode(neighbours).alias("p")).select("p.*")
              .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("freq")))
    for side in ("first_word", "second_word"):
        counts = counts.join(stop_words.select(F.col("sw").alias(side)), side, "left_anti")
    firsts = counts.groupBy("first_word").agg(F.sum("freq").alias("as_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("freq").alias("as_second"))
    total = counts.agg(F.sum("freq").cast("double")).scalar()
    lift = F.col("freq") * total / F.col("as_first") / F.col("as_second")
    return (counts.join(firsts, "first_word").join(seconds, "second_word")
            .select("first_word", "second_word", "freq", lift.alias("lift")))


def word_frequency_ranking(tokens: DataFrame) -> DataFrame:
    """Every word with its count and its 1-based rank by descending count, ties by the
    word's UTF-8 bytes (ranks never repeat)."""
    freq = word_frequencies(tokens)
    return positions(freq, [F.desc("freq"), F.asc("word")], "rank").select("rank", "word", "freq")


def reviews_per_category(reviews: DataFrame) -> DataFrame:
    """Review rows (with an id) per category value."""
    return count_ids(reviews, ["category"], "num_comments")


def reviews_per_aspect(reviews: DataFrame) -> DataFrame:
    """Review rows (with an id) per aspect value."""
    return count_ids(reviews, ["aspect"], "num_comments")


def aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Review rows (with an id) per (aspect, sentiment) value pair."""
    return count_ids(reviews, ["aspect", "sentiment"], "num_comments")


def top_aspect(reviews: DataFrame, sentiment: str) -> DataFrame:
    """The aspect with the most rows of exactly ``sentiment``: rank 1, ties to the lowest
    aspect, a null aspect last. No such row gives no output."""
    counts = aspect_sentiment_counts(reviews.where(F.col("sentiment") == sentiment))
    return top_one(counts, [F.desc("num_comments"), F.asc_nulls_last("aspect")]).select(
        "rank", "aspect", "sentiment", "num_comments")


def most_negative_aspect(reviews: DataFrame) -> DataFrame:
    return top_aspect(reviews, "negative")


def most_positive_aspect(reviews: DataFrame) -> DataFrame:
    return top_aspect(reviews, "positive")


def aspect_negative_share(reviews: DataFrame) -> DataFrame:
    """Per aspect value: review rows (with an id) labelled exactly 'positive' and exactly
    'negative', all rows, and the negative share of all rows (null for an aspect whose
    rows all lack an id). The share complements the count-based top aspect."""
    counted = F.col("id").isNotNull()
    s = F.col("sentiment")
    stats = reviews.groupBy("aspect").agg(
        F.count(F.when(counted & (s == "positive"), 1)).alias("n_positive"),
        F.count(F.when(counted & (s == "negative"), 1)).alias("n_negative"),
        F.count("id").alias("n_rows"))
    share = F.when(F.col("n_rows") > 0, F.col("n_negative") / F.col("n_rows"))
    return stats.select("aspect", "n_positive", "n_negative", "n_rows", share.alias("negative_share"))



# Sentiment labels counted in their own columns of the co-occurrence table, compared exactly.
COOCCURRENCE_SENTIMENTS = ("positive", "negative", "neutral")


def review_label_cooccurrence(reviews: DataFrame) -> DataFrame:
    """Per (category, aspect) value pair: review rows (with an id) labelled exactly
    'positive', 'negative' and 'neutral', the remaining rows under any other or no
    sentiment (``n_other``) and all rows, the table behind per-aspect review dashboards.
    Pairs whose rows all lack an id keep a row of zeros. One partial hash aggregate over
    the review rows; the pair count is bounded by the label vocabularies."""
    counted = F.col("id").isNotNull()
    s = F.col("sentiment")
    named = [F.count(F.when(counted & (s == label), 1)).alias(f"n_{label}")
             for label in COOCCURRENCE_SENTIMENTS]
    known = s.isin(*COOCCURRENCE_SENTIMENTS)
    other = F.count(F.when(counted & (s.isNull() | ~known), 1)).alias("n_other")
    return reviews.groupBy("category", "aspect").agg(*named, other, F.count("id").alias("n_rows"))


def word_label_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per (word, category, sentiment) value triple."""
    return count_ids(tokens, ["word", "category", "sentiment"], "num")


def top_sentiment_words(tokens: DataFrame, sentiment: str, k: int = 5) -> DataFrame:
    """Per category, the ``k`` words most frequent among rows of exactly ``sentiment``."""
    counts = word_label_counts(tokens).where(F.col("sentiment") == sentiment)
    top = top_k_per_group(counts, ["category"], [F.desc("num"), F.asc("word")], k)
    return top.select("word", "category", "sentiment", "num")


def top_positive_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    return top_sentiment_words(tokens, "positive", k)


def top_negative_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    return top_sentiment_words(tokens, "negative", k)


def top_category_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` most frequent words over all sentiments."""
    counts = count_ids(tokens, ["category", "word"], "num")
    top = top_k_per_group(counts, ["category"], [F.desc("num"), F.asc("word")], k)
    return top.select("category", "word", "num")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

REVIEW_TOKENS_SQL = r"""
SELECT id, word, category, aspect, sentiment FROM (
  SELECT id, unnest(regexp_extract_all(lower(sentence), '\p{L}+')) AS word,
         category, aspect, sentiment
  FROM hotel_reviews
) WHERE word NOT IN (SELECT sw FROM stop_words)"""

_WORD_FREQ = f"SELECT word, count(id) AS freq FROM ({REVIEW_TOKENS_SQL}) GROUP BY word"

FREQUENT_WORDS_SQL = f"SELECT word, freq FROM ({_WORD_FREQ}) WHERE freq > 500"

WORD_FREQUENCY_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY freq DESC, word ASC) AS rank, word, freq FROM ({_WORD_FREQ})"""

REVIEWS_PER_CATEGORY_SQL = """
SELECT category, count(id) AS num_comments FROM hotel_reviews GROUP BY category"""

REVIEWS_PER_ASPECT_SQL = """
SELECT aspect, count(id) AS num_comments FROM hotel_reviews GROUP BY aspect"""

ASPECT_SENTIMENT_COUNTS_SQL = """
SELECT aspect, sentiment, count(id) AS num_comments FROM hotel_reviews GROUP BY aspect, sentiment"""


def _top_aspect_sql(sentiment: str) -> str:
    return f"""
SELECT CAST(1 AS BIGINT) AS rank, aspect, sentiment, count(id) AS num_comments
FROM hotel_reviews WHERE sentiment = '{sentiment}'
GROUP BY aspect, sentiment
ORDER BY num_comments DESC, aspect ASC NULLS LAST LIMIT 1"""


MOST_NEGATIVE_ASPECT_SQL = _top_aspect_sql("negative")
MOST_POSITIVE_ASPECT_SQL = _top_aspect_sql("positive")

WORD_LABEL_COUNTS_SQL = f"""
SELECT word, category, sentiment, count(id) AS num FROM ({REVIEW_TOKENS_SQL})
GROUP BY word, category, sentiment"""


def _top_sentiment_words_sql(sentiment: str) -> str:
    return f"""
SELECT word, category, sentiment, num FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY num DESC, word ASC) AS rn
  FROM ({WORD_LABEL_COUNTS_SQL}) WHERE sentiment = '{sentiment}'
) WHERE rn <= 5"""


TOP_POSITIVE_WORDS_SQL = _top_sentiment_words_sql("positive")
TOP_NEGATIVE_WORDS_SQL = _top_sentiment_words_sql("negative")

TOP_CATEGORY_WORDS_SQL = f"""
SELECT category, word, num FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY num DESC, word ASC) AS rn
  FROM (SELECT category, word, count(id) AS num FROM ({REVIEW_TOKENS_SQL}) GROUP BY category, word)
) WHERE rn <= 5"""

ASPECT_NEGATIVE_SHARE_SQL = """
SELECT aspect, n_positive, n_negative, n_rows,
       CASE WHEN n_rows > 0 THEN n_negative / n_rows END AS negative_share
FROM (
  SELECT aspect,
         count(CASE WHEN id IS NOT NULL AND sentiment = 'positive' THEN 1 END) AS n_positive,
         count(CASE WHEN id IS NOT NULL AND sentiment = 'negative' THEN 1 END) AS n_negative,
         count(id) AS n_rows
  FROM hotel_reviews GROUP BY aspect
)"""

REVIEW_LABEL_COOCCURRENCE_SQL = """
SELECT category, aspect,
       count(CASE WHEN id IS NOT NULL AND sentiment = 'positive' THEN 1 END) AS n_positive,
       count(CASE WHEN id IS NOT NULL AND sentiment = 'negative' THEN 1 END) AS n_negative,
       count(CASE WHEN id IS NOT NULL AND sentiment = 'neutral' THEN 1 END) AS n_neutral,
       count(CASE WHEN id IS NOT NULL AND (sentiment IS NULL
                  OR sentiment NOT IN ('positive', 'negative', 'neutral')) THEN 1 END) AS n_other,
       count(id) AS n_rows
FROM hotel_reviews GROUP BY category, aspect"""

REVIEW_COMPOUND_WORDS_SQL = r"""
WITH runs AS (
  SELECT regexp_extract_all(unnest(regexp_extract_all(lower(sentence), '[\p{L}\x09-\x0D ]+')), '\p{L}+') AS w
  FROM hotel_reviews WHERE id IS NOT NULL
), places AS (SELECT w, unnest(range(1, len(w))) AS i FROM runs),
pairs AS (
  SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS freq FROM places
  WHERE w[i] NOT IN (SELECT sw FROM stop_words) AND w[i + 1] NOT IN (SELECT sw FROM stop_words) GROUP BY ALL
)
SELECT first_word, second_word, freq,
       freq * (sum(freq) OVER ())::DOUBLE / sum(freq) OVER (PARTITION BY first_word)
       / sum(freq) OVER (PARTITION BY second_word) AS lift
FROM pairs
"""
