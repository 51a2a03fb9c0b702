"""Quality rules whose limits adapt to each language and source.

Word statistics are computed once per document with Spark's own functions. For every
statistic, a KLL quantile sketch per language and source gives the quartiles; sketches merge,
so tasks summarise their own rows and only sketches are shuffled. A document is an outlier if
a statistic lies further above the upper quartile than ``spread`` times the distance between
the quartiles (with a floor, so that uniform groups do not reject harmless differences).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

#: Statistic: the smallest distance between quartiles that is assumed. Times the spread it has to
#: stay well below what the base rules reject, or the limit could never act.
SHARES = {"symbol_share": 0.01, "dup_line_share": 0.05, "repeat_share": 0.01, "word_length": 0.5}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = 5) -> Column:
    """The number of words that lie in windows of ``window`` words found twice or more in
    ``words`` (an array of strings), first places included."""

    def covered(hashes: Column) -> Column:
        def of_sorted(ranked: Column) -> Column:
            # Windows with the same hash are neighbours; keep the places of those with a twin.
            twin = lambda i: F.get(ranked, i)["h"]
            places = F.filter(ranked, lambda x, i: (x["h"] == twin(i + 1)) | (x["h"] == twin(i - 1)))
            return _let(F.array_sort(F.transform(places, lambda x: x["i"])), lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))),
                F.lit(0), lambda a, b: a + b))

        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ranked, of_sorted))

    def windows(hashed: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashed) - window),
                           lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(window)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(_let(hashed, lambda h: _let(windows(h), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every whole text (null: none)."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", "lang", "source", text.alias("text"),
                        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    with_word = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return lines.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        _let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.size(with_word).cast("bigint").alias("n_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"))


def adaptive_limits(stats: DataFrame, spread: float = 6.0) -> DataFrame:
    """Per language and source, the largest value of each of :data:`SHARES` that passes."""
    sketches = stats.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(F.col(c)).alias(c) for c in SHARES])

    def limit(name: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        return (high + spread * F.greatest(high - low, F.lit(least))).alias(f"max_{name}")

    return sketches.select("lang", "source", *[limit(c, least) for c, least in SHARES.items()])


def judge(spark: SparkSession, docs: DataFrame, min_words: int = 10, max_repeat: float = 0.2,
          spread: float = 6.0) -> DataFrame:
    """The statistics of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat`` of the words in
    repeated windows. ``kept``: not so, and no outlier in its language and source. Limits come
    from the documents that pass the base rules. Null languages and sources form groups of
    their own; further columns of ``docs`` are ignored whatever their names.
    """
    stats = stored(spark, text_statistics(docs), "text-statistics")
    words = F.greatest("n_words", F.lit(1))
    stats = stats.withColumns({
        "base_failed": (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words})
    limits = stored(spark, adaptive_limits(stats.where(~F.col("base_failed")), spread), "quality-limits")
    limits = limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = stats.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                        & F.col("source").eqNullSafe(F.col("of_source")), "left")
    passes = F.lit(True)
    for name in SHARES:
        passes &= F.col(name) <= F.col(f"max_{name}")
    return joined.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(passes, F.lit(True))).alias("kept"))
