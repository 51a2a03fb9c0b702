"""Sentiment of hotel reviews, learned from labelled ones.

A review is described by its words, its category and its aspect. Most words say nothing about
sentiment, and with enough of them a model finds patterns in chance. So a feature only counts
if its labels differ from those of all reviews by more than chance explains; a logistic
regression then weighs the features that are left.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.text import words

LABELS = ("positive", "negative", "neutral")
#: Features that a model weighs at most: those with the clearest evidence.
FEATURES = 10_000
#: Likelihood-ratio statistic (two degrees of freedom) from which labels differ by more than
#: chance: passed by one in some three million features without meaning.
EVIDENCE = 30.0


def features() -> Column:
    """A review's different words, whatever their letter case, with its category and aspect."""
    own = F.transform(F.coalesce(words(F.upper("sentence")), F.array()), lambda w: F.concat(F.lit("word "), w))
    labels = [F.concat(F.lit(f"{c} "), F.coalesce(c, F.lit(""))) for c in ("category", "aspect")]
    return F.array_distinct(F.concat(own, F.array(*labels)))


def telling_features(learned: DataFrame, counts: dict[str, int]) -> list[str]:
    """The features of ``learned`` (features, sentiment) whose labels differ from ``counts``, those of all
    rows, by more than chance; the clearest first."""
    total, seen = sum(counts.values()), F.col("n")
    per_label = [F.count(F.when(F.col("sentiment") == label, 1)).alias(label) for label in counts]
    found = (learned.select(F.explode("features").alias("feature"), "sentiment").groupBy("feature")
             .agg(F.count(F.lit(1)).alias("n"), *per_label))
    surprise = lambda observed, expected: F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
    evidence = sum((surprise(F.col(label), seen * n / total) + surprise(F.lit(n) - F.col(label), (F.lit(total) - seen) * n / total)
                    for label, n in counts.items()), F.lit(0.0)) * 2
    best = found.withColumn("evidence", evidence).where(F.col("evidence") > EVIDENCE).orderBy(F.desc("evidence"), "feature")
    return [r["feature"] for r in best.select("feature").limit(FEATURES).collect()]


def label_sentiment(reviews: DataFrame) -> DataFrame:
    """``id, sentence, category, aspect, sentiment, held_out, predicted``: a predicted label for every
    review without a usable one, and for those held out of learning to measure the error.

    Usable labels are exactly ``positive``, ``negative`` and ``neutral``. Of these rows, those whose id is
    a multiple of ten are held out; the others are learned from. Repeated rows count and are
    labelled each time. The prediction depends on sentence, category and aspect alone; null and
    empty ones are described by what is left. Where nothing tells labels apart, all reviews get the
    most common one, and ``neutral`` if no label was learned.
    """
    usable = F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False))
    held_out = usable & F.coalesce(F.col("id") % 10 == 0, F.lit(False))
    columns = ["id", "sentence", "category", "aspect", "sentiment"]
    learned = reviews.where(usable & ~held_out).select(features().alias("features"), "sentiment")
    counts = {r["sentiment"]: r["count"] for r in learned.groupBy("sentiment").count().orderBy(F.desc("count"), "sentiment").collect()}
    wanted = reviews.where(held_out | ~usable).select(*columns, held_out.alias("held_out"))
    known = telling_features(learned, counts) if len(counts) > 1 else []
    if not known:
        return wanted.withColumn("predicted", F.lit(next(iter(counts), "neutral")))

    vectors = CountVectorizerModel.from_vocabulary(known, inputCol="features", outputCol="vector", binary=True)
    number = F.create_map(*[F.lit(x) for i, label in enumerate(counts) for x in (label, float(i))])
    model = (LogisticRegression(featuresCol="vector", labelCol="label", family="multinomial", regParam=1e-3, maxIter=60)
             .fit(vectors.transform(learned.withColumn("label", number[F.col("sentiment")]))))
    labels = F.array(*[F.lit(label) for label in counts])
    found = model.transform(vectors.transform(wanted.withColumn("features", features())))
    return found.select(*columns, "held_out", labels[F.col("prediction").cast("int")].alias("predicted"))
