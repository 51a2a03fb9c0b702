"""How much each trait of a rater shifts a rating when film and the other traits are equal.

Plain means per trait mix causes: one age group may rate higher only because it watches better
films. Here every film and every value of every trait gets a number, and all numbers are fitted
together. A film's best number follows from those of its raters' traits, so only the traits'
numbers are left to solve for. Ratings are first counted per film and value, so neither a
popular film nor a common value is much work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.bands import age_group
from ratelens.operators.least_squares import conjugate_gradients
from ratelens.operators.skew import skew_join
from ratelens.plans.ratings import raters_current
from ratelens.session import ensure_checkpoint_dir


def audience_effects(ratings: DataFrame, raters: DataFrame, weight: float = 5.0, error: float = 1e-4) -> DataFrame:
    """``trait, value, adjusted_mean, avg_rating, n_ratings`` for every gender, age group and
    occupation id among the raters of ``ratings``; null is a value too.

    The numbers minimise the squared distances of ratings from their mean plus the film's and the
    rater's three numbers, plus ``weight`` times all squared numbers. ``adjusted_mean`` is the mean plus
    the value's number, at most ``error`` off. Ratings without a film, a rating or a listed rater
    are left out; repeats count each time.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    values = {"gender": F.col("gender"), "age_group": age_group(F.col("age")), "occupation_id": F.col("occupation_id").cast("string")}
    traits = F.array(*[F.struct(F.concat(F.lit(name), F.coalesce(F.concat(F.lit("="), name), F.lit(""))).alias("key"),
                                F.lit(name).alias("trait"), F.col(name).alias("value")) for name in values])
    people = raters_current(raters, ["gender", "age", "occupation_id"]).select("user_id", *[v.alias(name) for name, v in values.items()])
    known = ratings.where("user_id is not null and movie_id is not null and rating is not null").select("user_id", "movie_id", "rating")
    # Plain values are several times smaller than the traits made of them, which matters while ratings are counted.
    cells = (skew_join(known, people, "user_id").groupBy("movie_id", *values)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
             .select("movie_id", traits.alias("traits"), "n", "total").checkpoint())
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    excess = F.sum(F.col("total") - F.col("n") * mean)
    films = cells.groupBy("movie_id").agg((F.sum("n") + weight).alias("film_scale"), excess.alias("film_excess"))
    counts = (cells.select("movie_id", "n", "total", F.explode("traits.key").alias("key")).groupBy("movie_id", "key")
              .agg(F.sum("n").alias("n"), excess.alias("excess")).join(films, "movie_id").checkpoint())
    # What two values have to do with each other: through films that both rated, less their common ratings.
    # A film has one row per value however many ratings it has, so its pairs are few.
    shared = F.sum(F.col("n") * F.col("other_n") / F.col("film_scale"))
    by_films = (counts.join(counts.select("movie_id", F.col("key").alias("other"), F.col("n").alias("other_n")), "movie_id")
                .groupBy("other", "key").agg(shared.alias("share")))
    raters_of = cells.groupBy("traits").agg(F.sum("n").alias("n")).select("n", F.col("traits.key").alias("keys"))
    by_raters = (raters_of.select("n", "keys", F.explode("keys").alias("other"))
                 .select("other", F.explode(F.array_remove("keys", F.col("other"))).alias("key"), (-F.col("n")).cast("double").alias("share")))
    between = by_films.unionByName(by_raters).groupBy("other", "key").agg(F.sum("share").alias("share")).checkpoint()

    def spread(given: DataFrame) -> DataFrame:
        met = between.join(given.withColumnRenamed("key", "other"), "other")
        return met.groupBy("key").agg(F.sum(F.col("share") * F.col("p")).alias("back"))

    own = F.sum(F.col("excess") - F.col("n") * F.col("film_excess") / F.col("film_scale"))
    start = counts.groupBy("key").agg((F.sum("n") + weight).alias("scale"), own.alias("r"))
    numbers = conjugate_gradients(start, "key", spread, weight * error)
    plain = (cells.select("n", "total", F.explode("traits").alias("t")).groupBy("t.key", "t.trait", "t.value")
             .agg((F.sum("total") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")))
    return plain.join(numbers, "key").select("trait", "value", (F.col("x") + mean).alias("adjusted_mean"), "avg_rating", "n_ratings")
