"""Ratings in the order of time: sittings, and how film and rater stood before each rating.

One rater or film may hold a large part of all ratings, so no step orders all of its rows in one
task. Its time is cut into spans; rows are ordered within a span, and spans, of which there are few,
within the rater or film. The rows of all others are ordered as a whole, which moves them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATER_SITTINGS_SQL = """
WITH used AS (SELECT user_id, rating, ts FROM film_ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS starts FROM used),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sitting FROM marked)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS seconds, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""

RATINGS_WITH_PRIOR_RECORD_SQL = """
WITH used AS (SELECT user_id, movie_id, rating, ts FROM film_ratings
              WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)
SELECT *, count(*) OVER film AS film_n_before, avg(rating) OVER film AS film_mean_before,
       count(*) OVER rater AS rater_n_before, avg(rating) OVER rater AS rater_mean_before
FROM used
WINDOW film AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       rater AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

#: Seconds in a span of time whose rows are ordered together.
SPAN = 30 * 86_400


def _large(rows: DataFrame, *keys: str) -> list[list[int]]:
    """For each of ``keys``, the values with more rows than an eighth of an even partition. Each partition
    adds fewer than eight, and the rows of any other value are few enough to be ordered in one task."""
    most = rows.count() / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 8
    return [[r[0] for r in rows.groupBy(key).count().where(F.col("count") > most).collect()] for key in keys]


def _joined_up(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Rows (user_id, start_ts, end_ts, n, total) joined where one starts at most ``gap`` seconds after
    the one before has ended, among those with equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy("start_ts")
    starts = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(order) > gap, F.lit(True)).cast("int")
    number = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = rows.withColumn("starts", starts).withColumn("number", number)
    return numbered.groupBy(*keys, "number").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                                 F.sum("n").alias("n"), F.sum("total").alias("total"))


def _over_spans(used: DataFrame, gap: int) -> DataFrame:
    """The sittings of raters with many ratings, whose rows are ordered within spans."""
    moments = used.groupBy("user_id", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    within = _joined_up(moments.withColumn("span", F.floor(F.col("start_ts") / SPAN)), ["user_id", "span"], gap)
    # Only the first and the last sitting of a span can go on in another one.
    span = Window.partitionBy("user_id", "span")
    at_edge = (F.col("number") == 1) | (F.col("number") == F.max("number").over(span))
    within = within.withColumn("at_edge", at_edge)
    columns = ["user_id", "start_ts", "end_ts", "n", "total"]
    across = _joined_up(within.where("at_edge").select(*columns), ["user_id"], gap)
    return within.where("not at_edge").select(*columns).unionByName(across.select(*columns))


def rater_sittings(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Ratings that a rater gave in one go, with pauses of at most ``gap`` seconds: ``user_id, start_ts,
    end_ts, seconds, n_ratings, avg_rating``.

    Rows may come in any order. Those without a rater, rating or time are left out, and those of
    equal times belong together.
    """
    used = ratings.where("user_id is not null and rating is not null and ts is not null").select("user_id", "rating", "ts")
    [large] = _large(used, "user_id")
    many = F.col("user_id").isin(large)
    # Three columns move, before others are added. With its number given, small partitions are not joined
    # to larger ones, whose sittings would take more memory than their few bytes suggest.
    partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = used.where(~many).repartition(partitions, "user_id")
    few = few.select("user_id", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
                     F.lit(1).cast("bigint").alias("n"), F.col("rating").alias("total"))
    found = _joined_up(few, ["user_id"], gap).drop("number").unionByName(_over_spans(used.where(many), gap))
    return found.select("user_id", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("seconds"),
                        F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"))


def _before(rows: DataFrame, ratings: DataFrame, key: str, name: str, large: list[int]) -> DataFrame:
    """``rows`` with the count and sum of the earlier ``ratings`` with the same ``key``, as ``{name}_n`` and
    ``{name}_total``. The rows of ``large`` keys are ordered within spans, those of other keys as a whole."""
    cut = F.col(key).isin(large)
    span = F.when(cut, F.floor(F.col("ts") / SPAN)).alias("span")
    spans = ratings.where(cut).groupBy(key, span).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    earlier = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, "span", *[F.sum(c).over(earlier).alias(f"{c}_spans") for c in ("n", "total")])
    within = Window.partitionBy(key, "span").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", span).withColumns({"n": F.count(F.lit(1)).over(within), "total": F.sum("rating").over(within)})
    sums = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_spans", F.lit(0))).alias(f"{name}_{c}") for c in ("n", "total")]
    return found.join(spans, [key, "span"], "left").select(*rows.columns, *sums)


def ratings_with_prior_record(ratings: DataFrame) -> DataFrame:
    """Every complete rating with the number and mean of all earlier ratings of its film and of its
    rater. Ratings of the same second are not earlier than each other."""
    used = ratings.where("user_id is not null and movie_id is not null and rating is not null and ts is not null")
    used = used.select("user_id", "movie_id", "rating", "ts")
    films, raters = _large(used, "movie_id", "user_id")
    found = _before(_before(used, used, "movie_id", "film", films), used, "user_id", "rater", raters)
    return found.select(*used.columns, *[column for name in ("film", "rater") for column in (
        F.col(f"{name}_n").alias(f"{name}_n_before"),
        F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_total") / F.col(f"{name}_n")).alias(f"{name}_mean_before"))])
