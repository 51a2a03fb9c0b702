"""Tables that grow by batches, each delivered once or several times.

A table is one Parquet folder partitioned by ``batch``. Writing a batch replaces its own partition and
no other (Spark's dynamic partition overwrite), so a batch that is delivered again, or a
micro-batch that a restarted stream repeats, changes nothing. Batches hold partial sums or rows;
the current table is a plain aggregate over all of them, in whatever order they came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.functions.calendar import epoch_year
from ratelens.operators.dimensions import latest_per_key
from ratelens.plans.reviews import review_tokens

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, shard INT"
REVIEW_SCHEMA = "id BIGINT, sentence STRING, category STRING, aspect STRING, sentiment STRING"


def write_batch(path: str, batch: str, rows: DataFrame) -> None:
    """Put ``rows`` into the partition ``batch`` of the table at ``path``, in place of earlier ones."""
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch STRING").parquet(path).drop("batch")


def _stream(spark: SparkSession, landing: str, schema: str, batch_rows: Callable[[DataFrame], DataFrame], path: str,
            checkpoint: str, available_now: bool, max_files_per_trigger: int | None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch: write_batch(path, str(batch), batch_rows(rows))))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Ratings per year

def start_yearly_stats(spark: SparkSession, landing: str, path: str, checkpoint: str, tz: str = "UTC",
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep rating sums and counts per year of the ratings that land in a folder."""
    def sums(ratings: DataFrame) -> DataFrame:
        dated = ratings.where("rating is not null and ts is not null")
        return (dated.groupBy(epoch_year(F.col("ts"), tz).alias("year"))
                .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")))

    return _stream(spark, landing, RATING_SCHEMA, sums, path, checkpoint, available_now, max_files_per_trigger)


def yearly_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """``year, avg_rating, n_ratings`` of all ratings that have landed."""
    sums = _read(spark, path, "year BIGINT, rating_sum DOUBLE, n_ratings BIGINT")
    return sums.groupBy("year").agg((F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"), F.sum("n_ratings").alias("n_ratings"))


# Review words

def start_word_counts(spark: SparkSession, landing: str, stop_words: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the occurrence counts (rows with an id) of the cleaned words of reviews that land in a folder."""
    def counts(reviews: DataFrame) -> DataFrame:
        return review_tokens(reviews, stop_words).groupBy("word").agg(F.count("id").alias("freq"))

    return _stream(spark, landing, REVIEW_SCHEMA, counts, path, checkpoint, available_now, max_files_per_trigger)


def word_counts_table(spark: SparkSession, path: str) -> DataFrame:
    """``word, freq`` of all reviews that have landed."""
    return _read(spark, path, "word STRING, freq BIGINT").groupBy("word").agg(F.sum("freq").alias("freq"))


# Ratings per film

def add_ratings(path: str, batch: str, ratings: DataFrame) -> None:
    """Add a batch of ratings to the film statistics at ``path``."""
    known = ratings.where("movie_id is not null and rating is not null")
    write_batch(path, batch, known.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")))


def movie_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id, n_ratings, rating_sum, avg_rating`` over all batches."""
    sums = _read(spark, path, "movie_id BIGINT, n_ratings BIGINT, rating_sum DOUBLE")
    films = sums.groupBy("movie_id").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
    return films.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


# Film listing

def add_film_lines(path: str, batch: str, films: DataFrame) -> None:
    """Add a batch of listing lines to the film table at ``path``."""
    write_batch(path, batch, latest_per_key(films.select("movie_id", "title", "genres", "line_no"), "movie_id"))


def film_table(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every film: that of its highest ``line_no`` in any batch."""
    return latest_per_key(_read(spark, path, "movie_id BIGINT, title STRING, genres STRING, line_no BIGINT"), "movie_id")
