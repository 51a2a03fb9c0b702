"""File-to-file report jobs: read delimited text files, write text reports.

Each job takes its input paths and a new output folder as arguments and fails if the
output folder exists. Rating files are read as one input however many there are.

Lenient jobs (English reports) skip lines they cannot use and let the later listing line
of an id win. Strict jobs (Vietnamese reports) fail on any unreadable line they need and
on a reported id without a label; they compute the (small) report first through a
reliable checkpoint, so a failing input leaves no output folder behind.

The analyses are the same DataFrame plans as in :mod:`ratelens.plans.ratings` and
:mod:`ratelens.plans.reviews`: ratings are reduced per id before labels are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratelens.functions.bands import age_band, age_group
from ratelens.functions.calendar import epoch_year
from ratelens.functions.formats import fixed2_text, float_text
from ratelens.functions.parsing import split_keep_all
from ratelens.functions.text import tsv_line
from ratelens.operators.aggregates import (best_by_mean, conditional_mean, mean_and_count,
                                           merged_mean, sum_and_count)
from ratelens.operators.checks import fail_where
from ratelens.operators.dimensions import latest_per_key
from ratelens.operators.joins import label_or_default, label_required
from ratelens.plans import reports as L
from ratelens.plans.ratings import AGE_PIVOT_COLUMNS, UNKNOWN_MOVIE, genre_pieces
from ratelens.operators.ranking import top_one
from ratelens.operators.skew import skew_join
from ratelens.plans.reviews import (TOKEN_COLUMNS, aspect_sentiment_counts, frequent_words,
                                    review_tokens, reviews_per_aspect, reviews_per_category,
                                    top_category_words, top_sentiment_words)
from ratelens.session import ensure_checkpoint_dir, work_folder
from ratelens.sources.lines import position, read_lines
from ratelens.sources.parsers import (REVIEW_SCHEMA, parse_movies_lenient, parse_movies_strict,
                                      parse_occupations_strict, parse_ratings_lenient,
                                      parse_ratings_strict, parse_reviews, parse_stopwords,
                                      parse_users_lenient, parse_users_strict)
from ratelens.sources.sinks import read_tsv, write_lines, write_named_lines, write_ordered_lines

TOKEN_SCHEMA = StructType([StructField("id", LongType())] +
                          [StructField(c, StringType()) for c in TOKEN_COLUMNS[1:]])

Paths = str | Sequence[str]


# ---------------------------------------------------------------------------
# Shared readers


def _latest(parsed: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """The last line per ``key`` among ``parsed`` rows, in file order."""
    slim = parsed.select(key, *cols, position(parsed).alias("_pos"))
    return latest_per_key(slim, key, "_pos").drop("_pos")


def _strict(parsed: DataFrame, what: str) -> DataFrame:
    """Rows of a strict parse; the query fails on the first line that is not ``ok``."""
    where = [F.col("file"), F.lit(": ")] if "file" in parsed.columns else []
    msg = F.concat(F.lit(f"unreadable {what} line "), *where, F.col("line"))
    return fail_where(parsed, ~F.col("ok"), msg)


def _lenient_ratings(spark: SparkSession, paths: Paths, need_user: bool = False) -> DataFrame:
    parsed = parse_ratings_lenient(read_lines(spark, paths, positions=False)).where(F.col("ok"))
    if need_user:
        parsed = parsed.where(F.col("user_id").isNotNull())
    return parsed.select("user_id", "movie_id", "rating")


def _join_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``ratings`` with the columns of their ``users``. The text is parsed once into a table below the work
    root, whose user ids alone are then read to find hot ones."""
    spark, path = ratings.sparkSession, work_folder(ratings.sparkSession, "parsed-ratings")
    ratings.select("user_id", "movie_id", "rating").write.parquet(path)
    return skew_join(spark.read.schema("user_id bigint, movie_id bigint, rating double").parquet(path), users, "user_id")


def _lenient_titles(spark: SparkSession, movie_path: Paths) -> DataFrame:
    return _latest(parse_movies_lenient(read_lines(spark, movie_path)).where(F.col("ok")),
                   "movie_id", ["title"])


def _strict_ratings(spark: SparkSession, paths: Paths, needs: tuple[str, ...]) -> DataFrame:
    parsed = parse_ratings_strict(read_lines(spark, paths, positions=False), needs=needs)
    return _strict(parsed, "rating").select("user_id", "movie_id", "rating", "ts")


def _write_report(body: DataFrame, out_path: str) -> None:
    """Write ``body[_sec, _key..., line]`` ordered by section then key, materialising it
    first so that a failing check writes nothing."""
    spark = body.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [c for c in body.columns if c != "line"]
    staged = body.checkpoint(eager=True)
    write_ordered_lines(staged, "line", [F.col(k).asc_nulls_first() for k in keys], out_path)


def _lines(df: DataFrame, sec: int, line: Column, *keys: Column | str) -> DataFrame:
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.select(F.lit(sec).alias("_sec"), *[k.alias(f"_k{i}") for i, k in enumerate(key_cols)],
                     line.alias("line"))


# ---------------------------------------------------------------------------
# Lenient rating reports (English, 32-bit float means)


def movie_rating_report(spark: SparkSession, rating_paths: Paths, movie_path: Paths, out_path: str,
                        min_count: int = 5) -> None:
    """Per rated film id, ascending: ``TITLE<TAB>AverageRating: M (TotalRatings: N)``, then
    one closing line naming the best film with at least ``min_count`` ratings and a mean
    above 0 (lowest id on ties), or saying that none qualifies."""
    stats = mean_and_count(_lenient_ratings(spark, rating_paths), ["movie_id"])
    titled = label_or_default(stats, _lenient_titles(spark, movie_path), "movie_id", "title",
                              UNKNOWN_MOVIE).select("movie_id", "title", "avg_rating", "n_ratings")
    body = _lines(titled, 0, L.fill("{t}\tAverageRating: {m} (TotalRatings: {n})", t=F.col("title"),
                                    m=float_text(F.col("avg_rating")), n=F.col("n_ratings")),
                  "movie_id")
    best = best_by_mean(titled, min_count, positive_only=True)
    found = L.fill("{t}\t" + L.BEST_MOVIE_SENTENCE.replace("{k}", str(min_count)), t=F.col("title"),
                   m=float_text(F.col("avg_rating")))
    none = F.lit(L.NO_MOVIE_TITLE + "\t" + L.NO_MOVIE_SENTENCE.format(k=min_count))
    closing = _lines(best, 1, F.when(F.col("found"), found).otherwise(none), F.lit(0).cast("bigint"))
    write_ordered_lines(body.unionByName(closing), "line", [F.col("_sec"), F.col("_k0")], out_path)


def genre_rating_report(spark: SparkSession, rating_paths: Paths, movie_path: Paths, out_path: str) -> None:
    """Per genre of the last film line with genres: ``GENRE<TAB>AverageRating: M
    (TotalRatings: N)``, N counting rating-genre pairs; ordered by the genre's bytes."""
    per_film = sum_and_count(_lenient_ratings(spark, rating_paths), ["movie_id"])
    parsed = parse_movies_lenient(read_lines(spark, movie_path))
    genres = _latest(parsed.where(F.col("ok") & F.col("genres").isNotNull()), "movie_id", ["genres"])
    pieces = per_film.join(genres, "movie_id").select(
        "_sum", "_n", F.explode(genre_pieces(F.col("genres"))).alias("genre"))
    stats = pieces.groupBy("genre").agg(merged_mean().alias("m"), F.sum("_n").alias("n"))
    line = L.fill("{g}\tAverageRating: {m} (TotalRatings: {n})", g=F.col("genre"),
                  m=float_text(F.col("m")), n=F.col("n"))
    write_ordered_lines(stats.select("genre", line.alias("line")), "line", [F.col("genre")], out_path)


def _lenient_users(spark: SparkSession, user_path: Paths, need_age: bool) -> DataFrame:
    parsed = parse_users_lenient(read_lines(spark, user_path)).where(F.col("ok"))
    if need_age:
        parsed = parsed.where(F.col("age").isNotNull())
    return _latest(parsed, "user_id", ["gender", "age"])


def gender_rating_report(spark: SparkSession, rating_paths: Paths, user_path: Paths, movie_path: Paths,
                         out_path: str) -> None:
    """Per title: ``TITLE<TAB>Male_Avg: A, Female_Avg: B`` (0.0 where a gender has no
    rating), for ratings whose user and film are listed; ordered by the title's bytes."""
    ratings = _lenient_ratings(spark, rating_paths, need_user=True)
    users = _lenient_users(spark, user_path, need_age=False).select("user_id", "gender")
    per_film = sum_and_count(_join_users(ratings, users), ["movie_id", "gender"])
    titled = per_film.join(_lenient_titles(spark, movie_path), "movie_id")
    g = F.col("gender")
    stats = titled.groupBy("title").agg(F.coalesce(conditional_mean(g, "M"), F.lit(0.0)).alias("a"),
                                        F.coalesce(conditional_mean(g, "F"), F.lit(0.0)).alias("b"))
    line = L.fill("{t}\tMale_Avg: {a}, Female_Avg: {b}", t=F.col("title"),
                  a=float_text(F.col("a")), b=float_text(F.col("b")))
    write_ordered_lines(stats.select("title", line.alias("line")), "line", [F.col("title")], out_path)


def age_band_report(spark: SparkSession, rating_paths: Paths, user_path: Paths, movie_path: Paths,
                    out_path: str) -> None:
    """Per title: ``TITLE<TAB>[0-18: A, 18-35: B, 35-50: C, 50+: D]`` with ``NA`` for an
    empty band; a user's age comes from their last line with a readable age."""
    ratings = _lenient_ratings(spark, rating_paths, need_user=True)
    users = _lenient_users(spark, user_path, need_age=True).select(
        "user_id", age_band(F.col("age")).alias("band"))
    per_film = sum_and_count(_join_users(ratings, users), ["movie_id", "band"])
    titled = per_film.join(_lenient_titles(spark, movie_path), "movie_id")
    b = F.col("band")
    stats = titled.groupBy("title").agg(*[conditional_mean(b, label).alias(name)
                                          for label, name in AGE_PIVOT_COLUMNS])
    parts = {name: L.float_or_na(F.col(name)) for _, name in AGE_PIVOT_COLUMNS}
    line = L.fill("{t}\t[0-18: {avg_0_18}, 18-35: {avg_18_35}, 35-50: {avg_35_50}, 50+: {avg_50_plus}]",
                  t=F.col("title"), **parts)
    write_ordered_lines(stats.select("title", line.alias("line")), "line", [F.col("title")], out_path)


# ---------------------------------------------------------------------------
# Strict rating reports (Vietnamese, two-decimal means)


def movie_min_ratings_report(spark: SparkSession, rating_paths: Paths, movie_path: Paths, out_path: str,
                             min_count: int = 5, best_min_count: int = 50) -> None:
    """A heading, one line per film with at least ``min_count`` ratings (ascending id),
    then the best film with at least ``best_min_count`` ratings or a sentence saying
    there is none. Unreadable rating lines and reported films without a title fail."""
    ratings = _strict_ratings(spark, rating_paths, ("movie_id", "rating"))
    parsed = parse_movies_strict(read_lines(spark, movie_path)).where(F.col("ok"))
    titles = _latest(parsed, "movie_id", ["title"])
    stats = mean_and_count(ratings, ["movie_id"])
    listed = label_required(stats.where(F.col("n_ratings") >= min_count), titles, "movie_id", "title",
                            "film")
    body = _lines(listed, 1, L.fill(L.MIN_RATINGS_LINE, id=F.col("movie_id"), title=F.col("title"),
                                    m=fixed2_text(F.col("avg_rating")), n=F.col("n_ratings")),
                  "movie_id", F.lit(0))
    best = best_by_mean(stats, best_min_count, positive_only=False)
    best = label_required(best, titles, "movie_id", "title", "film", only_when=F.col("found"))
    winner = L.fill(L.WINNER_LINE.replace("{k}", str(best_min_count)), title=F.col("title"),
                    m=fixed2_text(F.col("avg_rating")), n=F.col("n_ratings"))
    tail = F.when(F.col("found"), F.array(F.lit(""), winner)).otherwise(
        F.array(F.lit(L.NO_WINNER_SENTENCE.format(k=best_min_count))))
    closing = best.select(F.posexplode(tail).alias("i", "line")).select(
        F.lit(2).alias("_sec"), F.lit(0).cast("bigint").alias("_k0"), F.col("i").alias("_k1"), "line")
    heading = spark.range(1).select(F.lit(0).alias("_sec"), F.lit(0).cast("bigint").alias("_k0"),
                                    F.lit(0).alias("_k1"),
                                    F.lit(L.MIN_RATINGS_HEADING.format(k=min_count)).alias("line"))
    _write_report(heading.unionByName(body).unionByName(closing), out_path)


def genre_mean_report(spark: SparkSession, rating_paths: Paths, movie_path: Paths, out_path: str) -> None:
    """``GENRE: Điểm TB = M`` per genre over every film line (no trimming, empty pieces
    kept), ordered by the genre's bytes. Unreadable rating or film lines fail the job."""
    ratings = _strict_ratings(spark, rating_paths, ("movie_id", "rating"))
    films = _strict(parse_movies_strict(read_lines(spark, movie_path), need_genres=True), "film")
    per_film = sum_and_count(ratings, ["movie_id"])
    pieces = per_film.join(films.select("movie_id", "genres"), "movie_id").select(
        "_sum", "_n", F.explode(split_keep_all(F.col("genres"), "|")).alias("genre"))
    stats = pieces.groupBy("genre").agg(merged_mean().alias("m"))
    body = _lines(stats, 0, L.fill(L.GENRE_MEAN_LINE, genre=F.col("genre"), m=fixed2_text(F.col("m"))),
                  "genre")
    _write_report(body, out_path)


def movie_gender_report(spark: SparkSession, rating_paths: Paths, user_path: Paths, out_path: str) -> None:
    """``MovieID ID, Gender G, Điểm TB = M`` per (film id, gender) over every user line,
    ordered by film id then gender."""
    needs = ("user_id", "movie_id", "rating")
    ratings = _strict_ratings(spark, rating_paths, needs)
    users = _strict(parse_users_strict(read_lines(spark, user_path), needs=("gender",)), "user")
    joined = _join_users(ratings, users.select("user_id", "gender"))
    stats = joined.groupBy("movie_id", "gender").agg(F.avg("rating").alias("m"))
    body = _lines(stats, 0, L.fill(L.MOVIE_GENDER_LINE, id=F.col("movie_id"), g=F.col("gender"),
                                   m=fixed2_text(F.col("m"))), "movie_id", "gender")
    _write_report(body, out_path)


def movie_age_group_report(spark: SparkSession, rating_paths: Paths, user_path: Paths, out_path: str) -> None:
    """``MovieID ID, AgeGroup G, Điểm TB = M`` per (film id, age group) over every user
    line, ordered by film id then group name."""
    needs = ("user_id", "movie_id", "rating")
    ratings = _strict_ratings(spark, rating_paths, needs)
    users = _strict(parse_users_strict(read_lines(spark, user_path), needs=("age",)), "user")
    joined = _join_users(ratings, users.select("user_id", age_group(F.col("age")).alias("g")))
    stats = joined.groupBy("movie_id", "g").agg(F.avg("rating").alias("m"))
    body = _lines(stats, 0, L.fill(L.MOVIE_AGE_GROUP_LINE, id=F.col("movie_id"), g=F.col("g"),
                                   m=fixed2_text(F.col("m"))), "movie_id", "g")
    _write_report(body, out_path)


def occupation_report(spark: SparkSession, rating_paths: Paths, user_path: Paths, occupation_path: Paths,
                      out_path: str) -> None:
    """``Occupation: NAME, Điểm TB = M, Số lượt = N`` per occupation id (ascending), over
    every user line; the name is the last occupation line's, and an id without one fails."""
    ratings = _strict_ratings(spark, rating_paths, ("user_id", "rating"))
    users = _strict(parse_users_strict(read_lines(spark, user_path), needs=("occupation_id",)), "user")
    codes = _strict(parse_occupations_strict(read_lines(spark, occupation_path)), "occupation")
    names = _latest(codes, "occupation_id", ["occupation"])
    per_user = sum_and_count(ratings, ["user_id"])
    joined = per_user.join(users.select("user_id", "occupation_id"), "user_id")
    stats = joined.groupBy("occupation_id").agg(merged_mean().alias("m"), F.sum("_n").alias("n"))
    named = label_required(stats, names, "occupation_id", "occupation", "occupation")
    body = _lines(named, 0, L.fill(L.OCCUPATION_LINE, name=F.col("occupation"),
                                   m=fixed2_text(F.col("m")), n=F.col("n")), "occupation_id")
    _write_report(body, out_path)


def yearly_report(spark: SparkSession, rating_paths: Paths, out_path: str, tz: str = "UTC") -> None:
    """``Năm YEAR: Điểm TB = M, Số lượt = N`` per calendar year in ``tz``, ascending."""
    ratings = _strict_ratings(spark, rating_paths, ("rating", "ts"))
    stats = mean_and_count(ratings.select(epoch_year(F.col("ts"), tz).alias("year"), "rating"), ["year"])
    body = _lines(stats, 0, L.fill(L.YEAR_LINE, year=F.col("year"), m=fixed2_text(F.col("avg_rating")),
                                   n=F.col("n_ratings")), "year")
    _write_report(body, out_path)


# ---------------------------------------------------------------------------
# Review jobs (tab-separated bags of lines)


def read_reviews(spark: SparkSession, reviews_path: Paths) -> DataFrame:
    """The review file read into its declared five-field schema."""
    return parse_reviews(read_lines(spark, reviews_path, positions=False)).select(*REVIEW_SCHEMA.fieldNames())


def read_stopwords(spark: SparkSession, stopwords_path: Paths) -> DataFrame:
    return parse_stopwords(read_lines(spark, stopwords_path, positions=False)).select("sw")


def review_token_job(spark: SparkSession, reviews_path: Paths, stopwords_path: Paths, out_path: str) -> None:
    """One ``id<TAB>word<TAB>category<TAB>aspect<TAB>sentiment`` line per kept token."""
    tokens = review_tokens(read_reviews(spark, reviews_path), read_stopwords(spark, stopwords_path))
    write_lines(tokens.select(tsv_line(*[F.col(c) for c in TOKEN_COLUMNS]).alias("line")), "line", out_path)


def read_tokens(spark: SparkSession, tokens_path: Paths) -> DataFrame:
    """Every file of a token folder written by :func:`review_token_job`."""
    return read_tsv(spark, tokens_path, TOKEN_SCHEMA)


def _tagged(df: DataFrame, output: str, *cols: str) -> DataFrame:
    return df.select(F.lit(output).alias("output"), tsv_line(*[F.col(c) for c in cols]).alias("line"))


def review_count_job(spark: SparkSession, tokens_path: Paths, reviews_path: Paths, out_path: str,
                     threshold: int = 500) -> None:
    """Folders ``word_top`` (words above ``threshold`` occurrences),
    ``category_count`` and ``aspect_count`` (review rows per label)."""
    tokens = read_tokens(spark, tokens_path)
    reviews = read_reviews(spark, reviews_path)
    out = (_tagged(frequent_words(tokens, threshold), "word_top", "word", "freq")
           .unionByName(_tagged(reviews_per_category(reviews), "category_count", "category", "num_comments"))
           .unionByName(_tagged(reviews_per_aspect(reviews), "aspect_count", "aspect", "num_comments")))
    write_named_lines(out, ["word_top", "category_count", "aspect_count"], out_path)


def aspect_sentiment_top_job(spark: SparkSession, reviews_path: Paths, out_path: str) -> None:
    """Folders ``neg_top`` and ``pos_top``: ``1<TAB>ASPECT<TAB>label<TAB>N``
    for the aspect with the most rows of that exact label (empty when there is none)."""
    counts = aspect_sentiment_counts(read_reviews(spark, reviews_path))
    order = [F.desc("num_comments"), F.asc_nulls_last("aspect")]
    neg = top_one(counts.where(F.col("sentiment") == "negative"), order)
    pos = top_one(counts.where(F.col("sentiment") == "positive"), order)
    cols = ("rank", "aspect", "sentiment", "num_comments")
    write_named_lines(_tagged(neg, "neg_top", *cols).unionByName(_tagged(pos, "pos_top", *cols)), ["neg_top", "pos_top"], out_path)


def sentiment_top_words_job(spark: SparkSession, reviews_path: Paths, stopwords_path: Paths, out_path: str,
                            k: int = 5) -> None:
    """Folders ``top5_pos`` and ``top5_neg``: ``WORD<TAB>CATEGORY<TAB>label<TAB>N``
    for the ``k`` most frequent words per category among rows of that exact label."""
    tokens = review_tokens(read_reviews(spark, reviews_path), read_stopwords(spark, stopwords_path))
    cols = ("word", "category", "sentiment", "num")
    out = (_tagged(top_sentiment_words(tokens, "positive", k), "top5_pos", *cols)
           .unionByName(_tagged(top_sentiment_words(tokens, "negative", k), "top5_neg", *cols)))
    write_named_lines(out, ["top5_pos", "top5_neg"], out_path)


def category_top_words_job(spark: SparkSession, reviews_path: Paths, stopwords_path: Paths, out_path: str,
                           k: int = 5) -> None:
    """``CATEGORY<TAB>WORD<TAB>CATEGORY<TAB>N`` for the ``k`` most frequent words per category."""
    tokens = review_tokens(read_reviews(spark, reviews_path), read_stopwords(spark, stopwords_path))
    top = top_category_words(tokens, k)
    line = tsv_line(F.col("category"), F.col("word"), F.col("category"), F.col("num"))
    write_lines(top.select(line.alias("line")), "line", out_path)

