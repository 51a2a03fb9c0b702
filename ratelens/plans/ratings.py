"""Rating analyses over the fact table ``film_ratings`` and its listings.

Inputs (all BIGINT ids):

* ratings  ``user_id, movie_id, rating, ts``; repeated rows are real ratings and count;
* films    ``movie_id, title, genres, line_no``; a later line replaces an earlier one;
* raters   ``user_id, gender, age, occupation_id, zip, line_no``; likewise;
* occupation codes ``occupation_id, occupation, line_no``; likewise.

Two families of analyses differ on purpose:

* the *current-listing* analyses look a rating up in the latest listing row of its id
  (at most one match) and drop or label unknown ids;
* the *every-listing* analyses join every listing line of an id, so a film or rater
  listed twice contributes each rating twice.

Plan shape: wherever the result is grouped coarser than the rating, ratings are reduced
to (sum, count) per id before any join, so joins and label lookups touch one row per id
rather than one per rating; hot ids are absorbed by map-side partial aggregation. Where a
rating must meet its rater or film row by row, the join splits off hot ids
(:func:`ratelens.operators.skew.skew_join`) so no task receives a hot id's rows alone.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.bands import (ACTIVITY_BAND_LOWS, activity_band_label, activity_band_low,
                                     age_band, age_group)
from ratelens.functions.calendar import epoch_year
from ratelens.functions.parsing import split_drop_trailing, split_keep_all, trim_control
from ratelens.operators.aggregates import (best_by_mean, conditional_mean, mean_and_count,
                                           merged_mean, sum_and_count)
from ratelens.operators.dimensions import latest_per_key
from ratelens.operators.joins import label_or_default, label_required
from ratelens.operators.skew import hot_keys, skew_join

UNKNOWN_MOVIE = "Unknown Movie"


# ---------------------------------------------------------------------------
# Current listings


FILM_COLUMNS = ("title", "genres")
RATER_COLUMNS = ("gender", "age", "occupation_id", "zip")


def films_current(films: DataFrame, columns=FILM_COLUMNS) -> DataFrame:
    """One row per film id: its listing line with the highest line_no, unchanged.

    ``columns`` names the listing columns to carry, so a caller that needs only the
    title reads only the title (and the id and line number) from storage.
    """
    return latest_per_key(films.select("movie_id", *columns, "line_no"), "movie_id")


def raters_current(raters: DataFrame, columns=RATER_COLUMNS) -> DataFrame:
    """One row per user id: its listing line with the highest line_no, nulls kept."""
    return latest_per_key(raters.select("user_id", *columns, "line_no"), "user_id")


def occupations_current(codes: DataFrame) -> DataFrame:
    """One name per occupation id: that of the line with the highest line_no."""
    return (latest_per_key(codes.select("occupation_id", "occupation", "line_no"), "occupation_id")
            .select("occupation_id", "occupation"))


def rater_age_bands(raters: DataFrame) -> DataFrame:
    """Each current rater labelled with both age schemes; a null age gives null labels."""
    cur = raters_current(raters, ["age"])
    return cur.select("user_id", "age", age_band(F.col("age")).alias("age_band"),
                      age_group(F.col("age")).alias("age_group"))


# ---------------------------------------------------------------------------
# Fact tables


def _rated(ratings: DataFrame, *required: str) -> DataFrame:
    cond = F.col("rating").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return ratings.where(cond)


def genre_pieces(genres) -> F.Column:
    """Genres of a current listing: split at '|', trailing empty pieces dropped, each
    piece trimmed of U+0000-U+0020. Null or empty genres give no piece."""
    return F.transform(split_drop_trailing(genres, "|"), trim_control)


def rating_genre_facts(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """One row per rating and listed genre of its film's current listing."""
    facts = _rated(ratings, "movie_id").select("user_id", "movie_id", "rating", "ts")
    # Split each film's genres once, on the listing side, then fan ratings out by join.
    cur = films_current(films, ["genres"])
    film_genres = cur.select("movie_id", F.explode(genre_pieces(F.col("genres"))).alias("genre"))
    joined = skew_join(facts, film_genres, "movie_id")
    return joined.select("user_id", "movie_id", "rating", "ts", "genre")


def rater_genre_affinity(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per rater and genre, how far the rater's mean rating in the genre lies from their mean
    over all films they rated, listed or not."""
    facts = _rated(ratings, "user_id", "movie_id")
    overall = facts.groupBy("user_id").agg(F.avg("rating").alias("overall_mean"))
    genres = (rating_genre_facts(facts, films).groupBy("user_id", "genre")
              .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("genre_mean")))
    return genres.join(overall, "user_id").select(
        "user_id", "genre", "n_ratings", "genre_mean", "overall_mean",
        (F.col("genre_mean") - F.col("overall_mean")).alias("affinity"))


def rating_star_facts(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Each rating with its rater's and film's current attributes; both must exist."""
    facts = _rated(ratings, "user_id", "movie_id").select("user_id", "movie_id", "rating", "ts")
    users = raters_current(raters, ["gender", "age", "occupation_id"]).select(
        "user_id", "gender", "age", "occupation_id")
    titles = films_current(films, ["title"]).select("movie_id", "title")
    hot = hot_keys(facts, ["user_id", "movie_id"])
    joined = skew_join(skew_join(facts, users, "user_id", hot=hot["user_id"]), titles, "movie_id",
                       hot=hot["movie_id"])
    return joined.select("user_id", "movie_id", "rating", "ts", "title", "gender", "age", "occupation_id")


# ---------------------------------------------------------------------------
# Per-film statistics


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Mean and count per rated film id (rows with a film id and a rating)."""
    return mean_and_count(_rated(ratings, "movie_id").select("movie_id", "rating"), ["movie_id"])


def movie_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean and count per rated film id, titled from the current listing or 'Unknown Movie'."""
    stats = movie_stats(ratings)
    titled = label_or_default(stats, films_current(films, ["title"]), "movie_id", "title", UNKNOWN_MOVIE)
    return titled.select("movie_id", "title", "avg_rating", "n_ratings")


def film_rating_dispersion(ratings: DataFrame, films: DataFrame, low: float = 2.0,
                           high: float = 4.0) -> DataFrame:
    """How divided opinion on each rated film is: count, mean, sample standard deviation
    (null for a single rating) and the shares of ratings at or below ``low`` and at or
    above ``high``; a film with large shares at both ends is polarising. Titled from the
    current listing or 'Unknown Movie'. All five statistics combine map-side per film, so
    the listing join sees one row per film."""
    r = F.col("rating")
    stats = _rated(ratings, "movie_id").select("movie_id", "rating").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(r).alias("avg_rating"),
        F.stddev_samp(r).alias("stddev_rating"),
        F.avg(F.when(r <= low, 1.0).otherwise(0.0)).alias("low_share"),
        F.avg(F.when(r >= high, 1.0).otherwise(0.0)).alias("high_share"))
    titled = label_or_default(stats, films_current(films, ["title"]), "movie_id", "title", UNKNOWN_MOVIE)
    return titled.select("movie_id", "title", "n_ratings", "avg_rating", "stddev_rating",
                         "low_share", "high_share")


def best_movie_min5(ratings: DataFrame, films: DataFrame, min_count: int = 5) -> DataFrame:
    """The best film with at least ``min_count`` ratings and a mean above 0, or found=false."""
    return best_by_mean(movie_rating_stats(ratings, films), min_count, positive_only=True)


def movies_min_ratings(ratings: DataFrame, films: DataFrame, min_count: int = 5) -> DataFrame:
    """Mean and count of films with at least ``min_count`` ratings; a kept id that has no
    film row fails the query (ids below the threshold are never checked)."""
    kept = movie_stats(ratings).where(F.col("n_ratings") >= min_count)
    titled = label_required(kept, films_current(films, ["title"]), "movie_id", "title", "film")
    return titled.select("movie_id", "title", "avg_rating", "n_ratings")


def best_movie_min50(ratings: DataFrame, films: DataFrame, min_count: int = 50) -> DataFrame:
    """The best film with at least ``min_count`` ratings (no floor on the mean), or
    found=false; a winner without a film row fails the query."""
    best = best_by_mean(movie_stats(ratings), min_count, positive_only=False)
    titled = label_required(best, films_current(films, ["title"]), "movie_id", "title", "film",
                            only_when=F.col("found"))
    return titled.select("found", "movie_id", "title", "avg_rating", "n_ratings")


def rating_count_distribution(ratings: DataFrame) -> DataFrame:
    """How many films have each rating count: ``n_ratings, n_films``, with ``films_at_least``
    the number of films with that many ratings or more (the films a ``min_count`` of that
    value would keep). The distribution has one row per distinct count, so its running
    sum runs over a small table."""
    per_film = movie_stats(ratings)
    dist = per_film.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("n_films"))
    at_least = Window.orderBy(F.desc("n_ratings")).rowsBetween(Window.unboundedPreceding, 0)
    return dist.select("n_ratings", "n_films", F.sum("n_films").over(at_least).alias("films_at_least"))



def rater_activity_bands(ratings: DataFrame, lows=ACTIVITY_BAND_LOWS) -> DataFrame:
    """Raters grouped by how many ratings they gave, to see whether heavy raters rate
    differently: per band ``band, band_low, n_raters, n_ratings``, the mean over all of the
    band's ratings (``avg_rating``) and the mean of its raters' own means
    (``avg_rater_mean``). Rows without a user id or a rating are left out.

    Ratings are reduced to (sum, count) per user first (map-side partial aggregation, so a
    user holding a third of all rows costs one partial row per task); the second grouping
    runs over one row per user into a handful of bands."""
    per_user = sum_and_count(_rated(ratings, "user_id").select("user_id", "rating"), ["user_id"])
    banded = per_user.select(activity_band_low(F.col("_n"), lows).alias("band_low"), "_sum", "_n")
    stats = banded.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("n_raters"),
        F.sum("_n").cast("bigint").alias("n_ratings"),
        merged_mean().alias("avg_rating"),
        F.avg(F.col("_sum") / F.col("_n")).alias("avg_rater_mean"))
    return stats.select(activity_band_label(F.col("band_low"), lows).alias("band"), "band_low",
                        "n_raters", "n_ratings", "avg_rating", "avg_rater_mean")


# ---------------------------------------------------------------------------
# Genres


def genre_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean and count per genre of the current listing, each rating counted once per
    listed genre. Ratings are reduced per film before the listing is joined."""
    per_film = sum_and_count(_rated(ratings, "movie_id"), ["movie_id"])
    cur = films_current(films, ["genres"]).select("movie_id", "genres")
    pieces = per_film.join(cur, "movie_id").select(
        "_sum", "_n", F.explode(genre_pieces(F.col("genres"))).alias("genre"))
    return pieces.groupBy("genre").agg(merged_mean().alias("avg_rating"),
                                       F.sum("_n").cast("bigint").alias("n_ratings"))


def genre_yearly_stats(ratings: DataFrame, films: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean and count per (genre of the current listing, calendar year in ``tz``), each
    dated rating counted once per listed genre: how each genre's reception moves over
    time. Ratings are reduced per (film, year) before the listing is joined, so the join
    and the genre fan-out touch one row per film and year, not one per rating."""
    dated = _rated(ratings, "movie_id", "ts").select(
        "movie_id", epoch_year(F.col("ts"), tz).alias("year"), "rating")
    per_film_year = sum_and_count(dated, ["movie_id", "year"])
    cur = films_current(films, ["genres"]).select("movie_id", "genres")
    pieces = per_film_year.join(cur, "movie_id").select(
        "year", "_sum", "_n", F.explode(genre_pieces(F.col("genres"))).alias("genre"))
    stats = pieces.groupBy("genre", "year").agg(merged_mean().alias("avg_rating"),
                                                F.sum("_n").cast("bigint").alias("n_ratings"))
    return stats.select("genre", "year", "avg_rating", "n_ratings")


def genre_mean_rating(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean per genre over every listing line of a film: no trimming, empty pieces kept,
    a film listed twice counting twice. Ratings are reduced per film first."""
    per_film = sum_and_count(_rated(ratings, "movie_id"), ["movie_id"])
    listed = films.where(F.col("genres").isNotNull()).select("movie_id", "genres")
    pieces = per_film.join(listed, "movie_id").select(
        "_sum", "_n", F.explode(split_keep_all(F.col("genres"), "|")).alias("genre"))
    return pieces.groupBy("genre").agg(merged_mean().alias("avg_rating"))


# ---------------------------------------------------------------------------
# Gender and age


def movie_gender_pivot(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Male ('M') and female ('F') mean per title of the current listings, 0.0 where a
    gender has no rating; other genders keep the title's row."""
    facts = _rated(ratings, "user_id", "movie_id").select("user_id", "movie_id", "rating")
    users = raters_current(raters, ["gender"]).select("user_id", "gender")
    per_film = sum_and_count(skew_join(facts, users, "user_id"), ["movie_id", "gender"])
    titled = per_film.join(films_current(films, ["title"]).select("movie_id", "title"), "movie_id")
    g = F.col("gender")
    return titled.groupBy("title").agg(
        F.coalesce(conditional_mean(g, "M"), F.lit(0.0)).alias("male_avg"),
        F.coalesce(conditional_mean(g, "F"), F.lit(0.0)).alias("female_avg"))


AGE_PIVOT_COLUMNS = [("0-18", "avg_0_18"), ("18-35", "avg_18_35"), ("35-50", "avg_35_50"),
                     ("50+", "avg_50_plus")]


def movie_age_pivot(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Mean per title in four upper-inclusive age bands, null where a band is empty."""
    facts = _rated(ratings, "user_id", "movie_id").select("user_id", "movie_id", "rating")
    users = raters_current(raters, ["age"]).where(F.col("age").isNotNull()).select(
        "user_id", age_band(F.col("age")).alias("band"))
    per_film = sum_and_count(skew_join(facts, users, "user_id"), ["movie_id", "band"])
    titled = per_film.join(films_current(films, ["title"]).select("movie_id", "title"), "movie_id")
    b = F.col("band")
    return titled.groupBy("title").agg(*[conditional_mean(b, label).alias(name)
                                         for label, name in AGE_PIVOT_COLUMNS])


def movie_gender_means(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Mean per (film id, gender value) over every listing line of the rater."""
    facts = _rated(ratings, "user_id", "movie_id").select("user_id", "movie_id", "rating")
    joined = skew_join(facts, raters.select("user_id", "gender"), "user_id")
    return joined.groupBy("movie_id", "gender").agg(F.avg("rating").alias("avg_rating"))


def movie_age_group_means(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Mean per (film id, named age group) over every listing line with an age."""
    facts = _rated(ratings, "user_id", "movie_id").select("user_id", "movie_id", "rating")
    users = raters.where(F.col("age").isNotNull()).select(
        "user_id", age_group(F.col("age")).alias("age_group"))
    joined = skew_join(facts, users, "user_id")
    return joined.groupBy("movie_id", "age_group").agg(F.avg("rating").alias("avg_rating"))


# ---------------------------------------------------------------------------
# Occupation and year


def occupation_rating_stats(ratings: DataFrame, raters: DataFrame, codes: DataFrame) -> DataFrame:
    """Mean and count per occupation id over every listing line of the rater, then
    labelled with the current occupation name; an id without a code row fails."""
    per_user = sum_and_count(_rated(ratings, "user_id"), ["user_id"])
    joined = per_user.join(raters.select("user_id", "occupation_id"), "user_id")
    stats = joined.groupBy("occupation_id").agg(merged_mean().alias("avg_rating"),
                                                F.sum("_n").cast("bigint").alias("n_ratings"))
    titled = label_required(stats, occupations_current(codes), "occupation_id", "occupation",
                            "occupation")
    return titled.select("occupation_id", "occupation", "avg_rating", "n_ratings")


def yearly_stats(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean and count per calendar year (in ``tz``) of rows with a rating and a time."""
    dated = _rated(ratings, "ts").select(epoch_year(F.col("ts"), tz).alias("year"), "rating")
    return mean_and_count(dated, ["year"])


def yearly_rating_stats(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Yearly mean and count with ``pos``, the 1-based position in ascending year order.

    The numbering window runs over the per-year rows only (one row per calendar year).
    """
    stats = yearly_stats(ratings, tz)
    pos = F.row_number().over(Window.orderBy("year")).cast("bigint")
    return stats.select(pos.alias("pos"), "year", "avg_rating", "n_ratings")


def yearly_rating_stats_local(ratings: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Yearly mean and count in a named time zone."""
    return yearly_stats(ratings, tz).select("year", "avg_rating", "n_ratings")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_FILMS_CURRENT = """
SELECT movie_id, title, genres, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM films
) WHERE rn = 1"""

_RATERS_CURRENT = """
SELECT user_id, gender, age, occupation_id, zip, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM raters
) WHERE rn = 1"""

_OCCUPATIONS_CURRENT = """
SELECT occupation_id, occupation FROM (
  SELECT *, row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) AS rn
  FROM occupation_codes
) WHERE rn = 1"""

_MOVIE_STATS = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"""

_AGE_BAND = """CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
     WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END"""
_AGE_GROUP = """CASE WHEN age <= 18 THEN 'Teen' WHEN age <= 30 THEN 'Young Adult'
     WHEN age <= 50 THEN 'Adult' WHEN age > 50 THEN 'Senior' END"""

FILMS_CURRENT_SQL = _FILMS_CURRENT
RATERS_CURRENT_SQL = _RATERS_CURRENT
OCCUPATIONS_CURRENT_SQL = _OCCUPATIONS_CURRENT

RATER_AGE_BANDS_SQL = f"""
SELECT user_id, age, {_AGE_BAND} AS age_band, {_AGE_GROUP} AS age_group
FROM ({_RATERS_CURRENT})"""

RATING_GENRE_FACTS_SQL = f"""
WITH fc AS ({_FILMS_CURRENT}),
pieces AS (
  SELECT movie_id, regexp_replace(genres, '\\|+$', '') AS body FROM fc WHERE genres IS NOT NULL
)
SELECT user_id, movie_id, rating, ts,
       regexp_replace(piece, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS genre
FROM (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, unnest(string_split(p.body, '|')) AS piece
  FROM film_ratings r JOIN pieces p ON r.movie_id = p.movie_id
  WHERE r.rating IS NOT NULL AND p.body <> ''
)"""

RATING_STAR_FACTS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, f.title, u.gender, u.age, u.occupation_id
FROM film_ratings r
JOIN ({_RATERS_CURRENT}) u ON r.user_id = u.user_id
JOIN ({_FILMS_CURRENT}) f ON r.movie_id = f.movie_id
WHERE r.rating IS NOT NULL"""

MOVIE_RATING_STATS_SQL = f"""
SELECT s.movie_id, coalesce(f.title, 'Unknown Movie') AS title, s.avg_rating, s.n_ratings
FROM ({_MOVIE_STATS}) s LEFT JOIN ({_FILMS_CURRENT}) f ON s.movie_id = f.movie_id"""

BEST_MOVIE_MIN5_SQL = f"""
WITH c AS (
  SELECT * FROM ({MOVIE_RATING_STATS_SQL}) WHERE n_ratings >= 5 AND avg_rating > 0
  ORDER BY avg_rating DESC, movie_id ASC LIMIT 1
)
SELECT EXISTS (SELECT 1 FROM c) AS found, (SELECT movie_id FROM c) AS movie_id,
       (SELECT title FROM c) AS title, (SELECT avg_rating FROM c) AS avg_rating,
       (SELECT n_ratings FROM c) AS n_ratings"""

MOVIES_MIN_RATINGS_SQL = f"""
SELECT s.movie_id, f.title, s.avg_rating, s.n_ratings
FROM ({_MOVIE_STATS}) s LEFT JOIN ({_FILMS_CURRENT}) f ON s.movie_id = f.movie_id
WHERE s.n_ratings >= 5"""

BEST_MOVIE_MIN50_SQL = f"""
WITH c AS (
  SELECT s.*, f.title FROM ({_MOVIE_STATS}) s LEFT JOIN ({_FILMS_CURRENT}) f ON s.movie_id = f.movie_id
  WHERE s.n_ratings >= 50 ORDER BY s.avg_rating DESC, s.movie_id ASC LIMIT 1
)
SELECT EXISTS (SELECT 1 FROM c) AS found, (SELECT movie_id FROM c) AS movie_id,
       (SELECT title FROM c) AS title, (SELECT avg_rating FROM c) AS avg_rating,
       (SELECT n_ratings FROM c) AS n_ratings"""

GENRE_RATING_STATS_SQL = f"""
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ({RATING_GENRE_FACTS_SQL}) GROUP BY genre"""

GENRE_MEAN_RATING_SQL = """
SELECT genre, avg(rating) AS avg_rating FROM (
  SELECT r.rating, unnest(string_split(f.genres, '|')) AS genre
  FROM film_ratings r JOIN films f ON r.movie_id = f.movie_id
  WHERE r.rating IS NOT NULL AND f.genres IS NOT NULL
) GROUP BY genre"""

MOVIE_GENDER_PIVOT_SQL = f"""
SELECT title,
       coalesce(avg(CASE WHEN gender = 'M' THEN rating END), 0.0) AS male_avg,
       coalesce(avg(CASE WHEN gender = 'F' THEN rating END), 0.0) AS female_avg
FROM ({RATING_STAR_FACTS_SQL}) GROUP BY title"""

MOVIE_AGE_PIVOT_SQL = f"""
SELECT title,
       avg(CASE WHEN age <= 18 THEN rating END) AS avg_0_18,
       avg(CASE WHEN age > 18 AND age <= 35 THEN rating END) AS avg_18_35,
       avg(CASE WHEN age > 35 AND age <= 50 THEN rating END) AS avg_35_50,
       avg(CASE WHEN age > 50 THEN rating END) AS avg_50_plus
FROM ({RATING_STAR_FACTS_SQL}) WHERE age IS NOT NULL GROUP BY title"""

MOVIE_GENDER_MEANS_SQL = """
SELECT r.movie_id, u.gender, avg(r.rating) AS avg_rating
FROM film_ratings r JOIN raters u ON r.user_id = u.user_id
WHERE r.movie_id IS NOT NULL AND r.rating IS NOT NULL
GROUP BY r.movie_id, u.gender"""

MOVIE_AGE_GROUP_MEANS_SQL = f"""
SELECT r.movie_id, {_AGE_GROUP.replace('age', 'u.age')} AS age_group, avg(r.rating) AS avg_rating
FROM film_ratings r JOIN raters u ON r.user_id = u.user_id
WHERE r.movie_id IS NOT NULL AND r.rating IS NOT NULL AND u.age IS NOT NULL
GROUP BY 1, 2"""

OCCUPATION_RATING_STATS_SQL = f"""
WITH s AS (
  SELECT u.occupation_id, avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM film_ratings r JOIN raters u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL GROUP BY u.occupation_id
)
SELECT s.occupation_id, o.occupation, s.avg_rating, s.n_ratings
FROM s LEFT JOIN ({_OCCUPATIONS_CURRENT}) o ON s.occupation_id = o.occupation_id"""


def _yearly_sql(tz: str) -> str:
    return f"""
SELECT CAST(year(to_timestamp(ts) AT TIME ZONE '{tz}') AS BIGINT) AS year,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM film_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""


YEARLY_RATING_STATS_SQL = f"""
SELECT row_number() OVER (ORDER BY year) AS pos, year, avg_rating, n_ratings
FROM ({_yearly_sql('UTC')})"""

YEARLY_RATING_STATS_LOCAL_SQL = _yearly_sql("America/New_York")
YEARLY_STATS_UTC_SQL = _yearly_sql("UTC")

RATING_COUNT_DISTRIBUTION_SQL = f"""
SELECT n_ratings, n_films,
       sum(n_films) OVER (ORDER BY n_ratings DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS films_at_least
FROM (SELECT n_ratings, count(*) AS n_films FROM ({_MOVIE_STATS}) GROUP BY n_ratings)"""

RATER_ACTIVITY_BANDS_SQL = """
WITH per_user AS (
  SELECT user_id, sum(rating) AS s, count(*) AS n
  FROM film_ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id
), banded AS (
  SELECT CASE WHEN n >= 1000 THEN 1000 WHEN n >= 500 THEN 500 WHEN n >= 200 THEN 200
              WHEN n >= 100 THEN 100 WHEN n >= 50 THEN 50 WHEN n >= 20 THEN 20
              WHEN n >= 1 THEN 1 END::BIGINT AS band_low, s, n
  FROM per_user
)
SELECT CASE band_low WHEN 1 THEN '1-19' WHEN 20 THEN '20-49' WHEN 50 THEN '50-99'
            WHEN 100 THEN '100-199' WHEN 200 THEN '200-499' WHEN 500 THEN '500-999'
            WHEN 1000 THEN '1000+' END AS band,
       band_low, count(*) AS n_raters, sum(n)::BIGINT AS n_ratings,
       sum(s) / sum(n) AS avg_rating, avg(s / n) AS avg_rater_mean
FROM banded GROUP BY band_low"""

GENRE_YEARLY_STATS_SQL = f"""
SELECT genre, CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS BIGINT) AS year,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ({RATING_GENRE_FACTS_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2"""

FILM_RATING_DISPERSION_SQL = f"""
WITH s AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
         stddev_samp(rating) AS stddev_rating,
         avg(CASE WHEN rating <= 2.0 THEN 1.0 ELSE 0.0 END) AS low_share,
         avg(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS high_share
  FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
)
SELECT s.movie_id, coalesce(f.title, 'Unknown Movie') AS title, s.n_ratings, s.avg_rating,
       s.stddev_rating, s.low_share, s.high_share
FROM s LEFT JOIN ({_FILMS_CURRENT}) f ON s.movie_id = f.movie_id"""
