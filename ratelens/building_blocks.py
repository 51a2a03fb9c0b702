"""Each building block of the analyses as a query of its own over whole tables.

The analyses in :mod:`ratelens.runners` compose these steps; here every step can be run
and checked on its own: the line scans and sinks, projections and filters, lookup joins,
aggregates, ordering, union and the text transforms. Each function takes
``(spark, folder)`` and returns a DataFrame. Queries whose order matters carry an explicit
position column. ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.catalog import raw_file_lines, table
from ratelens.functions.calendar import epoch_year
from ratelens.functions.formats import fixed2_text, float_text, float_text_sql
from ratelens.functions.text import (cleaned_words, collapse_spaces, letters_only, space_tokens,
                                     tsv_line)
from ratelens.operators.checks import fail_where
from ratelens.operators.ranking import positions
from ratelens.operators.skew import skew_join
from ratelens.plans import ratings as R
from ratelens.plans import reports as L
from ratelens.plans import reviews as V
from ratelens.runners import (LENIENT_MOVIE_FILE, LENIENT_RATING_FILES, LENIENT_USER_FILE, OCCUPATION_FILE,
                              REVIEW_FILE, STOPWORD_FILE, STRICT_MOVIE_FILE, STRICT_RATING_FILES, STRICT_USER_FILE)
from ratelens.session import work_folder
from ratelens.sources import ingest as I
from ratelens.sources.lines import number_lines, read_lines
from ratelens.sources.parsers import (parse_movies_strict, parse_occupations_strict, parse_ratings_strict,
                                      parse_users_strict)
from ratelens.sources.sinks import write_lines, write_ordered_lines

RATING_FIELDS = ["user_id", "movie_id", "rating", "ts"]
REVIEW_FIELDS = ["id", "sentence", "category", "aspect", "sentiment"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name)


# ---------------------------------------------------------------------------
# Scans and sinks


def scan_ratings_lenient(spark, folder):
    """Rating lines read the lenient way: unusable lines skipped."""
    rows, _ = I.rating_rows_lenient(raw_file_lines(spark, folder, *LENIENT_RATING_FILES))
    return rows.select(*RATING_FIELDS)


def scan_ratings_strict(spark, folder):
    """Rating lines read the strict way: any unreadable line fails the query."""
    parsed = parse_ratings_strict(raw_file_lines(spark, folder, *STRICT_RATING_FILES))
    msg = F.concat(F.lit("unreadable rating line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    return fail_where(parsed, ~F.col("ok"), msg).select(*RATING_FIELDS)


def scan_dimension(spark, folder):
    """The user listing read by position, lenient: lines without an integer id skipped."""
    rows, _ = I.user_rows_lenient(raw_file_lines(spark, folder, LENIENT_USER_FILE))
    return rows.select("user_id", "gender", "age", "occupation_id", "zip")


def _strict_scan(spark, folder, file, parse, columns):
    parsed = parse(raw_file_lines(spark, folder, file))
    msg = F.concat(F.lit("unreadable line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    return fail_where(parsed, ~F.col("ok"), msg).select(*columns)


def scan_films_lenient(spark, folder):
    """The film listing read by position, lenient: lines without an integer id skipped."""
    rows, _ = I.movie_rows_lenient(raw_file_lines(spark, folder, LENIENT_MOVIE_FILE))
    return rows.select("movie_id", "title", "genres")


def scan_films_strict(spark, folder):
    """The film listing read by position, strict: an unreadable line fails the query."""
    return _strict_scan(spark, folder, STRICT_MOVIE_FILE, parse_movies_strict, ["movie_id", "title", "genres"])


def scan_raters_strict(spark, folder):
    """The user listing read by position, strict: an unreadable line fails the query."""
    return _strict_scan(spark, folder, STRICT_USER_FILE, parse_users_strict,
                        ["user_id", "gender", "age", "occupation_id", "zip"])


def scan_occupations_strict(spark, folder):
    """The occupation listing read by position, strict: an unreadable line fails the query."""
    return _strict_scan(spark, folder, OCCUPATION_FILE, parse_occupations_strict, ["occupation_id", "occupation"])


def scan_reviews(spark, folder):
    """Review lines read into the declared five-field schema."""
    return I.review_rows(raw_file_lines(spark, folder, REVIEW_FILE)).select(*REVIEW_FIELDS)


def scan_stopwords(spark, folder):
    return I.stopword_rows(raw_file_lines(spark, folder, STOPWORD_FILE)).select("sw")


def sink_tsv(spark, folder):
    """The review table written as headerless tab-separated text and read back as lines."""
    path = work_folder(spark, "reviews-tsv")
    reviews = _t(spark, folder, "hotel_reviews")
    write_lines(reviews.select(tsv_line(*[F.col(c) for c in REVIEW_FIELDS]).alias("line")), "line", path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def sink_report_text(spark, folder):
    """``film<TAB>count`` report lines written in film order and read back numbered."""
    stats = R.movie_stats(_t(spark, folder, "film_ratings"))
    path = work_folder(spark, "film-counts")
    line = F.concat_ws("\t", F.col("movie_id").cast("string"), F.col("n_ratings").cast("string"))
    write_ordered_lines(stats.select("movie_id", line.alias("line")), "line", [F.col("movie_id")], path)
    return number_lines(read_lines(spark, path), per_file=False).select("line_no", "line")


# ---------------------------------------------------------------------------
# Projections and filters


def project_columns(spark, folder):
    """Ratings re-keyed and renamed: film and rater ids, stars, and the shard as text."""
    r = _t(spark, folder, "film_ratings")
    return r.select(F.col("movie_id").alias("film_id"), F.col("user_id").alias("rater_id"),
                    F.col("rating").alias("stars"), F.col("shard").cast("string").alias("source"))


def filter_sentiment(spark, folder):
    """Review rows whose sentiment is exactly 'negative'."""
    return _t(spark, folder, "hotel_reviews").where(F.col("sentiment") == "negative")


def filter_min_support(spark, folder):
    """Per-film mean and count kept only with at least 5 ratings."""
    return R.movie_stats(_t(spark, folder, "film_ratings")).where(F.col("n_ratings") >= 5)


# ---------------------------------------------------------------------------
# Joins and aggregates


def join_lookup_inner(spark, folder):
    """Ratings enriched from the current film listing; unlisted films dropped."""
    facts = _t(spark, folder, "film_ratings").where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    films = R.films_current(_t(spark, folder, "films"), ["title", "genres"]).drop("line_no")
    return skew_join(facts.select(*RATING_FIELDS), films, "movie_id").select(
        *RATING_FIELDS, "title", "genres")


def join_shuffle_inner(spark, folder):
    """Ratings joined to every listing line of their film: a film listed twice doubles."""
    facts = _t(spark, folder, "film_ratings").where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    films = _t(spark, folder, "films").select("movie_id", "title", "genres", "line_no")
    return skew_join(facts.select(*RATING_FIELDS), films, "movie_id").select(
        *RATING_FIELDS, "title", "genres", "line_no")


def agg_mean_count(spark, folder):
    return R.movie_stats(_t(spark, folder, "film_ratings"))


# ---------------------------------------------------------------------------
# Ordering and union


def rank_rows(spark, folder):
    """Films numbered 1, 2, 3... by descending rating count, then id."""
    stats = R.movie_stats(_t(spark, folder, "film_ratings"))
    return positions(stats, [F.desc("n_ratings"), F.asc("movie_id")], "rank").select(
        "rank", "movie_id", "avg_rating", "n_ratings")


def sort_by_measure(spark, folder):
    """(aspect, sentiment) review counts in descending order, with their position."""
    counts = V.aspect_sentiment_counts(_t(spark, folder, "hotel_reviews"))
    order = [F.desc("num_comments"), F.asc_nulls_first("aspect"), F.asc_nulls_first("sentiment")]
    return positions(counts, order, "pos").select("pos", "aspect", "sentiment", "num_comments")


def union_all_ratings(spark, folder):
    """The two lenient rating files parsed one by one and concatenated, repeats kept."""
    first, second = (I.rating_rows_lenient(raw_file_lines(spark, folder, f))[0] for f in LENIENT_RATING_FILES)
    return first.unionByName(second)


# ---------------------------------------------------------------------------
# Text and value transforms


def _sentences(spark, folder):
    return _t(spark, folder, "hotel_reviews").select("id", "sentence")


def text_lowercase(spark, folder):
    return _sentences(spark, folder).select("id", F.lower("sentence").alias("text"))


def text_letters_only(spark, folder):
    return _sentences(spark, folder).select("id", letters_only(F.lower("sentence")).alias("text"))


def text_collapse_spaces(spark, folder):
    return _sentences(spark, folder).select(
        "id", collapse_spaces(letters_only(F.lower("sentence"))).alias("text"))


def text_tokenize(spark, folder):
    return _sentences(spark, folder).select(
        "id", space_tokens(collapse_spaces(letters_only(F.lower("sentence")))).alias("words"))


def explode_tokens(spark, folder):
    """One row per word occurrence with the review row's labels (stop words kept)."""
    reviews = _t(spark, folder, "hotel_reviews")
    return reviews.select("id", F.explode(cleaned_words(F.col("sentence"))).alias("word"),
                          "category", "aspect", "sentiment")


def explode_genres(spark, folder):
    """One row per film and genre of its current listing (pieces trimmed)."""
    films = R.films_current(_t(spark, folder, "films"), ["genres"])
    return films.select("movie_id", F.explode(R.genre_pieces(F.col("genres"))).alias("genre"))


def epoch_to_year(spark, folder):
    """Each rating time with its calendar year in UTC."""
    r = _t(spark, folder, "film_ratings").where(F.col("ts").isNotNull())
    return r.select("ts", epoch_year(F.col("ts"), "UTC").alias("year"))


def format_report_float(spark, folder):
    """Per film, its report line with the mean as a 32-bit float."""
    stats = R.movie_rating_stats(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))
    line = L.fill("{t}\tAverageRating: {m} (TotalRatings: {n})", t=F.col("title"),
                  m=float_text(F.col("avg_rating")), n=F.col("n_ratings"))
    return stats.select("movie_id", line.alias("line"))


def format_report_fixed(spark, folder):
    """Per film, its report line with the mean at two decimals."""
    stats = R.movie_rating_stats(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))
    line = L.fill(L.MIN_RATINGS_LINE, id=F.col("movie_id"), title=F.col("title"),
                  m=fixed2_text(F.col("avg_rating")), n=F.col("n_ratings"))
    return stats.select("movie_id", line.alias("line"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_RATING_FIELDS = ", ".join(RATING_FIELDS)
_WHITE = r"\t\n\x0b\f\r "
_LOWER = "lower(sentence)"
_LETTERS = rf"regexp_replace({_LOWER}, '[^\p{{L}}{_WHITE}]', ' ', 'g')"
_COLLAPSED = f"regexp_replace({_LETTERS}, '[{_WHITE}]+', ' ', 'g')"
_TOKENS = f"list_filter(string_split({_COLLAPSED}, ' '), lambda t: t <> '')"

SCAN_RATINGS_LENIENT_SQL = f"SELECT {_RATING_FIELDS} FROM ({I.INGEST_RATING_LINES_LENIENT_SQL})"
SCAN_RATINGS_STRICT_SQL = f"SELECT {_RATING_FIELDS} FROM ({I.INGEST_RATING_LINES_STRICT_SQL})"
SCAN_DIMENSION_SQL = f"SELECT user_id, gender, age, occupation_id, zip FROM ({I.INGEST_USER_LINES_SQL})"
SCAN_FILMS_LENIENT_SQL = f"SELECT movie_id, title, genres FROM ({I.INGEST_MOVIE_LINES_SQL})"
SCAN_FILMS_STRICT_SQL = f"""
SELECT {I.int_sql(I.trimmed_sql(1))} AS movie_id, f[2] AS title, f[3] AS genres
FROM (SELECT {I.STRICT_FIELDS_SQL} AS f FROM raw_lines WHERE file = 'b/movies.txt')"""
SCAN_RATERS_STRICT_SQL = f"""
SELECT {I.int_sql(I.trimmed_sql(1))} AS user_id, f[2] AS gender, {I.int_sql(I.trimmed_sql(3), 32)} AS age,
       {I.int_sql(I.trimmed_sql(4), 32)} AS occupation_id, f[5] AS zip
FROM (SELECT {I.STRICT_FIELDS_SQL} AS f FROM raw_lines WHERE file = 'b/users.txt')"""
SCAN_OCCUPATIONS_STRICT_SQL = f"SELECT occupation_id, occupation FROM ({I.INGEST_OCCUPATION_LINES_SQL})"
SCAN_REVIEWS_SQL = f"SELECT id, sentence, category, aspect, sentiment FROM ({I.INGEST_REVIEW_LINES_SQL})"
SCAN_STOPWORDS_SQL = f"SELECT sw FROM ({I.INGEST_STOPWORD_LINES_SQL})"

SINK_TSV_SQL = "SELECT " + " || chr(9) || ".join(
    f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '[\\t\\r\\n]', ' ', 'g'), '')" for c in REVIEW_FIELDS
) + " AS line FROM hotel_reviews"

_MOVIE_STATS = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"""

SINK_REPORT_TEXT_SQL = f"""
SELECT row_number() OVER (ORDER BY movie_id) AS line_no,
       CAST(movie_id AS VARCHAR) || chr(9) || CAST(n_ratings AS VARCHAR) AS line
FROM ({_MOVIE_STATS})"""

PROJECT_COLUMNS_SQL = """
SELECT movie_id AS film_id, user_id AS rater_id, rating AS stars, CAST(shard AS VARCHAR) AS source
FROM film_ratings"""

FILTER_SENTIMENT_SQL = "SELECT * FROM hotel_reviews WHERE sentiment = 'negative'"

FILTER_MIN_SUPPORT_SQL = f"SELECT * FROM ({_MOVIE_STATS}) WHERE n_ratings >= 5"

_FILMS_CURRENT = """
SELECT movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM films
) WHERE rn = 1"""

JOIN_LOOKUP_INNER_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, f.title, f.genres
FROM film_ratings r JOIN ({_FILMS_CURRENT}) f ON r.movie_id = f.movie_id WHERE r.rating IS NOT NULL"""

JOIN_SHUFFLE_INNER_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, f.title, f.genres, f.line_no
FROM film_ratings r JOIN films f ON r.movie_id = f.movie_id WHERE r.rating IS NOT NULL"""

AGG_MEAN_COUNT_SQL = _MOVIE_STATS

RANK_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank, movie_id, avg_rating, n_ratings
FROM ({_MOVIE_STATS})"""

SORT_BY_MEASURE_SQL = """
SELECT row_number() OVER (ORDER BY num_comments DESC, aspect ASC NULLS FIRST, sentiment ASC NULLS FIRST) AS pos,
       aspect, sentiment, num_comments
FROM (SELECT aspect, sentiment, count(id) AS num_comments FROM hotel_reviews GROUP BY aspect, sentiment)"""

UNION_ALL_RATINGS_SQL = I.INGEST_RATING_LINES_LENIENT_SQL

TEXT_LOWERCASE_SQL = f"SELECT id, {_LOWER} AS text FROM hotel_reviews"
TEXT_LETTERS_ONLY_SQL = f"SELECT id, {_LETTERS} AS text FROM hotel_reviews"
TEXT_COLLAPSE_SPACES_SQL = f"SELECT id, {_COLLAPSED} AS text FROM hotel_reviews"
TEXT_TOKENIZE_SQL = f"SELECT id, {_TOKENS} AS words FROM hotel_reviews"

EXPLODE_TOKENS_SQL = f"""
SELECT id, unnest({_TOKENS}) AS word, category, aspect, sentiment FROM hotel_reviews"""

EXPLODE_GENRES_SQL = f"""
SELECT movie_id, regexp_replace(piece, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS genre FROM (
  SELECT movie_id, unnest(string_split(body, '|')) AS piece FROM (
    SELECT movie_id, regexp_replace(genres, '\\|+$', '') AS body FROM ({_FILMS_CURRENT}) WHERE genres IS NOT NULL
  ) WHERE body <> ''
)"""

EPOCH_TO_YEAR_SQL = """
SELECT ts, CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS BIGINT) AS year FROM film_ratings WHERE ts IS NOT NULL"""

FORMAT_REPORT_FIXED_SQL = f"""
SELECT movie_id, CAST(movie_id AS VARCHAR) || ', ' || title || ', Điểm TB = ' || printf('%.2f', avg_rating)
       || ', Số lượt = ' || CAST(n_ratings AS VARCHAR) AS line
FROM ({R.MOVIE_RATING_STATS_SQL})"""

FORMAT_REPORT_FLOAT_SQL = f"""
SELECT movie_id, title || chr(9) || 'AverageRating: ' || {float_text_sql('avg_rating')}
       || ' (TotalRatings: ' || CAST(n_ratings AS VARCHAR) || ')' AS line
FROM ({R.MOVIE_RATING_STATS_SQL})"""
