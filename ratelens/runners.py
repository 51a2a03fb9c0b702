"""Ready-to-run queries over a folder of the project's Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from ``folder`` and
returns the result DataFrame without collecting it. Ingest queries write their typed
table and quarantine below the session's work root (see :mod:`ratelens.session`) and
return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.catalog import raw_file_lines, table
from ratelens.plans import ratings as R
from ratelens.plans import reviews as V
from ratelens.plans import audience, coordinated, double_listings, fair_ranking, reception, sentiment, sittings, summaries, taste, topics
from ratelens.session import work_folder, written
from ratelens.sources import ingest as I
from ratelens.sources.audit import rating_file_audit
from ratelens.sources.sinks import read_tsv, write_tsv

LENIENT_RATING_FILES = ("a/ratings_1.txt", "a/ratings_2.txt")
LENIENT_MOVIE_FILE = "a/movies.txt"
LENIENT_USER_FILE = "a/users.txt"
STRICT_RATING_FILES = ("b/ratings_1.txt", "b/ratings_2.txt")
STRICT_MOVIE_FILE = "b/movies.txt"
STRICT_USER_FILE = "b/users.txt"
OCCUPATION_FILE = "b/occupation.txt"
REVIEW_FILE = "reviews.csv"
STOPWORD_FILE = "stopwords.txt"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name)


# ---------------------------------------------------------------------------
# Listings and facts


def films_current(spark, folder):
    return R.films_current(_t(spark, folder, "films"))


def raters_current(spark, folder):
    return R.raters_current(_t(spark, folder, "raters"))


def occupations_current(spark, folder):
    return R.occupations_current(_t(spark, folder, "occupation_codes"))


def rater_age_bands(spark, folder):
    return R.rater_age_bands(_t(spark, folder, "raters"))


def rating_genre_facts(spark, folder):
    return R.rating_genre_facts(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def rating_star_facts(spark, folder):
    return R.rating_star_facts(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"),
                               _t(spark, folder, "films"))


# ---------------------------------------------------------------------------
# Rating analyses


def movie_rating_stats(spark, folder):
    return R.movie_rating_stats(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def best_movie_min5(spark, folder):
    return R.best_movie_min5(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def genre_rating_stats(spark, folder):
    return R.genre_rating_stats(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def movie_gender_pivot(spark, folder):
    return R.movie_gender_pivot(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"),
                                _t(spark, folder, "films"))


def movie_age_pivot(spark, folder):
    return R.movie_age_pivot(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"),
                             _t(spark, folder, "films"))


def movies_min_ratings(spark, folder):
    return R.movies_min_ratings(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def best_movie_min50(spark, folder):
    return R.best_movie_min50(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def genre_mean_rating(spark, folder):
    return R.genre_mean_rating(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def movie_gender_means(spark, folder):
    return R.movie_gender_means(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"))


def movie_age_group_means(spark, folder):
    return R.movie_age_group_means(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"))


def occupation_rating_stats(spark, folder):
    return R.occupation_rating_stats(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"),
                                     _t(spark, folder, "occupation_codes"))


def yearly_rating_stats(spark, folder):
    return R.yearly_rating_stats(_t(spark, folder, "film_ratings"))


def yearly_rating_stats_local(spark, folder):
    return R.yearly_rating_stats_local(_t(spark, folder, "film_ratings"), "America/New_York")


def rating_count_distribution(spark, folder):
    return R.rating_count_distribution(_t(spark, folder, "film_ratings"))


def rater_activity_bands(spark, folder):
    return R.rater_activity_bands(_t(spark, folder, "film_ratings"))


def genre_yearly_stats(spark, folder):
    return R.genre_yearly_stats(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def film_rating_dispersion(spark, folder):
    return R.film_rating_dispersion(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


# ---------------------------------------------------------------------------
# Review analyses


def _tokens(spark, folder):
    return V.review_tokens(_t(spark, folder, "hotel_reviews"), _t(spark, folder, "stop_words"))


def review_tokens(spark, folder):
    return _tokens(spark, folder)


def frequent_words(spark, folder):
    return V.frequent_words(_tokens(spark, folder))


def word_frequency_ranking(spark, folder):
    return V.word_frequency_ranking(_tokens(spark, folder))


def word_label_counts(spark, folder):
    return V.word_label_counts(_tokens(spark, folder))


def reviews_per_category(spark, folder):
    return V.reviews_per_category(_t(spark, folder, "hotel_reviews"))


def reviews_per_aspect(spark, folder):
    return V.reviews_per_aspect(_t(spark, folder, "hotel_reviews"))


def aspect_sentiment_counts(spark, folder):
    return V.aspect_sentiment_counts(_t(spark, folder, "hotel_reviews"))


def aspect_negative_share(spark, folder):
    return V.aspect_negative_share(_t(spark, folder, "hotel_reviews"))


def review_label_cooccurrence(spark, folder):
    return V.review_label_cooccurrence(_t(spark, folder, "hotel_reviews"))


def most_negative_aspect(spark, folder):
    return V.most_negative_aspect(_t(spark, folder, "hotel_reviews"))


def most_positive_aspect(spark, folder):
    return V.most_positive_aspect(_t(spark, folder, "hotel_reviews"))


def top_positive_words(spark, folder):
    return V.top_positive_words(_tokens(spark, folder))


def top_negative_words(spark, folder):
    return V.top_negative_words(_tokens(spark, folder))


def top_category_words(spark, folder):
    return V.top_category_words(_tokens(spark, folder))


def token_table_roundtrip(spark, folder):
    """Write the token table as tab-separated text to a new folder and read it all back."""
    from ratelens.plans.jobs import TOKEN_SCHEMA

    path = work_folder(spark, "tokens")
    write_tsv(_tokens(spark, folder), V.TOKEN_COLUMNS, path)
    return read_tsv(spark, path, TOKEN_SCHEMA)


# ---------------------------------------------------------------------------
# Ingest from raw lines


def _lenient(spark, label, ingest, lines, columns) -> DataFrame:
    path = work_folder(spark, label)
    ingest(lines, path)
    return I.read_ingested(spark, path, I.ROWS, columns)


def _strict(spark, label, ingest, lines) -> DataFrame:
    path = work_folder(spark, label)
    ingest(lines, path)
    return spark.read.parquet(path)


def ingest_rating_lines_lenient(spark, folder):
    lines = raw_file_lines(spark, folder, *LENIENT_RATING_FILES)
    return _lenient(spark, "ratings-lenient", I.ingest_ratings_lenient, lines, I.RATING_ROW_COLUMNS)


def ingest_rating_lines_strict(spark, folder):
    lines = raw_file_lines(spark, folder, *STRICT_RATING_FILES)
    return _strict(spark, "ratings-strict", I.ingest_ratings_strict, lines)


def ingest_movie_lines(spark, folder):
    lines = raw_file_lines(spark, folder, LENIENT_MOVIE_FILE)
    return _lenient(spark, "movies", I.ingest_movies_lenient, lines, I.MOVIE_ROW_COLUMNS)


def ingest_user_lines(spark, folder):
    lines = raw_file_lines(spark, folder, LENIENT_USER_FILE)
    return _lenient(spark, "users", I.ingest_users_lenient, lines, I.USER_ROW_COLUMNS)


def ingest_occupation_lines(spark, folder):
    lines = raw_file_lines(spark, folder, OCCUPATION_FILE)
    return _strict(spark, "occupations", I.ingest_occupations_strict, lines)


def ingest_review_lines(spark, folder):
    lines = raw_file_lines(spark, folder, REVIEW_FILE)
    return _strict(spark, "reviews", I.ingest_reviews, lines)


def ingest_stopword_lines(spark, folder):
    lines = raw_file_lines(spark, folder, STOPWORD_FILE)
    return _strict(spark, "stopwords", I.ingest_stopwords, lines)



def frequent_words_approx(spark, folder):
    """Frequent words where an error is allowed: exact counts meet any, in one pass, and Spark's
    aggregation spills, so memory stays bounded whatever the vocabulary."""
    return V.frequent_words(_tokens(spark, folder))


def category_characteristic_words(spark, folder):
    return V.category_characteristic_words(_tokens(spark, folder))


def rater_genre_affinity(spark, folder):
    return R.rater_genre_affinity(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def rating_file_audit_job(spark, folder):
    files = [f"{part}/{name}.txt" for part in "ab" for name in ("ratings_1", "ratings_2", "users", "movies")]
    return rating_file_audit(raw_file_lines(spark, folder, *files))


def review_compound_words(spark, folder):
    return V.review_compound_words(_t(spark, folder, "hotel_reviews"), _t(spark, folder, "stop_words"))


def similar_films(spark, folder):
    return taste.similar_films(_t(spark, folder, "film_ratings"))


def adjusted_film_scores(spark, folder):
    return taste.adjusted_film_scores(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))


def film_recommendation_job(spark, folder):
    """Writes the recommendations as a table below the work root and returns it read back."""
    found = taste.recommend_films(_t(spark, folder, "film_ratings"), _t(spark, folder, "films"))
    return written(found, "film-recommendations")


def fair_film_ranking_job(spark, folder):
    """Writes the ratings left out and the ranking as tables below the work root and returns the
    ranking read back."""
    trusted, left_out = fair_ranking.split_coordinated(_t(spark, folder, "film_ratings"))
    written(left_out, "ratings-left-out")
    return written(fair_ranking.rank_films(trusted, _t(spark, folder, "films")), "film-ranking")


def audience_effects_job(spark, folder):
    return audience.audience_effects(_t(spark, folder, "film_ratings"), _t(spark, folder, "raters"))


def review_sentiment_model_job(spark, folder):
    return sentiment.label_sentiment(_t(spark, folder, "hotel_reviews"))


def rater_sittings(spark, folder):
    return sittings.rater_sittings(_t(spark, folder, "film_ratings"))


def ratings_with_prior_record(spark, folder):
    return sittings.ratings_with_prior_record(_t(spark, folder, "film_ratings"))


def _stored_summaries(spark, folder, summarise, label) -> DataFrame:
    """Yearly summaries, written below the work root and read back."""
    return written(summarise(_t(spark, folder, "film_ratings"), _t(spark, folder, "films")), label)


def _each_and_all_years(stored, whole) -> DataFrame:
    return stored.unionByName(whole.withColumn("year", F.lit(None).cast("bigint")))


def film_rating_quartiles(spark, folder):
    """Quartiles per film and genre, for each year and for all years together (year null)."""
    stored = _stored_summaries(spark, folder, summaries.rating_summaries, "rating-summaries")
    found = summaries.quartiles(_each_and_all_years(stored, summaries.ratings_over_years(stored)))
    return found.select("movie_id", "genre", "year", "n_ratings", "q1", "median", "q3")


def audience_reach(spark, folder):
    """Different raters per film and genre, for each year and for all years together (year null)."""
    stored = _stored_summaries(spark, folder, summaries.audience_summaries, "audience-summaries")
    found = summaries.raters(_each_and_all_years(stored, summaries.audience_over_years(stored)))
    return found.select("movie_id", "genre", "year", "raters")


def same_film_listings(spark, folder):
    return double_listings.same_film_listings(_t(spark, folder, "films"))


def coordinated_raters(spark, folder):
    return coordinated.coordinated_raters(_t(spark, folder, "film_ratings"))


def film_reception_shifts(spark, folder):
    return reception.film_reception_shifts(_t(spark, folder, "film_ratings"))


def review_topics(spark, folder):
    """Each review's topic within its category. The topics' typical words are written as a table
    below the work root."""
    reviews, stop_words = _t(spark, folder, "hotel_reviews"), _t(spark, folder, "stop_words")
    learned = topics.learn_topics(reviews, stop_words)
    topics.typical_words(learned).write.parquet(work_folder(spark, "review-topic-words"))
    return topics.assign_topics(reviews, stop_words, learned)
