"""Rating analyses: DuckDB comparisons on whole tables and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag
from ratelens.catalog import table
from ratelens.plans import ratings as R

RATING = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, shard INT"
FILM = "movie_id BIGINT, title STRING, genres STRING, line_no BIGINT"
RATER = "user_id BIGINT, gender STRING, age INT, occupation_id INT, zip STRING, line_no BIGINT"
CODE = "occupation_id INT, occupation STRING, line_no BIGINT"

CASES = {
    "films_current": (lambda t: R.films_current(t("films")), R.FILMS_CURRENT_SQL),
    "raters_current": (lambda t: R.raters_current(t("raters")), R.RATERS_CURRENT_SQL),
    "occupations_current": (lambda t: R.occupations_current(t("occupation_codes")), R.OCCUPATIONS_CURRENT_SQL),
    "rater_age_bands": (lambda t: R.rater_age_bands(t("raters")), R.RATER_AGE_BANDS_SQL),
    "rating_genre_facts": (lambda t: R.rating_genre_facts(t("film_ratings"), t("films")), R.RATING_GENRE_FACTS_SQL),
    "rating_star_facts": (lambda t: R.rating_star_facts(t("film_ratings"), t("raters"), t("films")),
                          R.RATING_STAR_FACTS_SQL),
    "movie_rating_stats": (lambda t: R.movie_rating_stats(t("film_ratings"), t("films")), R.MOVIE_RATING_STATS_SQL),
    "best_movie_min5": (lambda t: R.best_movie_min5(t("film_ratings"), t("films")), R.BEST_MOVIE_MIN5_SQL),
    "movies_min_ratings": (lambda t: R.movies_min_ratings(t("film_ratings"), t("films")), R.MOVIES_MIN_RATINGS_SQL),
    "best_movie_min50": (lambda t: R.best_movie_min50(t("film_ratings"), t("films")), R.BEST_MOVIE_MIN50_SQL),
    "genre_rating_stats": (lambda t: R.genre_rating_stats(t("film_ratings"), t("films")), R.GENRE_RATING_STATS_SQL),
    "genre_mean_rating": (lambda t: R.genre_mean_rating(t("film_ratings"), t("films")), R.GENRE_MEAN_RATING_SQL),
    "movie_gender_pivot": (lambda t: R.movie_gender_pivot(t("film_ratings"), t("raters"), t("films")),
                           R.MOVIE_GENDER_PIVOT_SQL),
    "movie_age_pivot": (lambda t: R.movie_age_pivot(t("film_ratings"), t("raters"), t("films")),
                        R.MOVIE_AGE_PIVOT_SQL),
    "movie_gender_means": (lambda t: R.movie_gender_means(t("film_ratings"), t("raters")), R.MOVIE_GENDER_MEANS_SQL),
    "movie_age_group_means": (lambda t: R.movie_age_group_means(t("film_ratings"), t("raters")),
                              R.MOVIE_AGE_GROUP_MEANS_SQL),
    "occupation_rating_stats": (lambda t: R.occupation_rating_stats(t("film_ratings"), t("raters"),
                                                                    t("occupation_codes")),
                                R.OCCUPATION_RATING_STATS_SQL),
    "yearly_rating_stats": (lambda t: R.yearly_rating_stats(t("film_ratings")), R.YEARLY_RATING_STATS_SQL),
    "yearly_rating_stats_local": (lambda t: R.yearly_rating_stats_local(t("film_ratings")),
                                  R.YEARLY_RATING_STATS_LOCAL_SQL),
    "rating_count_distribution": (lambda t: R.rating_count_distribution(t("film_ratings")),
                                  R.RATING_COUNT_DISTRIBUTION_SQL),
    "rater_activity_bands": (lambda t: R.rater_activity_bands(t("film_ratings")),
                             R.RATER_ACTIVITY_BANDS_SQL),
    "genre_yearly_stats": (lambda t: R.genre_yearly_stats(t("film_ratings"), t("films")),
                           R.GENRE_YEARLY_STATS_SQL),
    "film_rating_dispersion": (lambda t: R.film_rating_dispersion(t("film_ratings"), t("films")),
                               R.FILM_RATING_DISPERSION_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    from conftest import data_root

    folder = str(data_root() / folder_name)
    build, sql = CASES[name]
    assert_same_bag(build(lambda n: table(spark, folder, n)), folder, sql)


def test_counts_sum_to_rows(spark, sf001):
    ratings = table(spark, sf001, "film_ratings")
    films = table(spark, sf001, "films")
    counted = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()).count()
    assert R.movie_rating_stats(ratings, films).agg(F.sum("n_ratings")).first()[0] == counted
    dated = ratings.where(F.col("ts").isNotNull() & F.col("rating").isNotNull()).count()
    assert R.yearly_rating_stats(ratings).agg(F.sum("n_ratings")).first()[0] == dated


def test_results_do_not_depend_on_session_zone(spark, sf001):
    ratings = table(spark, sf001, "film_ratings")
    before = sorted(map(tuple, R.yearly_rating_stats(ratings).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = sorted(map(tuple, R.yearly_rating_stats(ratings).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


# ---------------------------------------------------------------------------
# Edge cases on rows built here


def _films(spark, rows):
    return spark.createDataFrame(rows, FILM)


def test_latest_listing_wins_and_shared_titles_stay_apart(spark):
    films = _films(spark, [(1, "Old", "Drama", 1), (1, "New", "Comedy", 5), (2, "Same", "Drama", 2),
                           (3, "Same", "Drama", 3)])
    ratings = spark.createDataFrame([(1, 1, 4.0, 0, 1), (1, 2, 2.0, 0, 1), (2, 3, 4.0, 0, 1),
                                     (9, 42, 3.0, 0, 1), (9, 42, 5.0, 0, 1), (None, 2, 3.0, None, 2)], RATING)
    got = {r["movie_id"]: (r["title"], r["avg_rating"], r["n_ratings"])
           for r in R.movie_rating_stats(ratings, films).collect()}
    assert got == {1: ("New", 4.0, 1), 2: ("Same", 2.5, 2), 3: ("Same", 4.0, 1), 42: ("Unknown Movie", 4.0, 2)}


def test_gender_pivot_merges_titles_and_fills_zero(spark):
    films = _films(spark, [(1, "Twin", None, 1), (2, "Twin", None, 2), (3, "Only U", None, 3)])
    raters = spark.createDataFrame([(10, "M", 30, 1, None, 1), (11, "U", 30, 1, None, 2),
                                    (12, "f", 30, 1, None, 3)], RATER)
    ratings = spark.createDataFrame([(10, 1, 2.0, 0, 1), (10, 2, 4.0, 0, 1), (11, 3, 5.0, 0, 1),
                                     (12, 3, 1.0, 0, 1)], RATING)
    got = {r["title"]: (r["male_avg"], r["female_avg"]) for r in R.movie_gender_pivot(ratings, raters, films).collect()}
    assert got == {"Twin": (3.0, 0.0), "Only U": (0.0, 0.0)}
    means = {(r["movie_id"], r["gender"]) for r in R.movie_gender_means(ratings, raters).collect()}
    assert (3, "U") in means and (3, "f") in means


def test_age_bands_are_upper_inclusive(spark):
    ages = [18, 19, 30, 31, 35, 36, 50, 51, None]
    raters = spark.createDataFrame([(i, "M", a, 1, None, i) for i, a in enumerate(ages)], RATER)
    got = {r["age"]: (r["age_band"], r["age_group"]) for r in R.rater_age_bands(raters).collect()}
    assert [got[a][0] for a in ages[:-1]] == ["0-18", "18-35", "18-35", "18-35", "18-35", "35-50", "35-50", "50+"]
    assert [got[a][1] for a in ages[:-1]] == ["Teen", "Young Adult", "Young Adult", "Adult", "Adult", "Adult",
                                              "Adult", "Senior"]
    assert got[None] == (None, None)


def test_age_pivot_leaves_empty_bands_null(spark):
    films = _films(spark, [(1, "A", None, 1)])
    raters = spark.createDataFrame([(1, "M", 18, 1, None, 1), (2, "M", None, 1, None, 2)], RATER)
    ratings = spark.createDataFrame([(1, 1, 3.0, 0, 1), (2, 1, 5.0, 0, 1)], RATING)
    row = R.movie_age_pivot(ratings, raters, films).collect()
    assert [tuple(r) for r in row] == [("A", 3.0, None, None, None)]


def test_best_movie_tie_goes_to_lowest_id_and_needs_positive_mean(spark):
    films = _films(spark, [(1, "One", None, 1), (3, "Three", None, 2), (9, "Nine", None, 3)])
    rows = [(u, 3, 4.0, 0, 1) for u in range(5)] + [(u, 9, 4.0, 0, 1) for u in range(5)]
    rows += [(u, 1, 5.0, 0, 1) for u in range(4)]
    ratings = spark.createDataFrame(rows, RATING)
    best = R.best_movie_min5(ratings, films).collect()[0]
    assert (best["found"], best["movie_id"], best["title"], best["n_ratings"]) == (True, 3, "Three", 5)
    none = R.best_movie_min50(ratings, films).collect()[0]
    assert tuple(none) == (False, None, None, None, None)
    zero = spark.createDataFrame([(u, 1, 0.0, 0, 1) for u in range(5)], RATING)
    assert R.best_movie_min5(zero, films).collect()[0]["found"] is False


def test_unknown_reported_film_fails_only_when_reported(spark):
    films = _films(spark, [(1, "One", None, 1)])
    ratings = spark.createDataFrame([(u, 7, 4.0, 0, 1) for u in range(5)] + [(0, 1, 3.0, 0, 1)], RATING)
    with pytest.raises(Exception, match="has no row"):
        R.movies_min_ratings(ratings, films).collect()
    assert R.movies_min_ratings(ratings, films, min_count=6).collect() == []
    with pytest.raises(Exception, match="has no row"):
        R.best_movie_min50(ratings, films, min_count=5).collect()
    assert R.best_movie_min50(ratings, films, min_count=6).collect()[0]["found"] is False


def test_occupation_without_code_fails(spark):
    raters = spark.createDataFrame([(1, "M", 30, 5, None, 1), (1, "M", 30, 6, None, 2)], RATER)
    codes = spark.createDataFrame([(5, "x", 1)], CODE)
    ratings = spark.createDataFrame([(1, 1, 4.0, 0, 1)], RATING)
    with pytest.raises(Exception, match="has no row"):
        R.occupation_rating_stats(ratings, raters, codes).collect()
    codes2 = spark.createDataFrame([(5, "x", 1), (6, "y", 2), (6, "y2", 3)], CODE)
    got = {r["occupation_id"]: (r["occupation"], r["n_ratings"])
           for r in R.occupation_rating_stats(ratings, raters, codes2).collect()}
    assert got == {5: ("x", 1), 6: ("y2", 1)}


def test_genre_splitting_conventions(spark):
    films = _films(spark, [(1, "A", " Drama | Comedy|Drama|", 1), (2, "B", "", 2), (3, "C", None, 3),
                           (4, "D", "x|| y", 4), (4, "D", "drama", 0)])
    ratings = spark.createDataFrame([(1, 1, 4.0, 0, 1), (1, 2, 2.0, 0, 1), (1, 3, 2.0, 0, 1),
                                     (1, 4, 1.0, 0, 1)], RATING)
    stats = {r["genre"]: (r["avg_rating"], r["n_ratings"]) for r in R.genre_rating_stats(ratings, films).collect()}
    assert stats == {"Drama": (4.0, 2), "Comedy": (4.0, 1), "x": (1.0, 1), "": (1.0, 1), "y": (1.0, 1)}
    means = {r["genre"]: r["avg_rating"] for r in R.genre_mean_rating(ratings, films).collect()}
    assert means == {" Drama ": 4.0, " Comedy": 4.0, "Drama": 4.0, "": (4.0 + 2.0 + 1.0) / 3, "x": 1.0,
                     " y": 1.0, "drama": 1.0}


def test_year_in_named_zone(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1577836800, 1)], RATING)
    assert R.yearly_rating_stats(ratings).collect()[0]["year"] == 2020
    assert R.yearly_rating_stats_local(ratings, "America/New_York").collect()[0]["year"] == 2019


def test_unlisted_and_relisted_films_across_analyses(spark):
    films = _films(spark, [(1, "Old", "Drama", 1), (1, "New", "Drama|Comedy", 2)])
    raters = spark.createDataFrame([(10, "M", 30, 1, None, 1)], RATER)
    rows = [(10, 7, 4.0, 0, 1)] * 5 + [(10, 1, 2.0, 0, 1)]
    ratings = spark.createDataFrame(rows, RATING)
    stats = {r["movie_id"]: r["title"] for r in R.movie_rating_stats(ratings, films).collect()}
    assert stats == {7: "Unknown Movie", 1: "New"}
    assert {r["genre"] for r in R.genre_rating_stats(ratings, films).collect()} == {"Drama", "Comedy"}
    assert [r["title"] for r in R.movie_gender_pivot(ratings, raters, films).collect()] == ["New"]
    assert [r["title"] for r in R.movie_age_pivot(ratings, raters, films).collect()] == ["New"]
    with pytest.raises(Exception, match="has no row"):
        R.movies_min_ratings(ratings, films).collect()
    assert {r["movie_id"] for r in R.movie_gender_means(ratings, raters).collect()} == {1, 7}
    # Every listing line joins: film 1 is listed twice, so its rating counts twice.
    means = {r["genre"]: r["avg_rating"] for r in R.genre_mean_rating(ratings, films).collect()}
    assert means == {"Drama": 2.0, "Comedy": 2.0}
    facts = R.rating_genre_facts(ratings, films).collect()
    assert sorted(r["genre"] for r in facts) == ["Comedy", "Drama"]


def test_activity_bands_split_at_lower_bounds_and_weigh_raters_equally(spark):
    # user 1: 19 ratings of 1.0; user 2: exactly 20 ratings of 5.0; user 3: 20 ratings of
    # 3.0 with repeated rows; a null user and a null rating are left out.
    rows = [(1, m, 1.0, 0, 1) for m in range(19)]
    rows += [(2, m, 5.0, 0, 1) for m in range(20)]
    rows += [(3, 7, 3.0, 0, 1)] * 20
    rows += [(None, 1, 4.0, 0, 1), (1, 99, None, 0, 1)]
    got = {r["band"]: tuple(r)[1:] for r in R.rater_activity_bands(spark.createDataFrame(rows, RATING)).collect()}
    assert got == {"1-19": (1, 1, 19, 1.0, 1.0), "20-49": (20, 2, 40, 4.0, 4.0)}
    heavy = [(9, m % 5, 2.0, 0, 1) for m in range(1000)] + [(8, 1, 4.0, 0, 1)]
    got = {r["band"]: (r["n_raters"], r["avg_rating"]) for r in
           R.rater_activity_bands(spark.createDataFrame(heavy, RATING)).collect()}
    assert got == {"1000+": (1, 2.0), "1-19": (1, 4.0)}


def test_genre_yearly_stats_use_current_genres_and_utc_years(spark):
    films = _films(spark, [(1, "A", "Horror", 1), (1, "A", "Drama| Comedy||", 2), (2, "B", None, 3)])
    end_2000 = 978307199  # 2000-12-31 23:59:59 UTC
    ratings = spark.createDataFrame([(1, 1, 4.0, end_2000, 1), (2, 1, 2.0, end_2000 + 1, 1),
                                     (3, 1, 5.0, None, 1), (4, 2, 3.0, 0, 1), (5, 7, 1.0, 0, 1)], RATING)
    got = {(r["genre"], r["year"]): (r["avg_rating"], r["n_ratings"])
           for r in R.genre_yearly_stats(ratings, films).collect()}
    assert got == {("Drama", 2000): (4.0, 1), ("Comedy", 2000): (4.0, 1),
                   ("Drama", 2001): (2.0, 1), ("Comedy", 2001): (2.0, 1)}


def test_dispersion_marks_polarising_films(spark):
    films = _films(spark, [(1, "Split", None, 1), (2, "Calm", None, 2)])
    rows = [(u, 1, 1.0, 0, 1) for u in range(2)] + [(u, 1, 5.0, 0, 1) for u in range(2)]
    rows += [(u, 2, 3.0, 0, 1) for u in range(4)] + [(9, 3, 4.0, 0, 1), (9, 2, None, 0, 1)]
    got = {r["movie_id"]: tuple(r)[1:] for r in
           R.film_rating_dispersion(spark.createDataFrame(rows, RATING), films).collect()}
    assert got[1][:3] == ("Split", 4, 3.0) and abs(got[1][3] - (16 / 3) ** 0.5) < 1e-12
    assert got[1][4:] == (0.5, 0.5)
    assert got[2] == ("Calm", 4, 3.0, 0.0, 0.0, 0.0)
    assert got[3] == ("Unknown Movie", 1, 4.0, None, 0.0, 1.0)
