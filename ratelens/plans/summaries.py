"""Yearly summaries of films and genres that answer any span of years.

Medians and numbers of different raters cannot be added up from year to year. Sketches can: a
small summary is stored for every film or genre and year, and those of any years merge to
the summary of them all, without reading a rating again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.calendar import epoch_year
from ratelens.plans.ratings import rating_genre_facts

#: Size of a quantile sketch: ranks are off by about 0.3 % of the ratings.
RANKS = 800
#: Size (as a power of two) of a distinct-count sketch: counts are off by about 0.8 %.
REGISTERS = 14


def yearly_summaries(ratings: DataFrame, films: DataFrame, summary: Column) -> DataFrame:
    """``movie_id, genre, year, summary, n_ratings``: one row per film (genre null) and per genre
    (movie_id null) for each year (UTC) with dated ratings."""
    dated = ratings.where("movie_id is not null and rating is not null and ts is not null")
    columns = ["user_id", "rating", epoch_year(F.col("ts")).alias("year")]
    of_films = dated.select("movie_id", F.lit(None).cast("string").alias("genre"), *columns)
    of_genres = rating_genre_facts(dated, films).select(F.lit(None).cast("bigint").alias("movie_id"), "genre", *columns)
    return of_films.unionByName(of_genres).groupBy("movie_id", "genre", "year").agg(
        summary.alias("summary"), F.count(F.lit(1)).alias("n_ratings"))


def over_years(summaries: DataFrame, merged: Column, first: int | None = None, last: int | None = None) -> DataFrame:
    """One row per film or genre for the years ``first`` to ``last`` together (all, if not given)."""
    year = F.col("year")
    of_span = summaries.where((year >= first if first is not None else F.lit(True)) & (year <= last if last is not None else F.lit(True)))
    return of_span.groupBy("movie_id", "genre").agg(merged.alias("summary"), F.sum("n_ratings").alias("n_ratings"))


def rating_summaries(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Yearly summaries of how ratings are spread."""
    return yearly_summaries(ratings, films, F.kll_sketch_agg_double("rating", RANKS))


def ratings_over_years(summaries: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    return over_years(summaries, F.kll_merge_agg_double("summary", RANKS), first, last)


def quartiles(summaries: DataFrame) -> DataFrame:
    """``summaries`` with ``q1, median, q3`` in place of the summary."""
    at = [F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return summaries.select(*[c for c in summaries.columns if c != "summary"], *at)


def audience_summaries(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Yearly summaries of which raters were reached."""
    return yearly_summaries(ratings.where("user_id is not null"), films, F.hll_sketch_agg("user_id", REGISTERS))


def audience_over_years(summaries: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    return over_years(summaries, F.hll_union_agg("summary"), first, last)


def raters(summaries: DataFrame) -> DataFrame:
    """``summaries`` with the number of different ``raters`` in place of the summary."""
    return summaries.select(*[c for c in summaries.columns if c != "summary"], F.hll_sketch_estimate("summary").cast("double").alias("raters"))
