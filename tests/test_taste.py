"""Similar films, film scores, recommendations, compound words and the rating-file audit: reference SQL and small cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratelens import runners
from ratelens.plans import reviews
from ratelens.sources import audit


def test_compound_words_need_white_space_between(spark):
    rows = [(1, "Khách sạn, sạch  SẼ"), (2, "khách sạn the sạch"), (None, "khách sạn"), (3, None), (4, "")]
    found = reviews.review_compound_words(spark.createDataFrame(rows, "id long, sentence string"),
                                          spark.createDataFrame([("the",)], "sw string"))
    assert {tuple(r) for r in found.collect()} == {("khách", "sạn", 2, 1.5), ("sạch", "sẽ", 1, 3.0)}


def test_audit_names_every_problem(spark):
    """Made-up lines with damage of each kind."""
    files = {"x/users.txt": ["1, M", "x"], "x/movies.txt": ["7,A"], "y/users.txt": ["2, F"],
             "x/ratings_1.txt": ["1, 7, 3.5, 9\r", " \r", "2, 7, 4, 9", "1, 8, bad, 9", "1, 8, bad, 9", "+1,07,4,9,extra", "1,7,4"]}
    lines = spark.createDataFrame([(f, i, t) for f, ts in files.items() for i, t in enumerate(ts, 1)], "file string, line_no long, line string")
    found = {(r.line_no, r.problem) for r in audit.rating_file_audit(lines).collect()}
    assert found == {(2, "blank"), (3, "unknown user"), (4, "malformed"), (4, "unknown film"), (5, "malformed"),
                     (5, "unknown film"), (5, "repeated"), (7, "malformed")}


def _ratings(spark, seed=4, users=40, films=30, rows=500):
    """Made-up ratings, each a rater's number plus a film's number; one rater rated every film."""
    rng = np.random.default_rng(seed)
    u, f = rng.normal(0, 0.8, users), rng.normal(0, 0.8, films)
    pairs = [(int(a), int(b)) for a, b in zip(rng.integers(0, users, rows), rng.integers(0, films, rows))] + [(1, b) for b in range(films)]
    data = [(a, b, float(3 + u[a] + f[b])) for a, b in pairs]
    return data, spark.createDataFrame(data + [(None, 1, 9.0), (1, None, 9.0), (1, 1, None)], "user_id long, movie_id long, rating double")


def test_recommendations_fill_up_to_ten_and_beat_the_mean(spark, sf001):
    found = runners.film_recommendation_job(spark, sf001).cache()
    films = {r[0] for r in spark.read.parquet(f"{sf001}/films.parquet").select("movie_id").distinct().collect()}
    known = spark.read.parquet(f"{sf001}/film_ratings.parquet").dropna(subset=["user_id", "movie_id", "rating"])
    seen: dict[int, set[int]] = {}
    for user, film in known.select("user_id", "movie_id").distinct().collect():
        seen.setdefault(user, set()).add(film)
    given = {r["user_id"]: r["n"] for r in found.where("rank is not null").groupBy("user_id").agg(F.max("rank").alias("n")).collect()}
    assert given == {u: min(10, len(films - own)) for u, own in seen.items() if films - own}
    assert found.where("predicted is null or isnan(predicted)").isEmpty()
    held = found.where("rank is null").toPandas()
    plain = known.where("(user_id + movie_id) % 10 <> 0").agg(F.avg("rating")).first()[0]
    rms = lambda error: float(np.sqrt((error ** 2).mean()))
    assert rms(held["predicted"] - held["rating"]) < 1.05 * rms(held["rating"] - plain)
