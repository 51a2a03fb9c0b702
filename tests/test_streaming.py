"""Streams and incremental merges: results after stops, restarts and re-applied batches
equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ratelens.plans import ratings as R
from ratelens.plans import reviews as V
from ratelens.sources import ingest as I
from ratelens.streaming import batches
from ratelens.streaming.ingest import start_rating_line_ingest

LINES = "file STRING, line_no BIGINT, line STRING"
RATING = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, shard INT"
REVIEW = "id BIGINT, sentence STRING, category STRING, aspect STRING, sentiment STRING"


def _base():
    return tempfile.mkdtemp(prefix="ratelens-stream-")


def test_line_ingest_exactly_once_across_restarts(spark):
    base = _base()
    # Made-up rating lines, including a deliberately unreadable one and a blank one.
    texts = ["1, 2, 4.0, 9\r", "bad line\r", "", "3, 4, 2.5\r", "5, x, 1.0, 1\r", "6, 7, 3.0, 2\r"]
    lines = spark.createDataFrame([("r.txt", i + 1, t) for i, t in enumerate(texts)], LINES)
    for i, (lo, hi) in enumerate([(1, 2), (3, 4), (5, 6)]):
        lines.where(F.col("line_no").between(lo, hi)).write.parquet(f"{base}/landing/c{i}")
        start_rating_line_ingest(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ck").awaitTermination()
    # A run with nothing new must not write anything twice.
    start_rating_line_ingest(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ck").awaitTermination()
    want_rows, want_bad = I.rating_rows_lenient(lines)
    got = sorted(map(tuple, I.read_ingested(spark, f"{base}/table", I.ROWS, I.RATING_ROW_COLUMNS).collect()), key=str)
    assert got == sorted(map(tuple, want_rows.collect()), key=str)
    got_bad = sorted(map(tuple, I.read_ingested(spark, f"{base}/table", I.QUARANTINE, I.RATING_BAD_COLUMNS).collect()), key=str)
    assert got_bad == sorted(map(tuple, want_bad.collect()), key=str)


def test_yearly_stream_equals_batch_with_late_rows(spark):
    base = _base()
    rows = [(1, 1, 4.0, 1577836800, 1), (1, 1, 2.0, 1546300800, 1), (1, 1, 3.0, None, 1),
            (1, 1, 5.0, 1577836800, 2), (1, 1, None, 1577836800, 2), (1, 1, 1.0, 946684800, 2)]
    df = spark.createDataFrame(rows, RATING)
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        spark.createDataFrame(chunk, RATING).write.parquet(f"{base}/landing/c{i}")
        batches.start_yearly_stats(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ck").awaitTermination()
    got = sorted(map(tuple, batches.yearly_stats_table(spark, f"{base}/table").collect()))
    want = sorted(map(tuple, R.yearly_rating_stats(df).select("year", "avg_rating", "n_ratings").collect()))
    assert got == want


def test_word_count_stream_equals_batch(spark):
    base = _base()
    rows = [(1, "a b a", "C", "A", "positive"), (None, "a", "C", "A", "positive"), (2, "the b", "C", "A", "negative")]
    stops = spark.createDataFrame([("the",)], "sw STRING")
    for i, r in enumerate(rows):
        spark.createDataFrame([r], REVIEW).write.parquet(f"{base}/landing/c{i}")
        batches.start_word_counts(spark, f"{base}/landing/*", stops, f"{base}/table", f"{base}/ck").awaitTermination()
    got = sorted(map(tuple, batches.word_counts_table(spark, f"{base}/table").collect()))
    tokens = V.review_tokens(spark.createDataFrame(rows, REVIEW), stops)
    assert got == sorted(map(tuple, V.word_frequencies(tokens).collect()))


def test_film_stats_count_each_batch_once(spark):
    path = os.path.join(_base(), "stats")
    ratings = spark.createDataFrame([(1, 1, 4.0, 0, 1), (2, 1, 2.0, 0, 1), (3, 2, 5.0, 0, 2), (4, 1, 3.0, 0, 2),
                                     (5, None, 3.0, 0, 2)], RATING)
    for shard in (1, 2, 1):
        batches.add_ratings(path, f"s{shard}", ratings.where(F.col("shard") == shard))
    got = {r["movie_id"]: (r["n_ratings"], r["rating_sum"], r["avg_rating"]) for r in batches.movie_stats_table(spark, path).collect()}
    assert got == {1: (3, 9.0, 3.0), 2: (1, 5.0, 5.0)}


def test_film_table_keeps_the_latest_line(spark):
    path = os.path.join(_base(), "films")
    films = spark.createDataFrame([(1, "A", "x", 1), (2, "B", None, 2), (1, "A2", "y", 3)],
                                  "movie_id BIGINT, title STRING, genres STRING, line_no BIGINT")
    batches.add_film_lines(path, "b1", films.where("line_no <= 2"))
    batches.add_film_lines(path, "b2", films.where("line_no > 2"))
    batches.add_film_lines(path, "b1-again", films.where("line_no <= 2"))
    assert sorted(map(tuple, batches.film_table(spark, path).collect())) == [(1, "A2", "y", 3), (2, "B", None, 2)]


def test_a_repeated_micro_batch_changes_nothing(spark):
    base = _base()
    spark.createDataFrame([(1, 1, 4.0, 1577836800, 1), (1, 1, 2.0, 1546300800, 1)], RATING).write.parquet(f"{base}/landing/c0")
    batches.start_yearly_stats(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ck").awaitTermination()
    want = sorted(map(tuple, batches.yearly_stats_table(spark, f"{base}/table").collect()))
    assert want == [(2019, 2.0, 1), (2020, 4.0, 1)]
    # A stream whose progress was lost after the write delivers its first micro-batch again.
    batches.start_yearly_stats(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ck-lost").awaitTermination()
    assert sorted(map(tuple, batches.yearly_stats_table(spark, f"{base}/table").collect())) == want


def test_a_stream_without_rows_gives_an_empty_table(spark):
    base = _base()
    spark.createDataFrame([], RATING).write.parquet(f"{base}/landing/c0")
    spark.createDataFrame([(1, 1, None, None, 1)], RATING).write.parquet(f"{base}/landing/c1")
    batches.start_yearly_stats(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ck").awaitTermination()
    assert batches.yearly_stats_table(spark, f"{base}/table").collect() == []
