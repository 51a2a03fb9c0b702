"""The command line runs jobs and queries in the active session."""

from __future__ import annotations

import os
import tempfile

from ratelens.__main__ import JOBS, QUERIES, main


def test_lists_every_job_and_query():
    assert {"movie_rating_report", "yearly_report", "review_token_job", "category_top_words_job"} <= set(JOBS)
    assert {"movie_rating_stats", "review_tokens", "scan_ratings_lenient", "text_tokenize"} <= set(QUERIES)


def test_runs_a_job_and_a_query(spark, sf0001):
    root = tempfile.mkdtemp(prefix="ratelens-cli-")
    ratings = os.path.join(root, "r.txt")
    with open(ratings, "w", newline="") as f:
        f.write("1,10,3.625,1577836800\r\n")
    out = os.path.join(root, "yearly")
    assert main(["job", "yearly_report", "--rating_paths", ratings, "--out_path", out, "--tz", "UTC"]) == 0
    lines = [line for p in sorted(os.listdir(out)) if p.startswith("part-")
             for line in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    assert lines == ["Năm 2020: Điểm TB = 3.62, Số lượt = 1"]
    stats = os.path.join(root, "stats")
    assert main(["query", "movie_rating_stats", "--tables", sf0001, "--out", stats]) == 0
    assert spark.read.parquet(stats).count() > 0
