"""File-to-file report jobs on small files written by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratelens.plans import jobs


def _write(root, name, lines, end="\r\n"):
    path = os.path.join(root, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))
    return path


def _read(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="ratelens-jobs-")


def test_movie_rating_report_lines_and_closing_sentence(spark, root):
    # Made-up rating and film lines, some deliberately unreadable.
    r1 = _write(root, "r1.txt", ["1, 10, 4.0, 5", "2, 10, 4.5", "3, 10, bad", "", "9, 11, 2.0, 1"])
    r2 = _write(root, "r2.txt", ["4, 10, 4.0, 5", "5, 12, 3.0, 1"] + [f"{u}, 10, 4.0, 1" for u in range(6, 8)])
    movies = _write(root, "m.txt", ["10,Old Title,Drama", "10,New Title,Drama", "11,Eleven,Comedy", "zz,Broken"])
    out = os.path.join(root, "out")
    jobs.movie_rating_report(spark, [r1, r2], movies, out)
    assert _read(out) == [
        "New Title\tAverageRating: 4.1 (TotalRatings: 5)",
        "Eleven\tAverageRating: 2.0 (TotalRatings: 1)",
        "Unknown Movie\tAverageRating: 3.0 (TotalRatings: 1)",
        "New Title\tis the highest rated movie with an average rating of 4.1 among movies with at least 5 ratings.",
    ]
    with pytest.raises(Exception):
        jobs.movie_rating_report(spark, [r1, r2], movies, out)
    out2 = os.path.join(root, "out2")
    jobs.movie_rating_report(spark, [r1], movies, out2)
    assert _read(out2)[-1] == "No movie found\tNo movie has at least 5 ratings."


def test_age_band_report_prints_na(spark, root):
    # Made-up lines; the last user line has an unreadable age on purpose.
    r = _write(root, "r.txt", ["1, 10, 3.0", "2, 10, 4.0", "3, 10, 5.0"])
    users = _write(root, "u.txt", ["1, M, 35, 1, 00001", "2, F, 51, 1", "3, F, 40", "3, F, x"])
    movies = _write(root, "m.txt", ["10,T,Drama"])
    out = os.path.join(root, "out")
    jobs.age_band_report(spark, [r], users, movies, out)
    assert _read(out) == ["T\t[0-18: NA, 18-35: 3.0, 35-50: 5.0, 50+: 4.0]"]
    out2 = os.path.join(root, "out2")
    jobs.gender_rating_report(spark, [r], users, movies, out2)
    assert _read(out2) == ["T\tMale_Avg: 3.0, Female_Avg: 4.5"]


def test_strict_report_fails_and_writes_nothing(spark, root):
    # A made-up rating file with one deliberately unreadable rating.
    r = _write(root, "r.txt", ["1,10,4.0,0", "2,10,x,0"])
    movies = _write(root, "m.txt", ["10,T,Drama"])
    out = os.path.join(root, "out")
    with pytest.raises(Exception, match="unreadable rating line"):
        jobs.movie_min_ratings_report(spark, [r], movies, out)
    assert not os.path.exists(out)


def test_strict_min_ratings_report(spark, root):
    lines = [f"{u},10,{3.625 if u % 2 else 4.0},0" for u in range(6)] + ["1,11,5.0,0"]
    r = _write(root, "r.txt", lines)
    movies = _write(root, "m.txt", ["10,Ten,Drama", "11,Eleven,Comedy", "10,Ten Again,Drama"])
    out = os.path.join(root, "out")
    jobs.movie_min_ratings_report(spark, [r], movies, out, best_min_count=6)
    assert _read(out) == [
        "Danh sách phim có ít nhất 5 lượt đánh giá:",
        "10, Ten Again, Điểm TB = 3.81, Số lượt = 6",
        "",
        "Phim có điểm trung bình cao nhất (>=6 lượt): Ten Again, Điểm TB = 3.81, Số lượt = 6",
    ]


def test_yearly_report_in_named_zone(spark, root):
    r = _write(root, "r.txt", ["1,10,3.625,1577836800", "1,10,2.0,1577836700"])
    out = os.path.join(root, "utc")
    jobs.yearly_report(spark, [r], out)
    assert _read(out) == ["Năm 2019: Điểm TB = 2.00, Số lượt = 1", "Năm 2020: Điểm TB = 3.62, Số lượt = 1"]
    out2 = os.path.join(root, "ny")
    jobs.yearly_report(spark, [r], out2, tz="America/New_York")
    assert _read(out2) == ["Năm 2019: Điểm TB = 2.81, Số lượt = 2"]


def test_review_jobs_round_trip(spark, root):
    # Made-up review lines for the test.
    reviews = _write(root, "reviews.csv", ["1;Phòng sạch, phòng đẹp;GENERAL;ROOMS;positive",
                                           "x;Phòng bẩn;GENERAL;ROOMS;negative", "", "2;the end;PRICES;HOTEL;positive"],
                     end="\n")
    stops = _write(root, "stop.txt", ["the", "đẹp"], end="\n")
    tokens = os.path.join(root, "tokens")
    jobs.review_token_job(spark, reviews, stops, tokens)
    got = sorted(line for p in os.listdir(tokens) if p.startswith("part-") for line in _read_file(tokens, p))
    assert got == sorted(["1\tphòng\tGENERAL\tROOMS\tpositive", "1\tsạch\tGENERAL\tROOMS\tpositive",
                          "1\tphòng\tGENERAL\tROOMS\tpositive", "\tphòng\tGENERAL\tROOMS\tnegative",
                          "\tbẩn\tGENERAL\tROOMS\tnegative", "2\tend\tPRICES\tHOTEL\tpositive"])
    counts = os.path.join(root, "counts")
    jobs.review_count_job(spark, tokens, reviews, counts, threshold=1)
    assert sorted(_read(os.path.join(counts, "word_top"))) == ["phòng\t2"]
    assert sorted(_read(os.path.join(counts, "category_count"))) == ["GENERAL\t1", "PRICES\t1"]
    top = os.path.join(root, "top")
    jobs.category_top_words_job(spark, reviews, stops, top, k=1)
    assert sorted(_read(top)) == ["GENERAL\tphòng\tGENERAL\t2", "PRICES\tend\tPRICES\t1"]


def _read_file(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read().splitlines()


def test_a_label_without_rows_gets_an_empty_folder(spark, root):
    # Made-up review lines for the test.
    reviews = _write(root, "good.csv", ["1;tốt;GENERAL;HOTEL;positive"], end="\n")
    out = os.path.join(root, "good-tops")
    jobs.aspect_sentiment_top_job(spark, reviews, out)
    assert spark.read.text(os.path.join(out, "neg_top")).count() == 0
    assert spark.read.text(os.path.join(out, "pos_top")).count() == 1


def test_multi_folder_job_refuses_an_existing_output(spark, root):
    # Made-up review lines for the test.
    reviews = _write(root, "reviews.csv", ["1;tốt;GENERAL;HOTEL;positive", "2;bẩn;GENERAL;ROOMS;negative"], end="\n")
    out = os.path.join(root, "tops")
    jobs.aspect_sentiment_top_job(spark, reviews, out)
    assert _read(os.path.join(out, "neg_top")) == ["1\tROOMS\tnegative\t1"]
    assert _read(os.path.join(out, "pos_top")) == ["1\tHOTEL\tpositive\t1"]
    with pytest.raises(Exception):
        jobs.aspect_sentiment_top_job(spark, reviews, out)
