"""Line parsers, text readers and sinks, and report number formats."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratelens.functions.formats import fixed2_text, float_text
from ratelens.operators.checks import BadInputError
from ratelens.sources import ingest as I
from ratelens.sources.lines import number_lines, read_lines
from ratelens.sources.parsers import (parse_movies_lenient, parse_ratings_lenient, parse_ratings_strict,
                                      parse_reviews, parse_stopwords)
from ratelens.sources.sinks import read_tsv, write_tsv
from ratelens.plans.jobs import TOKEN_SCHEMA

# Rating lines made up for the tests, with every kind of damage the lenient reader must survive.
DIRTY_RATING_LINES = ["1, 2, 4.0, 9\r", "1,2,3.5\r", "1,2,3.0,bad\r", "1,x,3.0,9\r", "1,2,2.0,9,extra\r", "",
                      "1,2\r", "\t1 ,\t2, 3.0 , 7,\r", ", 3, 2.5, 10\r", "1, 3, NaN, 1\r", "1, 3, 4,5\r",
                      "1, 99999999999999999999, 1.0, 1\r", "+4, -3, .5, 12\r", "   \r"]


def _lines(spark, texts, file="f.txt"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)],
                                 "file STRING, line_no BIGINT, line STRING")


def test_lenient_rating_lines(spark):
    rows, bad = I.rating_rows_lenient(_lines(spark, DIRTY_RATING_LINES))
    got = sorted((r["line_no"], r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in rows.collect())
    assert got == [(1, 1, 2, 4.0, 9), (2, 1, 2, 3.5, None), (3, 1, 2, 3.0, None), (5, 1, 2, 2.0, 9),
                   (8, 1, 2, 3.0, 7), (9, None, 3, 2.5, 10), (11, 1, 3, 4.0, 5), (13, 4, -3, 0.5, 12)]
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 7, 10, 12]
    movie2 = [r for r in got if r[2] == 2]
    assert sum(r[3] for r in movie2) / len(movie2) == pytest.approx(3.1)


def test_strict_rating_lines_fail_the_job(spark):
    parsed = parse_ratings_strict(_lines(spark, DIRTY_RATING_LINES))
    assert parsed.where(~F.col("ok")).count() > 0
    out = os.path.join(tempfile.mkdtemp(prefix="ratelens-test-"), "rows")
    with pytest.raises(BadInputError):
        I.ingest_ratings_strict(_lines(spark, DIRTY_RATING_LINES), out)
    assert not os.path.exists(out)
    good = _lines(spark, ["1,2,3.5,10\r", " 3 , 4 ,\t2.0 ,11,extra\r"])
    I.ingest_ratings_strict(good, out)
    got = sorted(tuple(r)[2:] for r in spark.read.parquet(out).collect())
    assert got == [(1, 2, 3.5, 10), (3, 4, 2.0, 11)]


def test_movie_line_with_comma_in_title(spark):
    p = parse_movies_lenient(_lines(spark, ["7,Red, Blue (2001),Drama\r", "8,Solo\r", "x,Bad,Drama\r"]))
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in p.where("ok").collect()}
    assert got == {7: ("Red", "Blue (2001)"), 8: ("Solo", None)}


def test_review_lines(spark):
    # Made-up review lines with damaged ids, a stray quote and extra or missing fields.
    lines = _lines(spark, ['x;"hi;C;A;positive', "2;ok", "3;a;C;A;negative;extra", "", "4;;C;;positive"])
    got = sorted((r["line_no"], *tuple(r)[1:]) for r in parse_reviews(lines).select(
        "line_no", "id", "sentence", "category", "aspect", "sentiment").collect())
    assert got == [(1, None, '"hi', "C", "A", "positive"), (2, 2, "ok", None, None, None),
                   (3, 3, "a", "C", "A", "negative"), (5, 4, None, "C", None, "positive")]


def test_stopword_lines_kept_as_they_are(spark):
    got = [r["sw"] for r in parse_stopwords(_lines(spark, ["và ", "it is", "a\tb", "The"])).orderBy("line_no").collect()]
    assert got == ["và ", "it is", "a", "The"]


def test_tsv_round_trip_keeps_nulls_and_layout(spark):
    rows = spark.createDataFrame([(1, "w", None, "a\tb", "x\ny"), (None, "v", "C", "A", "S"), (1, "w", None, "a\tb", "x\ny")],
                                 "id BIGINT, word STRING, category STRING, aspect STRING, sentiment STRING")
    path = os.path.join(tempfile.mkdtemp(prefix="ratelens-test-"), "tokens")
    write_tsv(rows.repartition(3), ["id", "word", "category", "aspect", "sentiment"], path)
    back = Counter(tuple(r) for r in read_tsv(spark, path, TOKEN_SCHEMA).collect())
    assert back == Counter([(1, "w", None, "a b", "x y"), (None, "v", "C", "A", "S"), (1, "w", None, "a b", "x y")])
    with pytest.raises(Exception):
        write_tsv(rows, ["id", "word", "category", "aspect", "sentiment"], path)


def test_reading_files_keeps_line_order(spark):
    root = tempfile.mkdtemp(prefix="ratelens-test-")
    for name, n in (("one.txt", 5), ("two.txt", 3)):
        with open(os.path.join(root, name), "w", newline="") as f:
            f.write("".join(f"{name}:{i}\r\n" for i in range(1, n + 1)))
    lines = read_lines(spark, [os.path.join(root, "one.txt"), os.path.join(root, "two.txt")])
    per_file = {(os.path.basename(r["file"]), r["line_no"], r["line"]) for r in number_lines(lines).collect()}
    assert ("one.txt", 5, "one.txt:5") in per_file and ("two.txt", 1, "two.txt:1") in per_file
    assert all(line.endswith(f":{n}") for _, n, line in per_file)
    overall = sorted((r["line_no"], r["line"]) for r in number_lines(lines, per_file=False).collect())
    assert [n for n, _ in overall] == list(range(1, 9))
    assert overall[5][1] == "two.txt:1"


def test_report_number_formats(spark):
    row = spark.createDataFrame([(25 / 6, 4.0, 3.625, 2.675)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE").select(
        float_text(F.col("a")), float_text(F.col("b")), fixed2_text(F.col("c")), fixed2_text(F.col("d"))).first()
    assert tuple(row) == ("4.1666665", "4.0", "3.62", "2.67")


def test_lenient_parse_handles_tabs_and_control_characters(spark):
    p = parse_ratings_lenient(_lines(spark, ["\x01 5,\t6\x0b, 1.5\r"]))
    assert [(r["user_id"], r["movie_id"], r["rating"]) for r in p.collect()] == [(5, 6, 1.5)]


INGEST_CASES = ["ingest_rating_lines_lenient", "ingest_rating_lines_strict", "ingest_movie_lines", "ingest_user_lines",
                "ingest_occupation_lines", "ingest_review_lines", "ingest_stopword_lines"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", INGEST_CASES)
def test_ingest_matches_reference_sql(spark, name, folder_name):
    from conftest import assert_same_bag, data_root
    from ratelens import runners

    folder = str(data_root() / folder_name)
    assert_same_bag(getattr(runners, name)(spark, folder), folder, getattr(I, name.upper() + "_SQL"))


def test_lenient_ingest_writes_rows_and_quarantine_in_one_table(spark):
    lines = _lines(spark, DIRTY_RATING_LINES)
    path = os.path.join(tempfile.mkdtemp(prefix="ratelens-test-"), "ratings")
    I.ingest_ratings_lenient(lines, path)
    rows = I.read_ingested(spark, path, I.ROWS, I.RATING_ROW_COLUMNS)
    bad = I.read_ingested(spark, path, I.QUARANTINE, I.RATING_BAD_COLUMNS)
    want_rows, want_bad = I.rating_rows_lenient(lines)
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, want_rows.collect()))
    assert Counter(map(tuple, bad.collect())) == Counter(map(tuple, want_bad.collect()))
    assert sorted(r["line"] for r in bad.collect()) == sorted(["1,x,3.0,9\r", "1,2\r", "1, 3, NaN, 1\r",
                                                               "1, 99999999999999999999, 1.0, 1\r"])
    with pytest.raises(Exception):
        I.ingest_ratings_lenient(lines, path)


def test_ingest_of_blank_lines_gives_empty_tables(spark):
    for ingest, rows, bad in ((I.ingest_ratings_lenient, I.RATING_ROW_COLUMNS, I.RATING_BAD_COLUMNS),
                              (I.ingest_movies_lenient, I.MOVIE_ROW_COLUMNS, I.LISTING_BAD_COLUMNS),
                              (I.ingest_users_lenient, I.USER_ROW_COLUMNS, I.LISTING_BAD_COLUMNS)):
        path = os.path.join(tempfile.mkdtemp(prefix="ratelens-test-"), "blank")
        ingest(_lines(spark, ["", "  \r"]), path)
        found = I.read_ingested(spark, path, I.ROWS, rows)
        assert found.columns == rows and found.count() == 0
        assert I.read_ingested(spark, path, I.QUARANTINE, bad).count() == 0


def test_listings_read_leniently_and_strictly(spark):
    from ratelens import building_blocks as B

    # Made-up listing lines, one of them deliberately broken in each lenient file and in the last folder.
    good = {"a/movies.txt": ["1,Red (1990),Drama|War\r", "x,Blue,War\r"], "b/movies.txt": ["1,Red (1990),Drama\r", " 2 ,Blue,War\r"],
            "a/users.txt": ["7, M, 30, 2, 01234\r", "bad\r"], "b/users.txt": ["7,F,30,2,01234\r"], "b/occupation.txt": ["0,other\r", "1,student\r"]}
    want = {B.scan_films_lenient: [(1, "Red (1990)", "Drama|War")], B.scan_films_strict: [(1, "Red (1990)", "Drama"), (2, "Blue", "War")],
            B.scan_dimension: [(7, "M", 30, 2, "01234")], B.scan_raters_strict: [(7, "F", 30, 2, "01234")],
            B.scan_occupations_strict: [(0, "other"), (1, "student")]}

    def folder(files):
        path = tempfile.mkdtemp(prefix="ratelens-test-")
        rows = [(f, i + 1, t) for f, texts in files.items() for i, t in enumerate(texts)]
        spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING").write.parquet(f"{path}/raw_lines.parquet")
        return path

    for scan, rows in want.items():
        assert sorted(map(tuple, scan(spark, folder(good)).collect())) == rows
    broken = folder({f: [*texts, "oops"] for f, texts in good.items()})
    for scan in (B.scan_films_strict, B.scan_raters_strict, B.scan_occupations_strict):
        with pytest.raises(Exception, match="unreadable line b/"):
            scan(spark, broken).collect()
    assert len(B.scan_films_lenient(spark, broken).collect()) == 1


def test_strict_occupation_ingest_fails_on_a_blank_line(spark):
    # Made-up occupation lines; the blank one must fail the whole ingest.
    out = os.path.join(tempfile.mkdtemp(prefix="ratelens-test-"), "codes")
    with pytest.raises(BadInputError):
        I.ingest_occupations_strict(_lines(spark, ["0,other\r", "", "1, student\r"]), out)
    assert not os.path.exists(out)
    I.ingest_occupations_strict(_lines(spark, ["0,other\r", " 1 ,student,extra\r"]), out)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, "other"), (2, 1, "student")]


def test_float_text_sql_matches_spark(spark):
    import duckdb

    from ratelens.functions.formats import float_text_sql

    means = [(s / 2) / n for n in range(1, 300) for s in range(0, 10 * n + 1, 7)] + [0.0, -0.5, 4.1666665]
    df = spark.createDataFrame([(m,) for m in means], "m DOUBLE")
    spark_text = {r["m"]: r["t"] for r in df.select("m", float_text(F.col("m")).alias("t")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE v (m DOUBLE)")
    con.executemany("INSERT INTO v VALUES (?)", [(m,) for m in means])
    duck_text = dict(con.execute(f"SELECT m, {float_text_sql('m')} FROM v").fetchall())
    assert duck_text == spark_text
