"""Ingest jobs: parse delimited lines into typed tables, with a quarantine for the lines
a lenient reader cannot use and a hard failure for the strict ones.

Input is a DataFrame of lines with their position (``file``, ``line_no``, ``line``), as
produced by :func:`ratelens.sources.lines.read_lines` plus ``number_lines`` or by an
upstream system that already numbers lines. The ``*_rows`` functions are lazy; the
``ingest_*`` functions write to the paths they are given.

A lenient ingest reads and parses its input once and writes rows and quarantine together
as one table partitioned by kind. A strict ingest first runs one small aggregate that
finds the first bad line, so a bad input writes nothing at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.checks import assert_none
from ratelens.sources.parsers import (parse_movies_lenient, parse_occupations_strict,
                                      parse_ratings_lenient, parse_ratings_strict, parse_reviews,
                                      parse_stopwords, parse_users_lenient)
from ratelens.sources.sinks import write_table

RATING_ROW_COLUMNS = ["file", "line_no", "user_id", "movie_id", "rating", "ts"]
MOVIE_ROW_COLUMNS = ["line_no", "movie_id", "title", "genres"]
USER_ROW_COLUMNS = ["line_no", "user_id", "gender", "age", "occupation_id", "zip"]
OCCUPATION_ROW_COLUMNS = ["line_no", "occupation_id", "occupation"]
REVIEW_ROW_COLUMNS = ["line_no", "id", "sentence", "category", "aspect", "sentiment"]
STOPWORD_ROW_COLUMNS = ["line_no", "sw"]
RATING_BAD_COLUMNS = ["file", "line_no", "line"]
LISTING_BAD_COLUMNS = ["line_no", "line"]
ROWS, QUARANTINE = "rows", "quarantine"
#: Types of all columns that an ingested table can have.
COLUMN_TYPES = {"file": "string", "line_no": "bigint", "line": "string", "user_id": "bigint", "movie_id": "bigint",
                "rating": "double", "ts": "bigint", "title": "string", "genres": "string", "gender": "string",
                "age": "int", "occupation_id": "int", "zip": "string"}


def _split(parsed: DataFrame, row_cols: list[str], bad_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    rows = parsed.where(F.col("ok")).select(*row_cols)
    bad = parsed.where(~F.col("ok") & ~F.col("blank")).select(*bad_cols)
    return rows, bad


def rating_rows_lenient(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rating rows, quarantined lines ``file, line_no, line``); blank lines go nowhere."""
    return _split(parse_ratings_lenient(lines), RATING_ROW_COLUMNS, RATING_BAD_COLUMNS)


def movie_rows_lenient(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed film rows, quarantined lines ``line_no, line``)."""
    return _split(parse_movies_lenient(lines), MOVIE_ROW_COLUMNS, LISTING_BAD_COLUMNS)


def user_rows_lenient(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rater rows, quarantined lines ``line_no, line``)."""
    return _split(parse_users_lenient(lines), USER_ROW_COLUMNS, LISTING_BAD_COLUMNS)


def rating_rows_strict(lines: DataFrame) -> DataFrame:
    """Typed rating rows; evaluating a bad line fails the query (see :func:`ingest_strict`)."""
    return parse_ratings_strict(lines)


def review_rows(lines: DataFrame) -> DataFrame:
    """Typed review rows, one per non-blank line, unreadable fields null."""
    return parse_reviews(lines).select(*REVIEW_ROW_COLUMNS)


def stopword_rows(lines: DataFrame) -> DataFrame:
    """One stop-word row per line, as it is."""
    return parse_stopwords(lines).select(*STOPWORD_ROW_COLUMNS)


def rows_and_quarantine(parsed: DataFrame, row_cols: list[str], bad_cols: list[str]) -> DataFrame:
    """The usable rows and the quarantined lines of one lenient parse, told apart by ``kind``.
    Columns that do not belong to a kind are null there; blank lines are left out."""
    kind = F.when(F.col("ok"), F.lit(ROWS)).when(~F.col("blank"), F.lit(QUARANTINE))
    tagged = parsed.withColumn("kind", kind).where(F.col("kind").isNotNull())
    cols = []
    for c in dict.fromkeys(row_cols + bad_cols):
        if c in row_cols and c in bad_cols:
            cols.append(F.col(c))
        else:
            owner = ROWS if c in row_cols else QUARANTINE
            cols.append(F.when(F.col("kind") == owner, F.col(c)).alias(c))
    return tagged.select(*cols, "kind")


def ingest_lenient(parsed: DataFrame, row_cols: list[str], bad_cols: list[str], path: str) -> None:
    """Write the rows and the quarantine of one lenient parse in a single pass.

    Both go to one table partitioned by ``kind`` (``kind=rows`` and ``kind=quarantine``):
    each input split is parsed once and no intermediate copy is kept. Read each part with
    :func:`read_ingested`.
    """
    rows_and_quarantine(parsed, row_cols, bad_cols).write.mode("errorifexists").partitionBy("kind").parquet(path)


def read_ingested(spark, path: str, kind: str, columns: list[str]) -> DataFrame:
    """The typed rows (``kind="rows"``) or quarantined lines (``kind="quarantine"``) of a
    lenient ingest; partition pruning reads only that part. Input without a single such line
    gives an empty table."""
    schema = ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in columns) + ", kind string"
    return spark.read.schema(schema).parquet(path).where(F.col("kind") == kind).select(*columns)


def ingest_ratings_lenient(lines: DataFrame, path: str) -> None:
    ingest_lenient(parse_ratings_lenient(lines), RATING_ROW_COLUMNS, RATING_BAD_COLUMNS, path)


def ingest_movies_lenient(lines: DataFrame, path: str) -> None:
    ingest_lenient(parse_movies_lenient(lines), MOVIE_ROW_COLUMNS, LISTING_BAD_COLUMNS, path)


def ingest_users_lenient(lines: DataFrame, path: str) -> None:
    ingest_lenient(parse_users_lenient(lines), USER_ROW_COLUMNS, LISTING_BAD_COLUMNS, path)


def ingest_reviews(lines: DataFrame, rows_path: str) -> None:
    """Write review rows read into the declared five-field schema."""
    write_table(review_rows(lines), rows_path)


def ingest_stopwords(lines: DataFrame, rows_path: str) -> None:
    write_table(stopword_rows(lines), rows_path)


def ingest_strict(parsed: DataFrame, row_cols: list[str], rows_path: str, what: str) -> None:
    """Fail on the first line that is not ``ok`` (nothing is written), else write the rows."""
    where = F.struct(*[F.col(c) for c in ("file", "line_no") if c in parsed.columns])
    assert_none(parsed, ~F.col("ok"), where, f"unreadable {what} line")
    write_table(parsed.select(*row_cols), rows_path)


def ingest_ratings_strict(lines: DataFrame, rows_path: str) -> None:
    ingest_strict(parse_ratings_strict(lines), RATING_ROW_COLUMNS, rows_path, "rating")


def ingest_occupations_strict(lines: DataFrame, rows_path: str) -> None:
    ingest_strict(parse_occupations_strict(lines), OCCUPATION_ROW_COLUMNS, rows_path, "occupation")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a ``raw_lines(file, line_no, line)`` table

# Lenient fields: final CR dropped, trailing empty fields dropped, trimmed of U+0000-U+0020.
LENIENT_FIELDS_SQL = r"""list_transform(
    string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ','),
    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"""
# Strict fields: final CR dropped, every field kept.
STRICT_FIELDS_SQL = r"string_split(regexp_replace(line, '\r$', ''), ',')"
_SPACE = r"'^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$'"


def int_sql(x: str, bits: int = 64) -> str:
    kind = "BIGINT" if bits == 64 else "INTEGER"
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {kind}) END"


def dec_sql(x: str) -> str:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS DOUBLE) END"


def trimmed_sql(i: int) -> str:
    return f"regexp_replace(f[{i}], {_SPACE}, '', 'g')"


INGEST_RATING_LINES_LENIENT_SQL = f"""
SELECT file, line_no, {int_sql('f[1]')} AS user_id, {int_sql('f[2]')} AS movie_id,
       {dec_sql('f[3]')} AS rating, {int_sql('f[4]')} AS ts
FROM (SELECT file, line_no, {LENIENT_FIELDS_SQL} AS f FROM raw_lines
      WHERE file IN ('a/ratings_1.txt', 'a/ratings_2.txt'))
WHERE len(f) >= 3 AND {int_sql('f[2]')} IS NOT NULL AND {dec_sql('f[3]')} IS NOT NULL"""

INGEST_RATING_LINES_STRICT_SQL = f"""
SELECT file, line_no, {int_sql(trimmed_sql(1))} AS user_id, {int_sql(trimmed_sql(2))} AS movie_id,
       {dec_sql(trimmed_sql(3))} AS rating, {int_sql(trimmed_sql(4))} AS ts
FROM (SELECT file, line_no, {STRICT_FIELDS_SQL} AS f FROM raw_lines
      WHERE file IN ('b/ratings_1.txt', 'b/ratings_2.txt'))"""

INGEST_MOVIE_LINES_SQL = f"""
SELECT line_no, {int_sql('f[1]')} AS movie_id, f[2] AS title, f[3] AS genres
FROM (SELECT line_no, {LENIENT_FIELDS_SQL} AS f FROM raw_lines WHERE file = 'a/movies.txt')
WHERE len(f) >= 2 AND {int_sql('f[1]')} IS NOT NULL"""

INGEST_USER_LINES_SQL = f"""
SELECT line_no, {int_sql('f[1]')} AS user_id, f[2] AS gender, {int_sql('f[3]', 32)} AS age,
       {int_sql('f[4]', 32)} AS occupation_id, f[5] AS zip
FROM (SELECT line_no, {LENIENT_FIELDS_SQL} AS f FROM raw_lines WHERE file = 'a/users.txt')
WHERE len(f) >= 2 AND {int_sql('f[1]')} IS NOT NULL"""

INGEST_OCCUPATION_LINES_SQL = f"""
SELECT line_no, {int_sql(trimmed_sql(1), 32)} AS occupation_id, f[2] AS occupation
FROM (SELECT line_no, {STRICT_FIELDS_SQL} AS f FROM raw_lines WHERE file = 'b/occupation.txt')"""

INGEST_REVIEW_LINES_SQL = f"""
SELECT line_no, {int_sql('f[1]')} AS id, nullif(f[2], '') AS sentence, nullif(f[3], '') AS category,
       nullif(f[4], '') AS aspect, nullif(f[5], '') AS sentiment
FROM (SELECT line_no, string_split(line, ';') AS f FROM raw_lines
      WHERE file = 'reviews.csv' AND regexp_matches(line, '[^\\x00-\\x20]'))"""

INGEST_STOPWORD_LINES_SQL = """
SELECT line_no, split_part(line, chr(9), 1) AS sw FROM raw_lines WHERE file = 'stopwords.txt'"""
