"""Typed parsing of the delimited listings, with three bad-line policies.

Every parser takes a DataFrame with a ``line`` column (plus whatever position columns
the caller carries, such as ``file`` and ``line_no``) and returns it with typed columns
and a boolean ``ok``. The caller chooses the policy:

* lenient: keep ``ok`` rows, send the other non-blank lines to a quarantine;
* strict: fail the job when any line is not ``ok`` (:func:`ratelens.operators.checks.assert_none`);
* nulling (reviews): every non-blank line is kept and unreadable fields become null.

Lenient lines drop a final carriage return and trailing empty fields, and trim every
field of U+0000-U+0020. Strict lines keep their fields as they
are, but a number may carry white space around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratelens.functions.parsing import (drop_final_cr, empty_to_null, field, is_blank,
                                        parse_decimal, parse_int, parse_long, split_drop_trailing,
                                        split_keep_all, trim_control, trim_space)

# Declared schema of a review line: id;sentence;category;aspect;sentiment
REVIEW_SCHEMA = StructType([
    StructField("id", LongType()), StructField("sentence", StringType()),
    StructField("category", StringType()), StructField("aspect", StringType()),
    StructField("sentiment", StringType()),
])

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def lenient_fields(line: Column | str = "line") -> Column:
    """Comma fields of a lenient line: final CR dropped, trailing empties dropped, trimmed."""
    return F.transform(split_drop_trailing(drop_final_cr(line), ","), trim_control)


def strict_fields(line: Column | str = "line") -> Column:
    """Comma fields of a strict line: final CR dropped, every field kept as it is."""
    return split_keep_all(drop_final_cr(line), ",")


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    return lines.withColumn("_f", fields).withColumn("_n", F.size("_f"))


def _f(i: int) -> Column:
    return field(F.col("_f"), i)


def _blank() -> Column:
    return is_blank(drop_final_cr(F.col("line")))


def _finish(df: DataFrame, cols: dict[str, Column], ok: Column) -> DataFrame:
    out = df
    for name, expr in cols.items():
        out = out.withColumn(name, expr)
    return out.withColumn("ok", ok).withColumn("blank", _blank()).drop("_f", "_n")


# ---------------------------------------------------------------------------
# Ratings


def parse_ratings_lenient(lines: DataFrame) -> DataFrame:
    """``user, movie, rating[, ts]`` lines. ``ok`` needs three or more fields, an integer
    film id and a decimal rating; the user id and time become null when unreadable."""
    df = _with_fields(lines, lenient_fields())
    cols = {"user_id": parse_long(_f(0)), "movie_id": parse_long(_f(1)),
            "rating": parse_decimal(_f(2)), "ts": parse_long(_f(3))}
    ok = (F.col("_n") >= 3) & parse_long(_f(1)).isNotNull() & parse_decimal(_f(2)).isNotNull()
    return _finish(df, cols, ok)


def parse_ratings_strict(lines: DataFrame, needs: tuple[str, ...] = tuple(RATING_COLUMNS)) -> DataFrame:
    """``user,movie,rating,ts`` lines. ``ok`` needs every field named in ``needs`` to read
    (white space around a number allowed); fields not needed may be anything."""
    df = _with_fields(lines, strict_fields())
    exprs = {"user_id": parse_long(trim_space(_f(0))), "movie_id": parse_long(trim_space(_f(1))),
             "rating": parse_decimal(trim_space(_f(2))), "ts": parse_long(trim_space(_f(3)))}
    ok = F.lit(True)
    for name in needs:
        ok = ok & exprs[name].isNotNull()
    return _finish(df, exprs, F.coalesce(ok, F.lit(False)))


# ---------------------------------------------------------------------------
# Listings


def parse_movies_lenient(lines: DataFrame) -> DataFrame:
    """``id,title[,genres]`` lines. ``ok`` needs two or more fields and an integer id; a
    comma inside a title cuts it and shifts the rest into genres."""
    df = _with_fields(lines, lenient_fields())
    cols = {"movie_id": parse_long(_f(0)), "title": _f(1), "genres": _f(2)}
    ok = (F.col("_n") >= 2) & parse_long(_f(0)).isNotNull()
    return _finish(df, cols, ok)


def parse_movies_strict(lines: DataFrame, need_genres: bool = False) -> DataFrame:
    """``id,title,genres`` lines, fields as they are. ``ok`` needs an integer id and a
    title field, and a genres field when ``need_genres``."""
    df = _with_fields(lines, strict_fields())
    cols = {"movie_id": parse_long(trim_space(_f(0))), "title": _f(1), "genres": _f(2)}
    ok = parse_long(trim_space(_f(0))).isNotNull() & (F.col("_n") >= (3 if need_genres else 2))
    return _finish(df, cols, ok)


def parse_users_lenient(lines: DataFrame) -> DataFrame:
    """``id, gender, age, occupation, zip`` lines. ``ok`` needs two or more fields and an
    integer id; age and occupation are null unless 32-bit integers."""
    df = _with_fields(lines, lenient_fields())
    cols = {"user_id": parse_long(_f(0)), "gender": _f(1), "age": parse_int(_f(2)),
            "occupation_id": parse_int(_f(3)), "zip": _f(4)}
    ok = (F.col("_n") >= 2) & parse_long(_f(0)).isNotNull()
    return _finish(df, cols, ok)


def parse_users_strict(lines: DataFrame, needs: tuple[str, ...] = ("gender",)) -> DataFrame:
    """``id,gender,age,occupation,zip`` lines. ``ok`` needs an integer id and every field
    named in ``needs`` (gender present; age or occupation an integer)."""
    df = _with_fields(lines, strict_fields())
    cols = {"user_id": parse_long(trim_space(_f(0))), "gender": _f(1),
            "age": parse_int(trim_space(_f(2))), "occupation_id": parse_int(trim_space(_f(3))),
            "zip": _f(4)}
    ok = cols["user_id"].isNotNull()
    for name in needs:
        ok = ok & cols[name].isNotNull()
    return _finish(df, cols, F.coalesce(ok, F.lit(False)))


def parse_occupations_strict(lines: DataFrame) -> DataFrame:
    """``id,name`` lines. ``ok`` needs a 32-bit integer id and a name field (kept as it is)."""
    df = _with_fields(lines, strict_fields())
    cols = {"occupation_id": parse_int(trim_space(_f(0))), "occupation": _f(1)}
    ok = cols["occupation_id"].isNotNull() & (F.col("_n") >= 2)
    return _finish(df, cols, F.coalesce(ok, F.lit(False)))


# ---------------------------------------------------------------------------
# Reviews and stop words


def parse_reviews(lines: DataFrame) -> DataFrame:
    """``id;sentence;category;aspect;sentiment`` lines with no quoting, read into
    :data:`REVIEW_SCHEMA`. Blank lines are skipped; missing or empty fields are null, extra
    fields ignored, and the id is null unless a 64-bit integer. Text is kept as it is."""
    kept = lines.where(~is_blank(F.col("line")))
    df = kept.withColumn("_f", split_keep_all(F.col("line"), ";"))
    cols = {f.name: empty_to_null(_f(i)) for i, f in enumerate(REVIEW_SCHEMA.fields)}
    cols["id"] = parse_long(_f(0))
    out = df
    for name, expr in cols.items():
        out = out.withColumn(name, expr.cast(REVIEW_SCHEMA[name].dataType))
    return out.drop("_f")


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """One entry per line: the text up to the first tab, without trimming or case folding."""
    return lines.withColumn("sw", F.substring_index(F.col("line"), "\t", 1))

