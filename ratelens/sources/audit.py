"""An audit of rating files before reports are run on them.

The strict reports stop at the first bad line and the lenient ones leave lines out. The audit
names every such line at once, and those that a report would count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.parsing import drop_final_cr, is_blank, parse_long, split_keep_all, trim_control
from ratelens.operators.skew import skew_join
from ratelens.session import written

RATING_FILES = ("ratings_1.txt", "ratings_2.txt")
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

RATING_FILE_AUDIT_SQL = r"""
WITH fields AS (
  SELECT file, line_no, line, split_part(file, '/', 1) AS folder, split_part(file, '/', 2) AS name,
         NOT regexp_matches(line, '[^\x00-\x20]') AS blank,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM raw_lines
  WHERE regexp_matches(file, '^[ab]/(ratings_1|ratings_2|users|movies)\.txt$')
), typed AS (
  SELECT *, CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS id1,
         CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS id2,
         CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS BIGINT) END AS ts,
         coalesce(regexp_matches(f[3], '^[+-]?[0-9]+(\.[0-9]+)?$'), false) AS rated,
         row_number() OVER (PARTITION BY file, line ORDER BY line_no) AS copy
  FROM fields
), ratings AS (SELECT * FROM typed WHERE name LIKE 'ratings%')
SELECT file, line_no, 'blank' AS problem, line FROM ratings WHERE blank
UNION ALL SELECT file, line_no, 'malformed', line FROM ratings
  WHERE NOT blank AND (id1 IS NULL OR id2 IS NULL OR ts IS NULL OR NOT rated)
UNION ALL SELECT file, line_no, 'unknown user', line FROM ratings r WHERE id1 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM typed u WHERE u.name = 'users.txt' AND u.folder = r.folder AND u.id1 = r.id1)
UNION ALL SELECT file, line_no, 'unknown film', line FROM ratings r WHERE id2 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM typed m WHERE m.name = 'movies.txt' AND m.folder = r.folder AND m.id1 = r.id2)
UNION ALL SELECT file, line_no, 'repeated', line FROM ratings WHERE NOT blank AND copy > 1
"""


def _with_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, with the columns of both."""
    return skew_join(rows.where(F.col("key").isNotNull()), keys, "key")


def rating_file_audit(lines: DataFrame) -> DataFrame:
    """``file, line_no, problem, line`` for every problem of every rating line.

    ``lines`` (file, line_no, line) holds the rating files and the ``users.txt`` and
    ``movies.txt`` of their folders. Problems: ``blank``; ``malformed`` (user, film and time must be
    integers, the rating a decimal; more fields are allowed); ``unknown user`` and ``unknown film``
    (no line in the same folder's listing starts with that number); ``repeated`` (an earlier
    line of the file is the same). A line can have several.
    """
    fields = F.transform(split_keep_all(drop_final_cr("line"), ","), trim_control)
    folder, name = F.regexp_extract("file", r"^(.*?)[^/]*$", 1), F.substring_index("file", "/", -1)
    number = lambda i: parse_long(F.get("f", F.lit(i)))
    readable = (F.col("first").isNotNull() & F.col("second").isNotNull() & number(3).isNotNull()
                & F.coalesce(F.get("f", F.lit(2)).rlike(PLAIN_DECIMAL), F.lit(False)))
    # Lines are parsed once; each problem is then found from the few columns it needs.
    parsed = written(lines.select("file", "line_no", "line", folder.alias("folder"), name.alias("name"), fields.alias("f"))
                     .withColumns({"first": number(0), "second": number(1)})
                     .select("file", "line_no", "line", "name", F.concat("folder", F.col("first").cast("string")).alias("first"),
                             F.concat("folder", F.col("second").cast("string")).alias("second"),
                             F.when(is_blank("line"), "blank").when(~readable, "malformed").alias("problem")), "parsed-lines")
    ratings = parsed.where(F.col("name").isin(*RATING_FILES))
    result = lambda rows, problem: rows.select("file", "line_no", F.lit(problem).alias("problem"), "line")
    found = ratings.where("problem is not null").select("file", "line_no", "problem", "line")

    # Ids and texts are reduced to distinct ones first; only those with a problem meet the lines.
    for at, listing, problem in (("first", "users.txt", "unknown user"), ("second", "movies.txt", "unknown film")):
        rows = ratings.select("file", "line_no", "line", F.col(at).alias("key"))
        listed = parsed.where(F.col("name") == listing).select(F.col("first").alias("key"))
        unknown = rows.select("key").distinct().join(listed, "key", "left_anti")
        found = found.unionByName(result(_with_key(rows, unknown), problem))

    rows = ratings.where("problem is null or problem <> 'blank'").select("file", "line_no", "line", F.concat_ws("\n", "file", "line").alias("key"))
    repeated = (rows.groupBy("key").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
                .where("first < last").select("key", "first"))
    return found.unionByName(result(_with_key(rows, repeated).where("line_no > first"), "repeated"))
