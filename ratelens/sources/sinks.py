"""Text and table sinks.

Every writer uses Spark's default save mode, so writing to a folder that already exists
fails before anything is written. Report lines are written in order: a global sort
range-partitions the rows, so part files follow each other in order and each is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.functions.parsing import empty_to_null, split_keep_all
from ratelens.functions.text import tsv_line
from ratelens.session import work_folder


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_ordered_lines(df: DataFrame, line: Column | str, order: Sequence[Column], path: str) -> None:
    """Write one text line per row, ordered by ``order``, to a new folder."""
    line_col = F.col(line) if isinstance(line, str) else line
    df.orderBy(*order).select(line_col.alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row (a bag) to a new folder."""
    line_col = F.col(line) if isinstance(line, str) else line
    df.select(line_col.alias("value")).write.mode("errorifexists").text(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_named_lines(df: DataFrame, names: Sequence[str], path: str) -> None:
    """Write the column ``line`` of ``df`` to one folder per name below ``path``, by its column
    ``output``. A name without rows gets an empty folder. Nothing is written if one of the
    folders exists. The rows are computed once."""
    spark = df.sparkSession
    taken = [name for name in names if _exists(spark, f"{path}/{name}")]
    if taken:
        raise FileExistsError(f"{path} already holds {', '.join(taken)}")
    staged = work_folder(spark, "named-lines")
    df.select("output", "line").write.parquet(staged)
    rows = spark.read.schema("output string, line string").parquet(staged)
    for name in names:
        write_lines(rows.where(F.col("output") == name), "line", f"{path}/{name}")


def write_tsv(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Headerless, unquoted tab-separated lines: null as an empty field, tabs and line
    breaks inside a value written as spaces."""
    write_lines(df.select(tsv_line(*[F.col(c) for c in columns]).alias("_line")), "_line", path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every file of a tab-separated folder into ``schema``: an empty field is null
    and each field is cast to its declared type (unreadable numbers become null)."""
    parts = spark.read.text(path).select(split_keep_all(F.col("value"), "\t").alias("_f"))
    return parts.select(*[empty_to_null(F.get(F.col("_f"), i)).try_cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])
