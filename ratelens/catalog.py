"""Loading the project's Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table. Only the columns an analysis names are
read (Parquet column pruning), and filters written on these DataFrames reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("film_ratings", "films", "raters", "occupation_codes", "hotel_reviews", "stop_words",
          "raw_lines")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_file_lines(spark: SparkSession, folder: str, *files: str) -> DataFrame:
    """Rows ``file, line_no, line`` of ``raw_lines`` for the named source files."""
    from pyspark.sql import functions as F

    return table(spark, folder, "raw_lines").where(F.col("file").isin(list(files)))
