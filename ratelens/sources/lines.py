"""Reading delimited text files as lines with their position.

``read_lines`` returns ``file, _block, _seq, line``: the file's path, the start offset of
the file split the line came from, and a per-task sequence number. Ordering by
``(file, _block, _seq)`` is the order of lines in the files, which is all that "the
later line wins" needs; no shuffle is involved.

``number_lines`` turns that into exact 1-based line numbers without sending a file
through one task: it counts lines per split (one small row per split), turns the counts
into offsets, and adds each line's rank inside its split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str], positions: bool = True) -> DataFrame:
    """All lines of the files (or folders) at ``paths`` as one input: ``line`` alone, or
    with ``positions`` also ``file, _block, _seq`` giving each line's place.

    Leave ``positions`` off for inputs whose line order does not matter (rating files):
    once requested, the file metadata and the per-task sequence number are built for
    every row even where no later step reads them.
    A final carriage return before the line feed is consumed by the reader.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths))
    if not positions:
        return raw.select(F.col("value").alias("line"))
    return raw.select(F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_seq"),
                      F.col("value").alias("line"))


def position(df: DataFrame):
    """An orderable column giving a line's place among the lines read together."""
    return F.struct(F.col("file"), F.col("_block"), F.col("_seq"))


def number_lines(lines: DataFrame, per_file: bool = True) -> DataFrame:
    """``file, line_no, line`` with exact 1-based numbers, per file or across all files
    in path order (a folder of part files read back as one output)."""
    sizes = lines.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_size"),
                                                F.min("_seq").alias("_first"))
    spec = Window.partitionBy("file") if per_file else Window.partitionBy()
    before = spec.orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    numbered = lines.join(offsets, ["file", "_block"])
    line_no = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file", line_no.alias("line_no"), "line")
