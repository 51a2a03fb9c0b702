"""Ordering, ranking and top-k.

* :func:`top_k_per_group` numbers rows inside each group with ``row_number``; filtering
  on a literal ``k`` lets Spark plan a ``WindowGroupLimit`` on both sides of the shuffle,
  so each task forwards at most ``k`` rows per group however large a group is.
* :func:`top_one` is a global ``orderBy().limit(1)`` (``TakeOrderedAndProject``): every
  task keeps one candidate.
* :func:`positions` gives exact 1-based positions in a total order without moving all
  rows to one task: a range-partitioned sort, a per-partition count, and offsets from
  one small row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import ensure_checkpoint_dir


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "_rank") -> DataFrame:
    """At most ``k`` rows per group, the first ones in ``order`` (which must be total)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).drop(rank_col)


def top_one(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first row in ``order`` with a leading ``rank`` of 1; no row on empty input."""
    return df.orderBy(*order).limit(1).select(F.lit(1).cast("bigint").alias(rank_col), *df.columns)


def positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """``df`` with a BIGINT column ``name``: 1, 2, 3, ... in ``order`` (which must be total).

    The sorted rows are materialised once with a reliable checkpoint, so the per-partition
    counts and the numbered rows come from the same layout even if tasks are retried.
    The offsets table has one row per partition; Spark's size check decides how it is joined.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_seq", F.monotonically_increasing_id()))
    staged = ordered.checkpoint(eager=True)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    numbered = staged.join(offsets.select("_part", "_first", "_offset"), "_part")
    pos = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return numbered.select(pos.alias(name), *df.columns)
