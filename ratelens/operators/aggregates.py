"""Aggregations shared by the analyses.

All of them are hash aggregates with partial (map-side) aggregation, so a key that holds
a third of the rows costs one partial row per task in the shuffle, not a hot reducer.
Means are carried as (sum, count) through joins and merged with ``sum(sum)/sum(count)``
where an analysis aggregates before it labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_and_count(df: DataFrame, keys: Sequence[str], value: str = "rating") -> DataFrame:
    """Per key: ``_sum`` and ``_n`` of ``value`` (rows with a null value must be removed first)."""
    return df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))


def mean_and_count(df: DataFrame, keys: Sequence[str], value: str = "rating",
                   mean: str = "avg_rating", count: str = "n_ratings") -> DataFrame:
    """Per key: the mean of ``value`` and the number of rows."""
    return df.groupBy(*keys).agg(F.avg(value).alias(mean), F.count(F.lit(1)).alias(count))


def merged_mean(sum_col: str = "_sum", n_col: str = "_n") -> Column:
    """Mean from partial sums and counts, null when the count is zero."""
    return F.sum(sum_col) / F.sum(n_col)


def conditional_mean(segment: Column, label: str, sum_col: str = "_sum", n_col: str = "_n") -> Column:
    """Mean over the partial rows whose segment equals ``label``; null when there are none.

    One pass replaces a pivot: each label is a conditional sum over the same groups.
    """
    hit = segment == F.lit(label)
    return F.sum(F.when(hit, F.col(sum_col))) / F.sum(F.when(hit, F.col(n_col)))


def count_ids(df: DataFrame, keys: Sequence[str], name: str, counted: str = "id") -> DataFrame:
    """Per key (nulls forming a group of their own): the number of rows whose ``counted``
    column is not null. A group whose ids are all null counts 0."""
    return df.groupBy(*keys).agg(F.count(counted).alias(name))


def best_by_mean(stats: DataFrame, min_count: int, positive_only: bool,
                 key: str = "movie_id", mean: str = "avg_rating", count: str = "n_ratings") -> DataFrame:
    """Exactly one row: the key with the highest mean among those with at least
    ``min_count`` rows (and a mean above 0 when ``positive_only``), ties to the lowest key.

    ``found`` is false, and every other column null, when nothing qualifies. A global
    aggregate keeps only one candidate per task before the final merge.
    """
    cand = stats.where(F.col(count) >= min_count)
    if positive_only:
        cand = cand.where(F.col(mean) > 0)
    row = F.struct(*[F.col(c) for c in stats.columns])
    best = cand.agg(F.max_by(row, F.struct(F.col(mean), -F.col(key))).alias("_best"))
    return best.select(F.col("_best").isNotNull().alias("found"),
                       *[F.col(f"_best.{c}").alias(c) for c in stats.columns])
