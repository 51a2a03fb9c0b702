"""Lookup joins of facts against dimension tables.

No join here carries a broadcast hint. Spark broadcasts a side on its own when the
planner's size estimate, or the runtime size seen by adaptive execution, is under
``spark.sql.autoBroadcastJoinThreshold``; larger dimensions fall back to a shuffle join,
where adaptive execution splits a hot key's partition (skew join). That keeps every
broadcast behind a size check and gives a safe path beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.operators.checks import fail_where


def label_or_default(df: DataFrame, dim: DataFrame, key: str, label: str, default: str) -> DataFrame:
    """Left join ``dim[key, label]``; a key without a dimension row gets ``default``.

    ``dim`` must have one row per key.
    """
    out = df.join(dim.select(key, label), key, "left")
    return out.withColumn(label, F.coalesce(F.col(label), F.lit(default)))


def label_required(df: DataFrame, dim: DataFrame, key: str, label: str, what: str,
                   only_when: Column | None = None) -> DataFrame:
    """Left join ``dim[key, label]``; the query fails on a row whose key has no dimension row.

    ``only_when`` limits the check to rows where it holds (a "none found" row is not checked).
    ``dim`` must have one row per key.
    """
    marked = dim.select(key, label, F.lit(True).alias("_matched"))
    out = df.join(marked, key, "left")
    bad = F.col("_matched").isNull()
    if only_when is not None:
        bad = bad & only_when
    msg = F.concat(F.lit(f"{what} "), F.coalesce(F.col(key).cast("string"), F.lit("null")),
                   F.lit(" has no row to label it"))
    return fail_where(out, bad, msg).drop("_matched")
