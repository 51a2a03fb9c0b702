"""Joins that stay balanced when one key holds a large share of the facts.

A rating table may give one film or one rater a third of all rows. In a shuffle join
every row of that key lands in one task. Adaptive execution can split such a partition
only when both join inputs are plain shuffles, which is not the case when the dimension
side comes out of its own aggregation (the latest listing row per id is already
partitioned by id). So hot keys are salted explicitly:

1. one pass over the key column counts the rows per key; a key is hot if it holds more than
   an even partition's share of them, so there are fewer hot keys than partitions;
2. a hot key is cut into pieces in proportion to its share, each no more than half of an
   even partition, whatever their number. A fact row's piece is a hash of the whole row,
   so a retried task computes the same one; rows of other keys get piece 0;
3. the dimension rows of a hot key are repeated once per piece, others once with piece 0;
4. the join runs on (key, piece), in one pass over the facts.

Every fact row meets exactly the dimension rows it would meet on the key alone, so the
result is the plain join's.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, keys: list[str]) -> dict[str, dict]:
    """Per key column, the values that hold more rows than an even shuffle partition, with the
    number of pieces to cut each into. ``facts`` may be a sample: shares survive sampling."""
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = facts.count()
    hot = {}
    for key in keys:
        counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        rows = counts.where(F.col("n") * partitions > total).collect()
        hot[key] = {r[key]: math.ceil(2 * r["n"] * partitions / total) for r in rows}
    return hot


def skew_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner", hot: dict | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` for ``how`` in (inner, left), with the rows of hot keys
    spread over their pieces. ``hot`` may be given when it was found together with other
    keys (see :func:`hot_keys`)."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_keys(facts, [key])[key]
    if not hot:
        return facts.join(dim, key, how)
    pieces = F.coalesce(F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])[F.col(key)], F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = facts.withColumn("_salt", F.pmod(row_hash, pieces).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
