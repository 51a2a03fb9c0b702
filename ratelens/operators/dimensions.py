"""Current rows of listings that are appended to over time.

A film, rater or occupation listing may name an id again on a later line; the later line
replaces the earlier one. The reduction is a hash aggregate keyed by the id that keeps
``max_by(row, position)``: it combines map-side, so a listing with one id repeated
millions of times still sends one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, position: str = "line_no") -> DataFrame:
    """One row per ``key``: the row with the highest ``position``, columns unchanged.

    Positions must be unique per key (equal positions are copies of one line).
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(position)).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
