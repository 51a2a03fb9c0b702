"""Hot-key joins: same rows as a plain join, with the hot keys spread by a salt."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from ratelens.operators.skew import hot_keys, skew_join


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_hot_key_found_and_join_unchanged(spark):
    # Half of the facts carry key 1; a few carry no key at all.
    facts = spark.createDataFrame([(1 if i % 2 else i, i) for i in range(4000)] + [(None, -1)], "k BIGINT, v BIGINT")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 4000, 3)] + [(1, "one"), (1, "uno")],
                                "k BIGINT, label STRING")
    assert list(hot_keys(facts, ["k"])["k"]) == [1]
    for how in ("inner", "left"):
        got = Counter(map(tuple, skew_join(facts, dim, "k", how).collect()))
        want = Counter(map(tuple, facts.join(dim, "k", how).collect()))
        assert got == want


def test_hot_key_rows_spread_over_partitions_in_one_pass(spark):
    from pyspark.sql import functions as F

    facts = spark.createDataFrame([(1 if i % 2 else i, i) for i in range(4000)], "k BIGINT, v BIGINT")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(4000)], "k BIGINT, label STRING")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Keep the small shuffle's partitions apart so the spread is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = skew_join(facts, dim, "k", hot=None)
        plan = _explain(joined)
        parts = joined.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert "SortMergeJoin" in plan and "_salt" in plan
    assert plan.split("\n\n")[0].count("Scan ExistingRDD") == 2  # each side read once
    assert parts > 1
