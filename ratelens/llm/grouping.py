"""Groups of linked items: union-find within tasks, then between the groups they found."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

#: Links grouped by one task.
LINKS_A_TASK = 2_000_000


class Groups(dict):
    """Union-find: every member points, over others, to the smallest one of its group."""

    def root(self, x):
        top = x
        while (above := self.setdefault(top, top)) != top:
            top = above
        while x != top:
            self[x], x = top, self[x]
        return top

    def join(self, a, b) -> bool:
        """Whether ``a`` and ``b`` were in different groups until now."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self[max(a, b)] = min(a, b)
        return True


def _union(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node of one task's links with the smallest node of its group."""
    groups = Groups()
    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            groups.join(a, b)
    nodes = list(groups)
    for i in range(0, len(nodes), 100_000):
        part = nodes[i: i + 100_000]
        yield pd.DataFrame({"node": part, "root": [groups.root(x) for x in part]})


def group_links(spark: SparkSession, links: DataFrame, links_a_task: int = LINKS_A_TASK, level: int = 0) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the smallest node that can be reached
    from it.

    Each task groups a bounded part of the links. Where a node got different roots from
    different tasks, those roots belong together; they form a smaller table of links, which
    is grouped in the same way.
    """
    kind = links.schema["a"].dataType.simpleString()
    tasks = -(-links.count() // links_a_task) or 1
    spread = links.repartition(tasks) if level == 0 else links.repartition(tasks, F.xxhash64("a", F.lit(level)))
    stars = stored(spark, spread.mapInPandas(_union, f"node {kind}, root {kind}"), "groups")
    if tasks == 1:
        return stars
    least = F.min("root").over(Window.partitionBy("node"))
    firsts = stored(spark, stars.withColumn("least", least), "group-roots")
    between = firsts.where("root <> least").select(F.col("least").alias("a"), F.col("root").alias("b")).distinct()
    between = stored(spark, between, "group-links")
    if between.isEmpty():
        return stars.distinct()
    merged = group_links(spark, between, links_a_task, level + 1).withColumnsRenamed({"node": "least", "root": "top"})
    nodes = firsts.select("node", "least").distinct()
    return nodes.join(merged, "least", "left").select("node", F.coalesce("top", "least").alias("root"))
