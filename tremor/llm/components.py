"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """(node, root) for links (a, b): ``root`` is the smallest node reachable.

    Every round a node takes the smallest root among its neighbours' and then its
    root's root, so chains shrink by half or better. Only sums and joins on single
    nodes are needed; neither links nor components leave the executors.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(links.select(F.inline(ways)).filter("a <> b").distinct(), "links")
    roots = staged(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("further"))
        after = staged(lower.join(jump, "via").select(
            "node", "old", F.least("via", "further").alias("root")), "roots")
        roots = after.select("node", "root")
        if after.filter("root <> old").isEmpty():
            return roots
