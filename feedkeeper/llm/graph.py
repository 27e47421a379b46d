"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node of ``links`` (``a``, ``b``).

    Each round moves every node's larger neighbours, then its smaller ones, to the
    smallest node nearby, until all edges point to a root. A round is two grouped
    minimums and two joins, all of which Spark can split for a node with many links.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(),
        "links",
    )
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (
            both.join(nearest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .where("node != root")
            .distinct()
        )
        large = stored(large, "links")
        nearest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(nearest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                      F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
            .select("e.node", "e.root")
            .where("node != root")
            .distinct()
        )
        small = stored(small, "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            return small
        edges = small
