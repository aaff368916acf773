"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netfold.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    ``links`` has the columns ``a`` and ``b``.  Returns ``node`` and ``component`` for every
    node with a link.  Each turn, every group adopts the smallest neighbouring
    group's label and then that group's own, so long chains shrink fast.  A node with very
    many links only costs partial sums, never one large row.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        # Links between groups that still differ.
        ends = labels.select(F.col("node").alias("b"), F.col("component").alias("y"))
        open_ = saved(both.join(labels.select(F.col("node").alias("a"), F.col("component").alias("x")), "a").join(ends, "b")
                      .where("x <> y").select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")).distinct())
        if open_.isEmpty():
            return labels
        parent = open_.groupBy("high").agg(F.min("low").alias("low"))
        # The parent may itself move in this turn; follow it twice more.
        for _ in range(2):
            up = parent.select(F.col("high").alias("low"), F.col("low").alias("lower"))
            parent = saved(parent.join(up, "low", "left").select("high", F.coalesce("lower", "low").alias("low")))
        labels = saved(labels.join(parent, labels.component == parent.high, "left")
                       .select("node", F.coalesce("low", "component").alias("component")))
