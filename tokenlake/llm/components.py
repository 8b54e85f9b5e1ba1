"""Connected components of a large graph by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.sources.paths import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so distances halve from round to round.  Labels are
    stored between rounds; only the number of changed ones comes back.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("a") == F.col("node")).groupBy(F.col("b").alias("n")).agg(F.min("component").alias("least"))
        lowered = labels.join(near, F.col("node") == F.col("n")).select("node", "component", F.least("component", "least").alias("next"))
        owner = labels.select(F.col("node").alias("o"), F.col("component").alias("beyond"))
        jumped = lowered.join(owner, F.col("next") == F.col("o"), "left")
        after = stored(
            jumped.select("node", F.least("next", "beyond").alias("component"), F.col("component").alias("before")), "labels"
        )
        labels = after.select("node", "component")
        if after.filter("component <> before").isEmpty():
            return labels
