"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns node, root.

    ``links`` has columns a and b (long). Every round lowers each node's label to the least of
    its neighbours' labels, then to that label's own label, so distances halve; it ends when no
    label changes. Rounds are staged, and only a count reaches the driver.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = stage(labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("root")), "labels")
        jump = lower.select(F.col("node").alias("via"), F.col("root").alias("far"))
        lower = stage(lower.join(jump, lower["root"] == jump["via"]).select("node", "was", F.least("root", "far").alias("root")), "labels")
        if lower.where("root <> was").isEmpty():
            return lower.select("node", "root")
        labels = lower.select("node", "root")
