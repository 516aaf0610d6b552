"""Connected components of a graph given as a list of links.

Every node carries a label, at first the smallest id next to it. In each
round the ends of a link whose labels differ pass on the smaller one, to the
node and to the node that its old label names; then labels are replaced by
their own labels, which halves the way to the smallest id. The rounds end
when no link joins two labels, however many that takes; their number grows
with the logarithm of a component's diameter.

Labels are stored between rounds. Joins then read stored tables on both
sides, so Spark can split one where a node has a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.materialize import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (smallest id reachable) for every id in a link.

    ``links`` has the columns ``src`` and ``dst``; links may repeat, and a
    link from an id to itself makes a component of its own.
    """
    links = materialize(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).dropDuplicates())
    ends = links.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("component")),
                                          F.struct(F.col("dst").alias("node"), F.col("dst").alias("component")))).alias("e"))
    labels = materialize(ends.select("e.*").groupBy("node").agg(F.min("component").alias("component")))
    while True:
        of = lambda end: labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_label"))
        open_links = materialize(links.join(of("src"), "src").join(of("dst"), "dst").filter("src_label != dst_label"))
        if open_links.isEmpty():
            discard(links, open_links)
            return labels
        least = F.least("src_label", "dst_label")
        offers = open_links.select(F.explode(F.array("src", "dst", "src_label", "dst_label")).alias("node"), least.alias("component"))
        offered = materialize(labels.union(offers).groupBy("node").agg(F.min("component").alias("component")))
        following = offered.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        previous, labels = labels, materialize(offered.join(following, "component").select("node", F.col("_next").alias("component")))
        discard(previous, open_links, offered)
