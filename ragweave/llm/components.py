"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragweave.session import checkpoint


def _roots(hooks: DataFrame) -> DataFrame:
    """Follow (node, parent) pointers, where parent <= node, to their ends."""
    while True:
        up = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = checkpoint(
            hooks.join(up, "parent", "left")
            .select("node", F.coalesce("above", "parent").alias("parent"),
                    (F.coalesce("above", "parent") != F.col("parent")).alias("moved")))
        hooks = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return hooks


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: two long ids).

    ``component`` is the smallest id reachable. Each round hooks every node to
    its smallest neighbour and contracts the links to the roots, which at
    least halves the nodes that still have links; a node with very many links
    costs one partial aggregate. An empty table gives no rows.
    """
    links = checkpoint(links.select("a", "b").where("a <> b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        roots = _roots(hooks.select("node", F.least("node", "least").alias("parent")))
        to = roots.select(F.col("node").alias("component"), F.col("parent").alias("root"))
        if labels is None:
            labels = roots.withColumnRenamed("parent", "component")
        else:
            labels = checkpoint(labels.join(to, "component", "left")
                                .select("node", F.coalesce("root", "component").alias("component")))
        ends = links
        for end in ("a", "b"):
            ends = (ends.join(roots.withColumnRenamed("node", end), end)
                    .drop(end).withColumnRenamed("parent", end))
        links = checkpoint(ends.where("a <> b").select("a", "b").distinct())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
