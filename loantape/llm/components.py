"""Connected components of links between documents, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass takes the smallest name among a node's neighbours and then that name's own
    name, so long chains halve.  Passes end when no name changes.
    """
    both = kept(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    names = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "components")
    while True:
        nearby = (
            both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearby"))
        )
        lower = names.join(nearby, "node").select("node", F.col("component").alias("before"), F.least("component", "nearby").alias("name"))
        its_own = names.select(F.col("node").alias("name"), F.col("component").alias("farther"))
        renamed = kept(lower.join(its_own, "name").select("node", "before", F.least("name", "farther").alias("component")), "components")
        names = renamed.select("node", "component")
        if renamed.where("component < before").isEmpty():
            return names
