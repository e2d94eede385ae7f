"""Connected components of link tables that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (one, other) but the roots, the smallest nodes of their components.

    Alternates two steps that keep the components: every node hands its larger
    neighbours over to its smallest one, then its smaller ones. Chains shrink
    to stars in a number of rounds that grows with the logarithm of their
    length. Minima are combined before each shuffle, so a node with very many
    neighbours does no harm.
    """
    pair = lambda node, root: F.struct(F.col(node).alias("node"), F.col(root).alias("root"))
    edges = links.where("one != other").select(F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")).distinct()
    before = None
    while True:
        both = edges.select(F.inline(F.array(pair("node", "root"), pair("root", "node"))))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        handed = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = handed.groupBy("node").agg(F.min("root").alias("low"))
        joined = handed.join(lowest, "node")
        edges = joined.select(F.inline(F.array(pair("node", "low"), pair("root", "low")))).where("node != root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def merge_labels(labelled: DataFrame, label: str, links: DataFrame) -> DataFrame:
    """Replace labels that are linked (one, other), directly or over others, by the smallest of them."""
    roots = smallest_reachable(links).withColumnRenamed("node", label)
    return labelled.join(roots, label, "left").withColumn(label, F.coalesce("root", label)).select(*labelled.columns)
