"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.plans.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node ties its larger neighbours to the
    smallest node it knows, then its smaller ones.  Every step is a join and an aggregate, so
    a node with many neighbours is never held in one task.  Edges of a node to itself and
    repeated edges change nothing.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct(), "links"
    )
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        larger = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = materialize(smaller.unionByName(smallest.withColumnRenamed("least", "low")).distinct(), "links")
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
