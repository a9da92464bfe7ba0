"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    `links` has two columns of integers. Every step hangs the neighbours of a
    node below the smallest of them, first the larger ones, then the smaller
    ones, until all links are stars; this takes few steps even for long chains,
    and no step gathers the neighbours of a node.
    """
    a, b = links.columns
    stars = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links"
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return stars.select("node", F.col("near").alias("component"))
        before = state
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        larger = stored(
            both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct(),
            "larger",
        )
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        below = larger.join(least, "node").select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
        stars = stored(below.where("node <> near").distinct(), "links")
