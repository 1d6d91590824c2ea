"""Connected components of a large, distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsleuth.session import stored_table


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none: the component's root."""
    several = links.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    roots = links.select(F.col("root").alias("node")).distinct()
    return several.isEmpty() and roots.join(links.select("node"), "node", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, which are the smallest ids of components.

    ``links`` has columns ``a`` and ``b``; order, repeats and loops do not matter. Each pass links a
    node's larger neighbours, then its smaller ones, to the smallest id among them (large-star and
    small-star), so no component is ever gathered in one place.
    """
    links = stored_table(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while not _is_settled(links):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node").filter(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        own = least.select("node", F.col("least").alias("root"))
        links = stored_table(smaller.filter(F.col("node") != F.col("root")).unionByName(own).distinct())
    return links
