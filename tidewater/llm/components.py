"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``u, root``; roots themselves have no row.

    ``edges`` has columns ``u`` and ``v``. Two steps alternate until nothing
    changes: every node hands its larger neighbours to the smallest node it
    knows, then does the same with its smaller ones. Each edge is replaced by at
    most one other, so the table never grows, and a node with very many
    neighbours is a skewed key of a join, not a group in one task.
    """
    links = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    return links.withColumnRenamed("v", "root")
