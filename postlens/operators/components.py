"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex of each vertex's component, as ``(v, label)``.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't matter, links with a null are left out.
    Every round moves the neighbours of each vertex to the smallest among them, first the larger ones, then the
    smaller.  That shortens chains by half or more, so the number of rounds grows with the logarithm of the longest
    chain, and the loop ends only when a round changes nothing.  Each round is checkpointed in the shared folder, which
    cuts the lineage and survives lost executors.  A vertex with very many links is reduced by a grouped minimum
    and a join that Spark can split, never gathered.
    """
    work_root(links.sparkSession)
    edges = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint())
    stars = edges.select(F.col("u").alias("v"), F.col("v").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("v"), "label").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of a link table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
