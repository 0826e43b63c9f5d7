"""Connected components of a table of links, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Adds to each edge (u, v) the smallest node among u and its neighbours in ``edges``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links``, which has columns a and b of one type, numbers or text.

    ``component`` is the smallest id that can be reached. Alternates two
    steps until nothing changes: each node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. Every step is one partial
    aggregate and one join, so a hub with many links is split like any
    skewed join key, and the number of steps grows with the logarithm of the
    longest chain."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        known = _with_smallest(large)
        edges = (known.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .union(known.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select(F.col("v"), F.col("v")).distinct()))
