"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.session import Stages


def connected_components(edges: DataFrame, stages: Stages, name: str = "components") -> DataFrame:
    """Each node that has an edge, with the smallest node it can reach: columns node, component.

    ``edges`` has two columns of one orderable type; their order and repeated edges don't
    matter, and edges with a null end or from a node to itself are ignored.  Every pass points
    each node's larger neighbours, then its smaller ones, to the smallest node among them (the
    large-star and small-star steps), so a component becomes a star in a few passes however
    long its chains are.  Each pass is a table in the shared folder; the last one is the result.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before, step = stages.save(links, f"{name}_0"), None, 0
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        links, before = stages.save(small, f"{name}_{step}"), now
        stages.drop(f"{name}_{step - 1}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
