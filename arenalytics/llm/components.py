"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (left, right) with ``root``, the smallest node that it reaches.

    Links count both ways; nodes are long integers. Every turn hangs each node's neighbours on the smallest
    of them, first the larger neighbours and then the smaller ones, until each component is a star. The
    number of turns grows with the logarithm of the longest chain. Each turn's table is stored, so a lost
    executor repeats one turn at most. A link with a null end counts for nothing.
    """
    edges = _downward(links.select("left", "right"))
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("left", "right").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("left").alias("node"), F.col("right").alias("root")).unionByName(
                edges.select(F.col("right").alias("node"), F.col("right").alias("root")).distinct()
            )
        before = state


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller one."""
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select(F.greatest("left", "right").alias("left"), F.least("left", "right").alias("right"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("right").alias("left"), F.col("left").alias("right")))
    least = both.groupBy("left").agg(F.min("right").alias("least"))
    least = least.select("left", F.least("left", "least").alias("least"))
    hung = both.filter(F.col("right") > F.col("left")).join(least, "left")
    return hung.select(F.col("right").alias("left"), F.col("least").alias("right")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("left").agg(F.min("right").alias("least"))
    hung = edges.join(least, "left").select(F.col("right").alias("left"), F.col("least").alias("right"))
    own = least.select("left", F.col("least").alias("right"))
    return hung.filter(F.col("left") != F.col("right")).unionByName(own).distinct()
