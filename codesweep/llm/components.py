"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesweep.llm import storage


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _contract(arcs: DataFrame) -> DataFrame:
    """Link all neighbours ``b`` of each ``a``, and ``a`` itself, to the least of them."""
    least = arcs.groupBy("a").agg(F.min("b").alias("least"))
    linked = arcs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.select("a", F.col("least").alias("b")))


def _only_stars(arcs: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` and no ``b`` is itself an ``a``."""
    heads = arcs.select(F.col("b").alias("a"), F.lit(2).alias("n")).distinct()
    counted = arcs.select("a", F.lit(1).alias("n")).unionByName(heads)
    # 1 for a leaf, 2 for a centre; anything else mixes the two or repeats a leaf.
    return counted.groupBy("a").agg(F.sum("n").alias("n")).where("n > 2").isEmpty() and \
        arcs.groupBy("a").count().where("count > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (``a``, ``b``).

    The component is named by its least node.  Each pass links larger
    neighbours, then smaller ones, to the least neighbour; the number of passes
    grows with the logarithm of the size, and no step gathers a component.
    """
    current = storage.stored(_oriented(edges), "edges")
    while not _only_stars(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        larger = _oriented(both.join(least, "a").where("b > a")
                           .select(F.col("b").alias("a"), F.col("least").alias("b")))
        current = storage.stored(_oriented(_contract(larger)), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
