"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.storage import completed, materialize


@completed
def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (two columns of ids): columns
    ``node`` and ``component``, the smallest id that can be reached.

    Each pass ties every node's neighbours to the smallest of them, first the larger
    ones, then the smaller ones, until only stars are left; a chain of n nodes takes
    about log n passes. Nulls and loops are ignored; no links give an empty table.
    """
    a, b = links.columns
    edges = materialize(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = materialize(_tie_smaller(_tie_larger(edges)))
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest id among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least(F.min("component"), "node").alias("least"))
    return (
        both.join(least, "node")
        .filter(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    others = (
        edges.join(least, "node")
        .filter(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return others.unionByName(least.withColumnRenamed("least", "component")).distinct()
