"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``. Each pass hangs every node's larger neighbours,
    then its smaller ones, below the smallest neighbour, until the links form stars. The number
    of passes grows with the logarithm of the component size. Returns ``node`` and ``root``;
    nodes without links are absent.
    """
    edges = work.write(_ordered(links), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        larger = work.write(larger, "edges")
        lower = larger.groupBy("b").agg(F.min("a").alias("root"))
        smaller = larger.join(lower, "b").select("a", "b", "root")
        edges = work.write(
            _ordered(smaller.select(F.col("a"), F.col("root").alias("b"))
                     .unionAll(smaller.select(F.col("b").alias("a"), F.col("root").alias("b")))), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different nodes, the smaller one first."""
    return (pairs.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
