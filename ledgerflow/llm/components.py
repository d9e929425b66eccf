"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.staging import staged


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point nodes at the smallest node next to them: larger neighbours if ``large``, else smaller ones and the node itself."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(turned) if large else turned.where("b < a").unionByName(edges.where("b < a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    pointed = around.join(least, "a")
    if large:
        return pointed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    return pointed.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a, b``) can reach: ``node, component``.

    The two kinds of stars alternate until nothing changes, which takes a number of rounds
    near the logarithm of the longest chain. Nodes with null, and links of a node to itself,
    are ignored.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while before != (now := edges.agg(mark).first()[0]):
        before = now
        edges = staged(_stars(staged(_stars(edges, True), "links"), False), "links")
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
