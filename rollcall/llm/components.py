"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import stored

SHARES = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until each node points straight at the smallest of its
    component: link every larger neighbour to the smallest one around, then
    every smaller neighbour too. The neighbours of a node are dealt into
    ``SHARES`` shares, so one with very many neighbours keeps several tasks busy. Every round is
    written and read back, which keeps plans short and lets lost executors be
    replaced. Links of a node to itself are ignored.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _is_flat(edges):
        both = _each(edges, ("a", "b"), ("b", "a"))
        linked = stored(_with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "edges")
        edges = stored(_each(_with_smallest(linked), ("a", "low"), ("b", "low")).where("a != b").distinct(), "edges")
    return _each(edges, ("a", "b"), ("b", "b")).select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()


def _each(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One edge ``(a, b)`` for every row and pair of columns."""

    def edge(first: str, second: str) -> Column:
        return F.struct(F.col(first).alias("a"), F.col(second).alias("b"))

    return rows.select(F.explode(F.array(*[edge(*pair) for pair in pairs])).alias("e")).select("e.*")


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with ``low``, the smallest of ``a`` and all its neighbours."""
    edges = edges.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    shares = edges.groupBy("a", "share").agg(F.min("b").alias("low"))
    lows = shares.groupBy("a").agg(F.least("a", F.min("low")).alias("low"), F.collect_list("share").alias("shares"))
    return edges.join(lows.select("a", "low", F.explode("shares").alias("share")), ["a", "share"]).drop("share")


def _is_flat(edges: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or both a smaller and a larger one."""
    ups = edges.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("up"), F.lit(0).alias("down"))
    downs = edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")).distinct()
    nodes = ups.union(downs).groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()
