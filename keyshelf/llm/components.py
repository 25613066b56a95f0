"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.llm.corpus import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger, or the smaller, neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = both.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(`id`, `component`) of every node that is not the smallest of its component.

    `edges` has long columns `a` and `b`; loops and repeated edges do no harm. Large components take
    more rounds, not more memory: each round reads and writes plain tables.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = staged(_star(_star(edges, True), False), "components")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
