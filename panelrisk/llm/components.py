"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources.scratch import ScratchDirectory


def connected_components(pairs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``root``, the smallest node in its component.

    Roots are omitted from the output. Each iteration points nodes at their grandparents, so even long chains converge
    quickly. Every iteration is materialized to scratch storage.
    """
    directed_edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = scratch.store(_simplify_edges(directed_edges))
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    with_grandparents = join_skewed_lookup(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return with_grandparents.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _simplify_edges(
        join_skewed_lookup(edges, _min_root_per_node(edges), ["node"]).select(
            source_node.alias("node"), F.col("lowest").alias("root")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0
