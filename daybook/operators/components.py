"""Connected components computed with iterative joins.

Each iteration is written to shared storage, which truncates lineage and limits recomputation after
executor loss to one iteration. High-degree nodes are salted in every join and partially aggregated
before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    stack,
)

from daybook.operators.skew import Salting
from daybook.sources.scratch import materialize, release


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Large-star and small-star steps alternate until the graph
    is a star forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The
    number of iterations is logarithmic in path length, and the number of edges never grows.
    """
    edges = materialize(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_apply_star_steps(edges))
        release(previous_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = stack(lit(2), "node", lit(True), "root", lit(False)).alias(
        "end", "points"
    )
    degrees = (
        edges.select(endpoints).groupBy("end").agg(F.max("points") & (count("*") > 1))
    )
    return degrees.toDF("end", "unsettled").filter("unsettled").isEmpty()


def _apply_star_steps(edges: DataFrame) -> DataFrame:
    def find_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("root").alias("least"))

    # Large star: redirect each edge to the minimum neighbour of its smaller endpoint.
    min_neighbours = find_min_neighbours(edges).withColumnRenamed("node", "root")
    large_star_edges = (
        Salting.of(edges, ["root"])
        .join(edges, min_neighbours, "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )
    # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
    source_node = coalesce(nullif(col("root"), col("least")), col("node"))
    return (
        Salting.of(edges, ["node"])
        .join(large_star_edges, find_min_neighbours(large_star_edges))
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
