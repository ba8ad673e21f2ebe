"""Connected components by graph contraction, for graphs that consist mostly of stars.

Each task computes local components over its edges in bounded chunks. A node that appears in several
chunks bridges their components, and these bridge edges form the next, much smaller graph. That
graph is contracted recursively until a count confirms that the remaining edges fit in one chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from daybook.llm import tasks
from daybook.llm.frames import stored
from daybook.operators.skew import SALT, Salting, salted_join
from daybook.sources.scratch import release

EDGES_PER_TASK = 1_000_000

_EDGE_COLUMNS = ("leaf", "hub")


def find_star_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the ``(leaf, hub)`` edges to ``root``, its component's smallest node.

    A task processes ``edges_per_task`` edges at a time, regardless of partition size. A node gets
    at most one label per chunk, so its label list stays short. The edges are read twice, and the
    result is materialized.
    """
    salted = Salting.of(edges, ["hub"]).deal(edges).repartition("hub", SALT)
    local_roots = _find_local_roots(salted.sortWithinPartitions("hub"), edges_per_task)
    labels = sort_array(collect_set("root")).alias("labels")
    labelled = stored(local_roots.groupBy("node").agg(labels))
    min_label = col("labels")[0]
    other_labels = F.slice("labels", 2, size("labels"))
    bridge_edges = labelled.select(
        explode(other_labels).alias("leaf"), min_label.alias("hub")
    )
    merged_roots = find_contracted_roots(bridge_edges, edges_per_task)
    roots = stored(
        relabel_with_roots(
            labelled.select("node", min_label.alias("root")), "root", merged_roots
        )
    )
    release(labelled, merged_roots)
    return roots


def find_contracted_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find roots as in ``find_star_roots``, for edges between already contracted components.

    Neither endpoint is a known hub, so a reseeded hash picks one each round. This keeps even a
    chain shrinking.
    """
    count = edges.count()
    if count <= edges_per_task:
        return stored(_find_local_roots(edges.coalesce(1), edges_per_task))
    src, dst = (
        struct(xxhash64(lit(count), column), col(column).alias("id"))
        for column in _EDGE_COLUMNS
    )
    reoriented = edges.select(greatest(src, dst)["id"], least(src, dst)["id"]).toDF(
        *_EDGE_COLUMNS
    )
    return find_star_roots(reoriented, edges_per_task)


def compose_root_mappings(roots: DataFrame, updates: DataFrame) -> DataFrame:
    """Remap existing roots through ``updates`` and append the nodes found only in ``updates``."""
    return relabel_with_roots(roots, "root", updates).union(
        updates.join(roots, "node", "left_anti")
    )


def relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each value of a materialized column with its root, if any. Hot keys are salted."""
    joined = salted_join(
        df, roots.select("node", "root").toDF(column, "new"), [column], "left"
    )
    return joined.withColumn(column, coalesce("new", column)).select(df.columns)


def _find_local_roots(edges: DataFrame, chunk_size: int) -> DataFrame:
    def label_components(batches):
        for chunk in _iter_edge_chunks(batches, chunk_size):
            nodes, endpoints = np.unique(chunk, return_inverse=True)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[_compute_min_labels(endpoints, len(nodes))],
                }
            )

    tasks.ship_package(edges.sparkSession)
    return edges.select(*_EDGE_COLUMNS).mapInArrow(
        label_components, "node long, root long"
    )


def _iter_edge_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield edges in order, up to ``chunk_size`` at a time, as a leaf row and a hub row."""
    pending, count = [], 0
    for batch in batches:
        pending.append(np.stack([column.to_numpy() for column in batch.columns]))
        count += len(batch)
        if count > chunk_size:
            *chunks, remainder = np.hsplit(
                np.hstack(pending), range(chunk_size, count, chunk_size)
            )
            yield from chunks
            pending, count = [remainder], remainder.shape[1]
    if count:
        yield np.hstack(pending)


def _compute_min_labels(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Attach each root to its smallest neighbour and compress paths until no edge spans trees."""
    parents = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parents
