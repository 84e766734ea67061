"""Connected components by distributed union-find."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.batches import Batches, mix64
from fleetgauge.llm.frames import skew_aware_join
from fleetgauge.workspace import stage

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` (a, b) with its ``component``, identified by an arbitrary member node.

    Edges are partitioned evenly regardless of their endpoints, at most ``edges_per_task`` per task, so high-degree
    nodes cause no skew. Each task runs union-find on its partition. If a node gets different roots in different tasks,
    those roots are connected, and the process repeats on the smaller graph of roots until no conflicts remain. Roots
    are chosen with a new seed at each level, so even a long chain shrinks by a constant factor per level.
    """
    edges, levels, min_tasks = (
        stage(edges),
        [],
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    while (num_edges := edges.count()) or not levels:
        partitioned_edges = edges.repartition(
            max(math.ceil(num_edges / edges_per_task), min_tasks)
        )
        forests = partitioned_edges.mapInArrow(
            partial(_find_partition_roots, seed=len(levels)), "node bigint, root bigint"
        )
        # A node has at most one row from each task.
        forests = stage(
            forests.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(forests.select("node", "component").distinct())
        edges = (
            forests.filter("root != component")
            .select("root", "component")
            .toDF("a", "b")
            .distinct()
        )
        min_tasks = 1

    components = levels.pop()
    for level in reversed(levels):
        merged = skew_aware_join(
            level, components.toDF("component", "merged"), "component", "node", "left"
        )
        components = stage(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components


def build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges from ``src`` to ``dst`` to at most one edge per node, preserving connectivity."""
    nodes, roots = _union_find(src, dst, seed=0)
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _find_partition_roots(batches: Batches, seed: int) -> Batches:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        nodes, roots = _union_find(edges["a"].to_numpy(), edges["b"].to_numpy(), seed)
        yield pa.record_batch({"node": nodes, "root": roots})


def _union_find(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots. A root is its component's first node in a seeded hash order."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    order = np.argsort(mix64(mix64(nodes) + seed))
    src, dst = np.argsort(order)[endpoint_indices].reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return nodes[order], nodes[order[parents]]
