"""Connected components by iterative contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rooftop.operators.staging import broadcast_if_small, lookup, materialize

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with a `component`, identified by one of its nodes.

    Each step merges every node into its lowest-hash neighbour, shrinking the graph by a constant
    factor. This takes one aggregation and two joins, so no adjacency list is ever collected.
    Once at most `max_links` edges remain between the merged nodes, a single task resolves them.
    """
    return _contract_graph(materialize(_deduplicate_edges(edges)), max_links, step=0)


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges `(a, b)` and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return nodes, nodes[root]


def _contract_graph(edges: DataFrame, max_links: int, step: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(step), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    leaders = materialize(
        candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )
    for endpoint in ("a", "b"):
        mapping = broadcast_if_small(leaders).toDF(endpoint, "leader")
        edges = (
            edges.join(mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    edges = materialize(_deduplicate_edges(edges))
    components = (
        _resolve_in_single_task(edges)
        if edges.count() <= max_links
        else _contract_graph(edges, max_links, step + 1)
    )
    return leaders.join(
        lookup(components.toDF("leader", "component")), "leader", "left"
    ).select("node", coalesce("component", "leader").alias("component"))


def _resolve_in_single_task(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        nodes_and_roots = find_local_components(
            table["a"].to_numpy(), table["b"].to_numpy()
        )
        return pa.table(list(nodes_and_roots), ["node", "component"])

    return edges.groupBy().applyInArrow(
        label_components, "node bigint, component bigint"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()
