"""Connected components of a graph stored as an edge list."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.operators.joins import attach
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize, materialize_with_totals

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``edges`` has the columns ``one`` and ``other``, both numeric or both strings. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.

    Edges point from a node to a smaller parent. Each iteration splits them into partitions of
    bounded size, contracts each partition's components into stars, and then repoints every edge to
    its grandparent (pointer jumping). Neither step adds edges, and the second halves every path, so
    the graph quickly converges to stars. A high-degree node's edges are never gathered in one task.
    """
    directed_edges = project(
        edges.filter("one != other"),
        [],
        node="greatest(one, other)",
        parent="least(one, other)",
    )
    links, edge_stats = materialize_with_totals(
        directed_edges.distinct(), "links", n_links="count(*)"
    )
    # Any node may be skewed at first. After one iteration, each has at most one parent per partition.
    partition_key = "node, parent"
    while edge_stats["n_links"]:
        n_partitions = math.ceil(edge_stats["n_links"] / edges_per_task)
        partitions = extend(
            links, part=f"pmod(xxhash64({partition_key}), {n_partitions})"
        ).groupBy("part")
        links = materialize(
            partitions.applyInArrow(_build_star_edges, links.schema), "stars"
        )
        if n_partitions == 1:
            break
        parents = aggregate(
            links, ["node"], above="min(parent)", forks="min(parent) < max(parent)"
        )
        parents, node_stats = materialize_with_totals(
            parents, "parents", n_forks="count_if(forks)"
        )
        with_grandparents = attach(
            links, project(parents, ["above"], parent="node"), ["parent"]
        )
        compressed = aggregate(
            project(
                with_grandparents, ["node", "above"], parent="coalesce(above, parent)"
            ),
            ["node", "parent"],
            moved="count(above) > 0",
        )
        compressed, edge_stats = materialize_with_totals(
            compressed, "links", n_links="count(*)", n_moved="count_if(moved)"
        )
        links = compressed.drop("moved")
        partition_key = "node"
        if not edge_stats["n_moved"] and not node_stats["n_forks"]:
            break
    return project(links, ["node"], component="parent")


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes`` - 1."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_star_edges(links: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array(links["node"].chunks + links["parent"].chunks).unique().sort()
    )
    endpoints = [
        pc.index_in(links[column], nodes).to_numpy() for column in ("node", "parent")
    ]
    roots = find_component_roots(len(nodes), *endpoints)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "parent": nodes.take(roots[non_roots])}
    )
