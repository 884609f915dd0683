"""Near-duplicate verification for candidate neighbourhoods of any size, with bounded task sizes.

A *node* is a distinct shingle set, and a *neighbourhood* is the nodes that share a ``leader``.
Only the 64-bit shingle hashes are shuffled, never the texts.

1. Neighbourhoods are split into blocks. Each task compares the full sets of one block and the
   leader, and returns a spanning forest of their edges. Pairs are never materialized as rows.
2. A *large* neighbourhood spans several blocks. Its members outside the largest component found so
   far are compared with all its members, block by block. No candidate is dropped, and a
   neighbourhood of near-identical copies takes linear work.
3. Step 2 would be quadratic without a dominant component, so such neighbourhoods are pruned first.
   If texts only share a template, a similarity upper bound removes those that cannot gain an edge.
   If they combine passages from a common pool, a prefix filter splits them into smaller
   neighbourhoods by their rarest shingles. If they are similar to one original but not to each
   other, all are compared with the most central member. None of these strategies loses an edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.batches import map_text_column
from panelcast.llm.components import connected_components, find_component_roots
from panelcast.llm.minhash import build_shingle_sets, find_similar_pairs
from panelcast.operators.joins import attach, join_large
from panelcast.operators.relational import aggregate, extend, over_clause, project
from panelcast.sources.scratch import materialize, measure

# For block sizing, a node with more shingles than this has a `weight` greater than one.
SHINGLES_PER_WEIGHT = 512
_MEMBER_COLUMNS = ("leader", "node", "weight")


def with_shingles(rows: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``shingles``, an array of its shingle hashes."""

    def hash_shingles(batch: pa.Array) -> list[list]:
        return [[shingles.view(np.int64) for shingles in build_shingle_sets(batch)]]

    return map_text_column(rows, hash_shingles, "shingles array<bigint>")


def find_verified_edges(
    members: DataFrame, sets: DataFrame, percent: int, block: int
) -> DataFrame:
    """Return edges (``one``, ``other``) that span the near-duplicates within each neighbourhood.

    ``sets`` holds the ``shingles`` of each ``node``, and ``block`` is the target weight per block.
    """
    block_counts = aggregate(
        members, ["leader"], n_blocks=f"ceil(sum(weight) / {block})"
    )
    large_neighbourhoods = measure(block_counts.filter("n_blocks > 1"), "crowded")
    sized_members = extend(
        attach(members, large_neighbourhoods, ["leader"]),
        n_blocks="coalesce(n_blocks, 1)",
    )
    edges = links_in_tiles(_build_pivot_tiles("leader", sized_members), sets, percent)
    if not large_neighbourhoods.n_rows:
        return edges
    components = connected_components(edges)
    candidates = _with_components(sized_members.filter("n_blocks > 1"), components)
    costly_layouts = _plan_block_layouts(candidates, block).filter("n_open > 1")
    fragmented = measure(
        project(costly_layouts, ["leader"], n_blocks="n_open + n_settled"), "scattered"
    )
    if fragmented.n_rows:
        flagged = attach(candidates, fragmented, ["leader"])
        pruned, components = _prune_large_neighbourhoods(
            flagged.filter("n_blocks > 1"), components, sets, percent, block
        )
        candidates = _with_components(
            flagged.filter("n_blocks IS NULL"), components
        ).unionByName(pruned)
    cross_block_edges = links_in_tiles(
        _build_block_pair_tiles(candidates, block), sets, percent
    )
    return _components_to_edges(components).unionByName(cross_block_edges)


def _prune_large_neighbourhoods(
    candidates: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    percent: int,
    block: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the cheapest neighbourhoods that preserve all edges, and the updated components."""
    shared_counts = count_shared_shingles(candidates, sets)
    linkable = measure(
        filter_linkable_members(candidates, shared_counts, percent),
        "able",
        weight="coalesce(sum(weight), 0)",
    )
    prefix_filtered = _with_components(
        _apply_prefix_filter(linkable.rows, shared_counts, percent), components
    )
    if _estimate_tiling_cost(prefix_filtered, block) <= linkable.totals["weight"]:
        return prefix_filtered, components
    centre_edges = links_in_tiles(
        _build_pivot_tiles("centre", linkable.rows), sets, percent
    )
    components = connected_components(
        _components_to_edges(components).unionByName(centre_edges)
    )
    options = [
        _with_components(members, components)
        for members in (linkable.rows, prefix_filtered)
    ]
    return (
        min(options, key=lambda option: _estimate_tiling_cost(option, block)),
        components,
    )


def count_shared_shingles(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Count how many of each node's ``size`` shingles also occur in another ``component``.

    The count ``n`` is per ``kind``: a class of shingles that occur in the same ``n_holders`` nodes.
    """
    node_sets = join_large(
        candidates.select("node", "component").distinct(), sets, ["node"]
    )
    node_shingles = project(
        materialize(node_sets, "sets"),
        ["node", "component"],
        size="bigint(size(shingles))",
        shingle="explode(shingles)",
    )
    shingle_stats = aggregate(
        node_shingles,
        ["shingle"],
        n_holders="count(*)",
        kind="bit_xor(xxhash64(node))",
        is_shared="min(component) < max(component)",
    )
    shared = attach(
        node_shingles,
        shingle_stats.filter("is_shared").drop("is_shared"),
        ["shingle"],
        "inner",
    )
    counts = aggregate(shared, ["node", "size", "n_holders", "kind"], n="count(*)")
    return materialize(counts, "shared")


def filter_linkable_members(
    candidates: DataFrame, shared_counts: DataFrame, percent: int
) -> DataFrame:
    """Keep the ``candidates`` that could match another ``component`` under the same ``leader``.

    A shingle unique to one component adds to the union with any other, but not to the intersection.
    A node's Jaccard similarity is therefore at most its shared count, divided by its size plus the
    least a partner adds to the union: its private shingles, or all those beyond that count.

    Also adds the neighbourhood's ``centre``: the member with the most widely shared shingles.
    """
    node_stats = aggregate(
        shared_counts,
        ["node", "size"],
        n_shared="sum(n)",
        centrality="sum(n * n_holders) / sqrt(size)",
    )
    eligible_nodes = node_stats.filter(f"100 * n_shared >= {percent} * size")
    eligible_members = materialize(
        join_large(candidates, eligible_nodes, ["node"]), "partners"
    )
    neighbourhood_stats = aggregate(
        eligible_members,
        ["leader"],
        fewest_private="min(size - n_shared)",
        smallest="min(size)",
        centre="max_by(node, struct(centrality, node))",
    )
    linkable = attach(
        eligible_members, neighbourhood_stats, ["leader"], "inner"
    ).filter(
        f"100 * n_shared >= {percent} * (size + greatest(fewest_private, smallest - n_shared))"
    )
    return project(linkable, [*candidates.columns, "centre", "smallest"])


def _apply_prefix_filter(
    linkable: DataFrame, shared_counts: DataFrame, percent: int
) -> DataFrame:
    """Regroup nodes into one neighbourhood for each shingle class (``kind``) in their prefix.

    With the classes ordered rarest first, two nodes have no overlap before their first common
    class. A node therefore only needs to be indexed under the classes from which enough shingles
    remain to match its smallest possible partner.

    Nodes in larger neighbourhoods have more classes, so each node's prefix is collected into a
    single row before the join.
    """
    nodes = aggregate(linkable, ["node", "weight"], smallest="min(smallest)")
    suffix_window = over_clause(["node"], "n_holders DESC, kind DESC")
    prefix_rows = extend(shared_counts, rest=f"sum(n) {suffix_window}").filter(
        f"100 * rest >= {percent} * size"
    )
    prefixes = aggregate(
        prefix_rows, ["node", "size"], prefix="collect_list(struct(kind, rest))"
    )
    overlap_predicate = (
        f"entry -> {100 + percent} * entry.rest >= {percent} * (size + smallest)"
    )
    return project(
        join_large(prefixes, nodes, ["node"]),
        ["node", "weight"],
        leader=f"explode(filter(prefix, {overlap_predicate}).kind)",
    )


def _estimate_tiling_cost(candidates: DataFrame, block: int) -> int:
    """Return the total weight of the tiles that :func:`_build_block_pair_tiles` would produce."""
    cost_expr = "coalesce(sum(n_open * weight + n_settled * open_weight), 0)"
    return _plan_block_layouts(candidates, block).selectExpr(cost_expr).first()[0]


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_large(project(members, _MEMBER_COLUMNS), components, ["node"], "left")
    return materialize(
        project(joined, _MEMBER_COLUMNS, component="coalesce(component, node)"),
        "crowds",
    )


def _plan_block_layouts(candidates: DataFrame, block: int) -> DataFrame:
    """Find each neighbourhood's ``largest`` component and compute its block counts.

    That component takes ``n_settled`` blocks and the rest take ``n_open``. If a neighbourhood has
    several components but fits in one block, they all count as open.
    """
    weights = aggregate(
        aggregate(candidates, ["leader", "component"], weight="sum(weight)"),
        ["leader"],
        largest="max_by(component, struct(weight, component))",
        settled=f"if(sum(weight) > {block} OR count(*) = 1, max(weight), 0)",
        weight="sum(weight)",
    )
    return project(
        weights,
        ["leader", "weight"],
        largest="if(settled > 0, largest, NULL)",
        open_weight="weight - settled",
        n_open=f"ceil(open_weight / {block})",
        n_settled=f"ceil(settled / {block})",
    )


def _build_pivot_tiles(pivot_column: str, members: DataFrame) -> DataFrame:
    """Split each neighbourhood into ``n_blocks`` tiles, replicating the pivot node to every tile."""
    tiles_expr = f"if(node = {pivot_column}, sequence(0L, n_blocks - 1), array(pmod(hash(node), n_blocks)))"
    return project(members, ["leader", "node"], tile=f"explode({tiles_expr})")


def _build_block_pair_tiles(candidates: DataFrame, block: int) -> DataFrame:
    """Build block-pair tiles covering all member pairs except those within the largest component.

    Members outside that component fill the first ``n_open`` blocks, and the component the rest.
    """
    layouts = (
        _plan_block_layouts(candidates, block)
        .filter("n_open > 0")
        .drop("weight", "open_weight")
    )
    assignments = extend(
        attach(candidates, layouts, ["leader"], "inner"),
        block="if(component = largest,"
        " n_open + pmod(hash(node), n_settled), pmod(hash(node), n_open))",
        partner="explode(sequence(0L, n_open - 1 + if(component = largest, 0, n_settled)))",
    )
    tile_expr = (
        "least(block, partner) * (n_open + n_settled) + greatest(block, partner)"
    )
    return project(assignments, ["leader", "node"], tile=tile_expr)


def links_in_tiles(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges spanning each tile's matches, given rows of ``leader``, ``tile`` and ``node``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        pairs = find_similar_pairs(list(tile["shingles"].to_numpy()), percent)
        roots = nodes[find_component_roots(len(nodes), *pairs)]
        non_roots = np.flatnonzero(roots != nodes)
        return pa.table({"one": nodes[non_roots], "other": roots[non_roots]})

    tiles = join_large(placed, sets, ["node"]).groupBy("leader", "tile")
    return tiles.applyInArrow(build_spanning_forest, "one bigint, other bigint")


def _components_to_edges(components: DataFrame) -> DataFrame:
    return project(components, [], one="node", other="component")
