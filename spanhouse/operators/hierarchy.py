"""Operators for parent-child hierarchies of any depth, including cycles and orphaned nodes.

Each iteration doubles the distance covered (pointer jumping), so a path of n edges takes about
log2(n) iterations. Loops run until convergence rather than up to an iteration limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.operators.narrowing import build_key_hash_filter
from spanhouse.operators.overlap import overlap_join
from spanhouse.operators.periods import is_nonempty_period
from spanhouse.operators.skew import min_slice_rows, salted_join
from spanhouse.session import WorkingTables, materialize, working_tables
from spanhouse.spec import END, START

_PAIRS_PER_KNOWN_PATH = 16


def find_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Find the root and depth of each node. ``nodes`` must have one row per node.

    ``top_id`` is the last node in the parent chain and ``depth`` is the distance to it. ``ending``
    is ``top`` if that node has no parent and ``unknown_parent`` if its parent has no row. A
    chain that enters a cycle has the ending ``cycle``, with null ``top_id`` and ``depth``.
    """
    with working_tables(nodes.sparkSession) as tables:
        edges = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
        chains = materialize(_resolve_chains(edges, tables))
    is_resolved = F.col("ended")
    ending = (
        F.when(~is_resolved, "cycle")
        .when(F.col("ahead").isNull(), "top")
        .otherwise("unknown_parent")
    )
    return chains.select(
        F.col("node").alias(node),
        F.col("parent").alias(parent),
        F.when(is_resolved, F.col("reached")).alias("top_id"),
        F.when(is_resolved, F.col("steps").cast("int")).alias("depth"),
        ending.alias("ending"),
    )


def subtree_totals(nodes: DataFrame, node: str, parent: str, weight: str) -> DataFrame:
    """Compute ``tree_size`` and the ``tree_total`` weight over each node and its descendants.

    Each node is counted once; the subtree of a node on a cycle is every node that reaches the
    cycle. Totals propagate up 1, 2, 4, ... levels at a time, which avoids building ancestor lists.
    """
    with working_tables(nodes.sparkSession) as tables:
        state = tables.save(
            nodes.select(
                F.col(node).alias("node"),
                F.col(weight).alias("own"),
                F.col(parent).alias("ahead"),
                F.col(node).alias("lowest"),
                F.lit(1).cast("long").alias("tree_size"),
                F.col(weight).alias("tree_total"),
            )
        )
        size = receiver_count = state.count()
        while receiver_count:
            state, prev_receiver_count = (
                tables.save(_propagate_totals(state, size)),
                receiver_count,
            )
            min_id_changed = F.col("received") & F.col("lowered")
            receiver_count, changed_count = state.agg(
                F.count_if("received"), F.count_if(min_id_changed)
            ).first()
            if receiver_count == prev_receiver_count and not changed_count:
                state = _correct_cycle_totals(state, size)
                break
        totals = materialize(state.select("node", "own", "tree_size", "tree_total"))
    return totals.withColumnsRenamed({"node": node, "own": weight})


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with ``family_id``, the smallest id in its connected component.

    The first column of ``nodes`` holds distinct ids. ``edges`` has two id columns and is treated
    as undirected; edges that reference an id missing from ``nodes`` are ignored.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees
    to single nodes, which at least halves the node count every two iterations.
    """
    node = nodes.columns[0]
    with working_tables(nodes.sparkSession) as tables:
        labelled = tables.save(nodes.withColumn("family_id", F.col(node)))
        size = labelled.count()
        roots = labelled.select(F.col(node).alias("node"), F.col(node).alias("reached"))
        active_edges = tables.save(
            _contract_edges(edges.toDF("node", "parent").dropna(), roots)
        )
        while edge_count := active_edges.count():
            candidate_parents = active_edges.union(
                active_edges.select("parent", F.lit(None))
            )
            forest = candidate_parents.groupBy("node").agg(
                F.min("parent").alias("parent")
            )
            roots = _resolve_chains(forest, tables).select("node", "reached")
            label_updates = roots.withColumnRenamed("node", "family_id")
            joined = salted_join(
                labelled, label_updates, ["family_id"], "left", left_rows=size
            )
            label = F.coalesce("reached", "family_id").alias("family_id")
            labelled = tables.save(joined.select(*nodes.columns, label))
            active_edges = tables.save(_contract_edges(active_edges, roots, edge_count))
        return materialize(labelled)


def ancestor_periods(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Return every ``ancestor_id`` a node reaches through edges valid during a common period.

    ``edges`` has one period per node and parent. The result has one row per node, ancestor
    (excluding itself) and period; ``depth`` is the length of the shortest path giving that row.

    Each iteration extends the frontier (the longest paths so far) with known paths. In a tree
    this doubles the path length. When many paths lead to the same row, long extensions mostly
    produce duplicates, so the stride is reduced to fit a join budget, down to a single edge.
    """
    path_cols = ["node", "ancestor_id", START, END]
    depth = F.col("depth")
    with working_tables(edges.sparkSession) as tables:
        direct_paths = (
            edges.filter(is_nonempty_period())
            .select(node, parent, START, END)
            .toDF(*path_cols)
            .dropna()
        )
        known_paths, frontier_depth = (
            tables.add("paths", direct_paths.withColumn("depth", F.lit(1))),
            1,
        )
        while True:
            stride, pair_count, frontier_count = _choose_stride(
                known_paths, frontier_depth
            )
            if pair_count == 0:
                break
            frontier = (
                known_paths.filter(depth == frontier_depth)
                .select(*path_cols)
                .toDF("node", "via", START, END)
            )
            extensions = known_paths.filter(depth <= stride).withColumnRenamed(
                "node", "via"
            )
            joined = overlap_join(frontier, extensions, ["via"], key_pairs=pair_count)
            extended = joined.select(
                *path_cols, (depth + frontier_depth).alias("depth")
            )
            existing = build_key_hash_filter(frontier, ["node"], frontier_count)(
                known_paths
            )
            shortest = (
                existing.union(extended)
                .groupBy(*path_cols)
                .agg(F.min(depth).alias("depth"))
            )
            known_paths, frontier_depth = (
                tables.add("paths", shortest.filter(depth > frontier_depth)),
                frontier_depth + stride,
            )
        paths = materialize(known_paths.filter(F.col("node") != F.col("ancestor_id")))
    return paths.withColumnRenamed("node", node)


def _choose_stride(known_paths: DataFrame, frontier_depth: int) -> tuple[int, int, int]:
    """Choose how many edges (a power of two) to extend paths of length ``frontier_depth`` by.

    Returns the stride, the number of pairs it will join, and the number of frontier paths.
    """
    strides = [1 << bit for bit in range(frontier_depth.bit_length())]
    frontier = known_paths.filter(F.col("depth") == frontier_depth).select(
        "ancestor_id", F.lit(None)
    )
    per_node = known_paths.select("node", "depth").union(frontier).groupBy("node")
    counts = per_node.agg(
        F.expr("count(depth) AS tails"),
        F.expr("count_if(depth IS NULL) AS heads"),
        *(
            F.expr(f"count_if(depth IS NULL) * count_if(depth <= {n}) AS to_{n}")
            for n in strides
        ),
    )
    path_count, frontier_count, *pair_counts = (
        total or 0 for total in counts.drop("node").groupBy().sum().first()
    )
    max_pairs = _PAIRS_PER_KNOWN_PATH * max(
        path_count, min_slice_rows(known_paths.sparkSession)
    )
    candidates = (
        (n, count)
        for n, count in zip(strides, pair_counts)
        if n == 1 or count <= max_pairs
    )
    return *max(candidates), frontier_count


def _resolve_chains(edges: DataFrame, tables: WorkingTables) -> DataFrame:
    """Return each chain's last node (``reached``), distance (``steps``) and next id (``ahead``).

    A chain is marked ``ended`` once the next id is known not to be a node. Each iteration resolves
    at least one chain if any is resolvable, so an iteration with no progress leaves only cycles.
    """
    state = tables.save(
        edges.selectExpr(
            "node",
            "parent",
            "node AS reached",
            "0L AS steps",
            "parent AS ahead",
            "parent IS NULL AS ended",
        )
    )
    prev_pending_count = None
    while (pending_count := state.filter("NOT ended").count()) not in (
        0,
        prev_pending_count,
    ):
        successors = state.selectExpr("node AS ahead", "struct(*) AS next")
        pending = state.filter("NOT ended")
        # With few pending chains, iteration overhead outweighs the joins, so batch several jumps.
        for _ in range(3 if pending_count <= min_slice_rows(edges.sparkSession) else 1):
            pending = _jump_pointers(pending, successors, pending_count)
        state = tables.save(state.filter("ended").union(pending))
        prev_pending_count = pending_count
    return state


def _jump_pointers(chains: DataFrame, successors: DataFrame, size: int) -> DataFrame:
    """Extend each chain with the chain of its ``ahead`` node. Resolved chains are unchanged."""
    return salted_join(
        chains, successors, ["ahead"], "left", left_rows=size
    ).selectExpr(
        "node",
        "parent",
        "coalesce(next.reached, reached) AS reached",
        "steps + coalesce(next.steps + 1, 0) AS steps",
        "if(next.node IS NULL, ahead, next.ahead) AS ahead",
        "coalesce(next.ended, true) AS ended",
    )


def _propagate_totals(state: DataFrame, size: int) -> DataFrame:
    """Add each node's totals to its ``ahead`` node, then double the pointer distance.

    ``lowest`` tracks the minimum id along the path. For nodes on a cycle it becomes the cycle id.
    """
    contributions = state.groupBy(F.col("ahead").alias("node")).agg(
        F.sum("tree_size").alias("given_size"), F.sum("tree_total").alias("given_total")
    )
    successors = state.selectExpr(
        "node AS ahead", "ahead AS next_ahead", "lowest AS next_lowest"
    )
    joined = salted_join(state, successors, ["ahead"], "left", left_rows=size)
    return joined.join(contributions, "node", "left").selectExpr(
        "node",
        "own",
        "next_ahead AS ahead",
        "least(lowest, next_lowest) AS lowest",
        "tree_size + coalesce(given_size, 0) AS tree_size",
        "tree_total + coalesce(given_total, 0) AS tree_total",
        "given_size IS NOT NULL AS received",
        "next_lowest < lowest AS lowered",
    )


def _correct_cycle_totals(state: DataFrame, size: int) -> DataFrame:
    """Recompute totals for nodes on cycles, which receive contributions in every iteration."""
    cycle_nodes = state.filter("received")
    cycle_ids = cycle_nodes.selectExpr("node AS ahead", "lowest")
    members = salted_join(
        state.select("ahead", "own"), cycle_ids, ["ahead"], left_rows=size
    )
    totals = members.groupBy("lowest").agg(
        F.count("*").alias("tree_size"), F.sum("own").alias("tree_total")
    )
    corrected = salted_join(
        cycle_nodes.drop("tree_size", "tree_total"), totals, ["lowest"], left_rows=size
    )
    return state.filter("NOT received").unionByName(corrected)


def _contract_edges(
    edges: DataFrame, roots: DataFrame, edge_count: int | None = None
) -> DataFrame:
    """Map edge endpoints to their roots, larger id first, dropping self-loops and duplicates."""
    for endpoint in ("node", "parent"):
        edges = salted_join(
            edges,
            roots.toDF(endpoint, f"{endpoint}_top"),
            [endpoint],
            left_rows=edge_count,
        )
    endpoint_exprs = (
        "greatest(node_top, parent_top) AS node",
        "least(node_top, parent_top) AS parent",
    )
    return edges.filter("node_top != parent_top").selectExpr(*endpoint_exprs).distinct()
