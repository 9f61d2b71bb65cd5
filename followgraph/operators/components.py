"""Connected components and k-cores."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from followgraph.blocks.graph import is_large
from followgraph.blocks.pivot import search_from_pivot
from followgraph.functions.draws import seeded_hash
from followgraph.operators.degrees import edge_counts
from followgraph.operators.edges import (
    add_reverse_edges,
    drop_null_edges,
    undirected_edges,
)
from followgraph.plans.propagation import (
    CachedGraph,
    cached_graph,
    merge_min_values,
    merge_messages,
)
from followgraph.plans.pruning import run_until_converged
from followgraph.plans.skew import join_to_endpoints, apply_bloom_filter, lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot


def relabel_by_min_id(members: DataFrame, name: str) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, <name>, size)``, labeling each group with its minimum id."""
    stored = store(members).frame
    groups = store(
        stored.groupBy("label").agg(F.min("id").alias(name), F.count("*").alias("size"))
    )
    return lookup_join(stored, groups, "label").select("id", name, "size")


def compose_labels(coarse: Snapshot, fine: Snapshot) -> Snapshot:
    """Map the labels in ``fine (id, label)`` through ``coarse``, leaving unmatched labels unchanged."""
    joined = lookup_join(
        fine.frame,
        coarse.select("id AS label", "label AS coarse_label"),
        "label",
        how="left",
    )
    return fine.derive(
        joined.selectExpr("id", "coalesce(coarse_label, label) AS label")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> Snapshot:
    """Return ``(id, label)`` by pointing each account to its lowest-hash neighbor or itself and following two hops."""
    min_hash_endpoint = F.when(
        seeded_hash(seed, "src") < seeded_hash(seed, "dst"), F.col("src")
    ).otherwise(F.col("dst"))
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("id"), min_hash_endpoint.alias("label")
    )
    parents = store(
        endpoints.groupBy("id").agg(
            F.min_by("label", seeded_hash(seed, "label")).alias("label")
        )
    )
    return replace_snapshot(parents, compose_labels(parents, parents).frame)


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(id, label)``, where accounts in the same weakly connected component share a label.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each account merges into a nearby leader,
    shrinking the graph by a constant factor. The number of iterations is logarithmic in the size of the largest
    component, regardless of its diameter.
    """
    remaining: Snapshot | None = None
    levels: list[Snapshot] = []
    while remaining is None or remaining.rows:
        graph = remaining.frame if remaining else drop_null_edges(edges)
        # Use each seed for two iterations: the second merges into a hub all the neighbors that the first missed.
        levels.append(_choose_leaders(graph, seed=len(levels) // 2))
        labeled = join_to_endpoints(graph, levels[-1], may_drop_repeats=True)
        remaining = replace_snapshot(
            remaining,
            undirected_edges(
                labeled.selectExpr("src_label AS src", "dst_label AS dst")
            ),
        )
    remaining.discard()
    return reduce(compose_labels, reversed(levels)).frame


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size)`` for the connected components, ignoring edge direction."""
    return relabel_by_min_id(component_labels(edges), "component")


def _propagate_min_priorities(graph: CachedGraph, state: DataFrame) -> DataFrame:
    messages = graph.gather(
        state.where("active"),
        where="if(turned, descendant, ancestor) IS NOT NULL",
        ancestor="min(ancestor) FILTER (WHERE NOT turned)",
        descendant="min(descendant) FILTER (WHERE turned)",
    )
    return merge_min_values(state, messages)


def _filter_relaxable_edges(edges: DataFrame, state: Snapshot) -> DataFrame:
    """Keep edges that may still lower their target's value. No future message is below the minimum active value."""

    def can_decrease(endpoint: str, column: str) -> str:
        lower_bound = state.metrics[f"least_{column}"]
        return (
            "false"
            if lower_bound is None
            else f"({endpoint}_{column} > {lower_bound}L) IS NOT false"
        )

    def can_relax(column: str) -> str:
        return f"{can_decrease('dst', column)} AND (src_active OR {can_decrease('src', column)})"

    triplets = join_to_endpoints(edges, state, "left", may_drop_repeats=True)
    return triplets.where(
        f"if(turned, {can_relax('descendant')}, {can_relax('ancestor')})"
    )


def _compute_min_priorities(
    edges: DataFrame, pivot_only: bool
) -> tuple[Snapshot, Snapshot]:
    """Return all accounts ``(id)`` and the minimum upstream and downstream priorities ``(id, ancestor, descendant)``.

    A priority is a collision-free hash of the id. Accounts that lack incoming or outgoing edges cannot be on a
    cycle and get no priority. With ``pivot_only``, only the account with the largest degree product gets one.
    """
    if pivot_only and is_large(edges):
        pivot, reachability = search_from_pivot(edges)
        flag_cols = {"ancestor": "reached", "descendant": "reaching"}
        priority_exprs = (
            f"if({flag}, xxhash64({pivot}L), NULL) AS {column}"
            for column, flag in flag_cols.items()
        )
        return reachability.select("id"), reachability.where(
            "through OR reached OR reaching"
        ).select("id", *priority_exprs)
    with cached_graph(add_reverse_edges(edges)) as graph:
        accounts = graph.save(
            edge_counts(edges), pivot="max_by(id, double(in_edges) * out_edges)"
        )
        candidates = accounts.where("in_edges > 0 AND out_edges > 0")
        is_active = (
            F.col("id") == candidates.metrics["pivot"] if pivot_only else F.lit(True)
        )
        priority = F.when(is_active, F.xxhash64("id"))
        initial_state = candidates.frame.select(
            "id", priority, priority, is_active
        ).toDF("id", "ancestor", "descendant", "active")
        metrics = {
            f"least_{column}": f"min(if(active, {column}, NULL))"
            for column in ("ancestor", "descendant")
        }
        min_priorities = run_until_converged(
            graph,
            initial_state,
            _propagate_min_priorities,
            _filter_relaxable_edges,
            **metrics,
        )
    return accounts.select("id"), min_priorities.select("id", "ancestor", "descendant")


def _prefilter_edges(
    edges: DataFrame, accounts: Snapshot, *endpoints: str
) -> DataFrame:
    """Bloom-filter edges on ``endpoints`` against ``accounts (id)``, unless a broadcast join avoids the shuffle."""
    if accounts.fits_broadcast:
        return edges
    for endpoint in endpoints:
        edges = apply_bloom_filter(
            edges, accounts.select(f"id AS {endpoint}"), endpoint
        )
    return edges


def _compute_scc_labels(edges: DataFrame) -> tuple[DataFrame, Row]:
    """Return strongly connected component labels ``(id, label)`` and the pivot's ``(label, leaks)``.

    If an account's minimum-priority ancestor and descendant are the same account, it belongs to that account's
    component. An edge whose endpoints differ on either value cannot be on a cycle. Each pass labels such accounts
    and drops such edges, splitting the remaining graph into smaller subgraphs. The first pass is a cheap search
    from a single pivot, which removes the giant component of a follower graph.
    """
    assignments = edges.where("src = dst").selectExpr(
        "src AS id", "bigint(NULL) AS label"
    )
    remaining: Snapshot | None = None
    while remaining is None or remaining.rows:
        current_edges = remaining.frame if remaining else edges.where("src <> dst")
        accounts, min_priorities = _compute_min_priorities(
            current_edges, pivot_only=remaining is None
        )
        if remaining is None:
            assignments = assignments.union(accounts.frame.selectExpr("id", "NULL"))
            has_outgoing = (
                "count_if(ancestor IS NOT NULL AND descendant IS NULL) > 0 AS leaks"
            )
            pivot = min_priorities.frame.selectExpr(
                "max(ancestor) AS label", has_outgoing
            ).first()
        else:
            accounts.discard()
        assignments = assignments.union(
            min_priorities.frame.where("ancestor = descendant").select("id", "ancestor")
        )
        unassigned = store(
            min_priorities.frame.where("(ancestor = descendant) IS NOT true")
        )
        candidate_edges = _prefilter_edges(current_edges, unassigned, "src", "dst")
        matching_edges = join_to_endpoints(
            candidate_edges, unassigned, may_drop_repeats=True
        ).where("src_ancestor <=> dst_ancestor AND src_descendant <=> dst_descendant")
        remaining = replace_snapshot(remaining, matching_edges.select("src", "dst"))
        unassigned.discard()
    remaining.discard()
    return (
        assignments.groupBy("id").agg(
            F.coalesce(F.max("label"), F.xxhash64("id")).alias("label")
        ),
        pivot,
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size, closed)`` for the components of mutually reachable accounts.

    A component is labeled with its minimum id, and is ``closed`` if it has no outgoing edges.
    """
    edges = drop_null_edges(edges).selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst"
    )
    scc_labels, pivot = _compute_scc_labels(edges)
    labels = store(scc_labels)
    in_pivot_component = F.col("label").eqNullSafe(pivot.label)
    # The search already determined whether the pivot's component has outgoing edges, so join only the other accounts.
    other_labels = store(labels.frame.where(~in_pivot_component))
    triplets = join_to_endpoints(
        _prefilter_edges(edges, other_labels, "src"),
        other_labels,
        "left",
        may_drop_repeats=True,
    )
    outgoing_edges = triplets.where(
        "src_label IS NOT NULL AND src_label IS DISTINCT FROM dst_label"
    )
    # Each outgoing edge adds a null-id row to its component, so the counts match only if the component is closed.
    is_closed = F.when(in_pivot_component, not pivot.leaks).otherwise(
        F.expr("count(id) = count(1)")
    )
    components = (
        labels.frame.union(outgoing_edges.selectExpr("NULL", "src_label"))
        .groupBy("label")
        .agg(
            F.min("id").alias("component"),
            F.count("id").alias("size"),
            is_closed.alias("closed"),
        )
    )
    return lookup_join(
        labels.frame, replace_snapshot(other_labels, components), "label"
    ).select("id", "component", "size", "closed")


def _peel_k_core(k: int, graph: CachedGraph, state: DataFrame) -> DataFrame:
    """Remove the active accounts from ``(id, core_neighbors, active)`` and decrement their neighbors' degrees."""
    degree_expr = "max(core_neighbors) - coalesce(max(lost), 0)"
    messages = graph.gather(state.where("active"), lost="count(1)")
    peeled = merge_messages(
        state.where("NOT active"),
        messages,
        core_neighbors=degree_expr,
        active=f"{degree_expr} < {k}",
    )
    return peeled.where("core_neighbors IS NOT NULL")


def _induced_edges(edges: DataFrame, state: Snapshot) -> DataFrame:
    return join_to_endpoints(edges, state.select("id"), "left_semi")


def k_core(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(id, core_neighbors)`` for the maximal subgraph in which every account has at least ``k`` neighbors.

    Edge direction, duplicates and self-loops are ignored. Accounts with degree below ``k`` are removed
    iteratively, decrementing their neighbors' degrees, until convergence.
    """
    with cached_graph(
        add_reverse_edges(undirected_edges(edges)).drop("turned"),
        skew_of=add_reverse_edges(edges),
    ) as graph:
        degrees = graph.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("core_neighbors")
        )
        initial_state = degrees.withColumn("active", F.col("core_neighbors") < k)
        return run_until_converged(
            graph, initial_state, partial(_peel_k_core, k), _induced_edges
        ).frame.drop("active")
