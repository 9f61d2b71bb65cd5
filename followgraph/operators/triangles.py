"""Enumerate and count directed triangles: cycles ``a -> b -> c -> a``.

Accounts are ranked by degree, and each cycle is found only from its lowest-ranked account, as a two-hop path through
that account plus a closing edge. An account has at most sqrt(2 * edges) higher-ranked neighbors, which avoids the
row explosion that paths through hubs cause in a naive self-join (Chiba and Nishizeki, 1985).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.functions.draws import uniform_draw
from followgraph.operators.degrees import account_degrees
from followgraph.operators.edges import (
    drop_null_edges,
    count_edge_copies,
    edge_endpoints,
    simple_edges,
)
from followgraph.plans import settings
from followgraph.plans.scratch import scratch_scope
from followgraph.plans.skew import (
    join_to_endpoints,
    join_many_to_many,
    lookup_join,
    salt_join_keys,
)
from followgraph.plans.snapshot import Snapshot, store
from followgraph.sources.tables import create_local_df

log = logging.getLogger(__name__)

RULES = ("simple", "closing_edges", "closed_paths")
STRATEGIES = ("auto", "shuffle", "broadcast")

# Only degrees above this threshold are looked up. Few accounts exceed it, so the table can usually be broadcast.
LOW_DEGREE = 32
# Degrees only guide the search, so they are estimated from a 1-in-N sample of the edges.
EDGES_PER_DEGREE_SAMPLE = 8
# Salt the path join if one account could produce more than this multiple of ``max_rows_per_key`` paths.
DENSE_BLOCK_KEYS = 20

_RISES = "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
_LESSER_DEGREE = "least(src_degree, dst_degree)"

# Initial sample size for an estimate: about this many edges or this fraction of them, whichever is smaller.
FIRST_SAMPLE_EDGES = 400_000
FIRST_SAMPLE_SHARE = 0.25
# Accept an estimate once this many standard errors fit within the error tolerance.
STANDARD_ERRORS = 4
# Pad the standard error in case the sample missed an edge with this many triangles.
UNSEEN_TRIANGLES = 16


def _high_degrees(edges: DataFrame) -> Snapshot:
    sample = edges.where(F.hash("src", "dst") % EDGES_PER_DEGREE_SAMPLE == 0)
    counts = (
        edge_endpoints(sample)
        .groupBy("id")
        .agg((F.count("*") * EDGES_PER_DEGREE_SAMPLE).alias("degree"))
    )
    return store(counts.where(F.col("degree") > LOW_DEGREE))


def _join_degrees(pairs: DataFrame, degrees: Snapshot, edges: DataFrame) -> DataFrame:
    joined = join_to_endpoints(
        pairs, degrees, "left", skew_of=edges, may_drop_repeats=True
    )
    return joined.fillna(LOW_DEGREE, ["src_degree", "dst_degree"])


def with_degrees(pairs: DataFrame, edges: DataFrame) -> Snapshot:
    """Materialize distinct ``pairs`` with endpoint degrees estimated from ``edges`` and floored at ``LOW_DEGREE``."""
    density_expr = f"max(if(src = dst, 0, {_LESSER_DEGREE}))"
    return store(
        _join_degrees(pairs, _high_degrees(edges), edges), densest=density_expr
    )


def _join_hint(ranked: Snapshot, strategy: str) -> Callable[[DataFrame], DataFrame]:
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if strategy == "broadcast":
        if ranked.fits_broadcast:
            return F.broadcast
        log.warning(
            "%d edges are too many to broadcast; shuffling them instead", ranked.rows
        )
    return lambda df: df if strategy == "auto" else df.hint("merge")


def _join_closing_edges(
    ranked: Snapshot,
    incoming: DataFrame,
    outgoing: DataFrame,
    closing: DataFrame,
    strategy: str,
) -> DataFrame:
    """Join ``incoming (a, b, a_degree)`` to ``outgoing (b, c, c_degree)``, then ``closing (c, a, lesser_degree)``."""
    apply_hint = _join_hint(ranked, strategy)
    max_rows = settings.max_rows_per_key(incoming.sparkSession)
    salt_cols = []
    # Only in a dense subgraph can a triangle's lowest-ranked account produce too many paths for one task.
    max_higher_neighbors = min(
        ranked.metrics["densest"] or 0, math.sqrt(2 * ranked.rows)
    )
    if (max_higher_neighbors / 2) ** 2 > DENSE_BLOCK_KEYS * max_rows:
        incoming, outgoing, salt_cols = salt_join_keys(
            incoming, outgoing, ["b"], max_rows
        )
    paths = incoming.join(
        outgoing.hint("merge") if salt_cols else apply_hint(outgoing), ["b", *salt_cols]
    ).where("a <> c")

    # An edge's smaller endpoint degree bounds the paths it closes; salt edges between two hubs to avoid skew.
    paths = paths.selectExpr(
        "*",
        f"int(pmod(xxhash64(b), least(a_degree, c_degree) div {max_rows} + 1)) AS shard",
    )
    closing = closing.selectExpr(
        "*", f"explode(sequence(0, int(lesser_degree div {max_rows}))) AS shard"
    )
    return paths.join(apply_hint(closing), ["c", "a", "shard"])


def find_three_cycles(
    ranked: Snapshot, label: str = "NULL", strategy: str = "auto"
) -> DataFrame:
    """Find each cycle of three distinct accounts in :func:`with_degrees` output once, in an arbitrary rotation.

    Returns ``(a, b, c, ab, bc, ca)``, where the last three hold the SQL expression ``label`` evaluated on each edge.
    """
    edges = ranked.frame.where("src <> dst")
    incoming = edges.where(f"NOT ({_RISES})").selectExpr(
        "src AS a", "dst AS b", "src_degree AS a_degree", f"{label} AS ab"
    )
    outgoing = edges.where(_RISES).selectExpr(
        "src AS b", "dst AS c", "dst_degree AS c_degree", f"{label} AS bc"
    )
    closing = edges.selectExpr(
        "src AS c", "dst AS a", f"{label} AS ca", f"{_LESSER_DEGREE} AS lesser_degree"
    )
    return _join_closing_edges(ranked, incoming, outgoing, closing, strategy).select(
        "a", "b", "c", "ab", "bc", "ca"
    )


def undirected_triangles(ranked: Snapshot, signed: str) -> DataFrame:
    """Return one ``(a, b, c, ab, ac, bc)`` row per undirected triangle in :func:`with_degrees` output.

    The last three columns hold each link's ``signed`` column value, negated when the link is traversed in reverse.
    """
    links = ranked.frame.selectExpr(
        f"if({_RISES}, src, dst) AS low",
        f"if({_RISES}, dst, src) AS high",
        f"if({_RISES}, {signed}, -{signed}) AS upward",
        "greatest(src_degree, dst_degree) AS high_degree",
        f"{_LESSER_DEGREE} AS lesser_degree",
    )
    incoming = links.selectExpr(
        "high AS a", "low AS b", "high_degree AS a_degree", "-upward AS ab"
    )
    outgoing = links.selectExpr(
        "low AS b", "high AS c", "high_degree AS c_degree", "upward AS bc"
    )
    closing = links.selectExpr("high AS c", "low AS a", "upward AS ac", "lesser_degree")
    # Spark pushes this predicate down into the first join, halving the number of paths.
    triangles = _join_closing_edges(ranked, incoming, outgoing, closing, "auto").where(
        "(a_degree, a) < (c_degree, c)"
    )
    return triangles.select("a", "b", "c", "ab", "ac", "bc")


def canonicalize_cycles(cycles: DataFrame) -> DataFrame:
    """Rotate each cycle ``(a, b, c)`` so that ``a`` is its lowest id. Other columns are unchanged."""
    return cycles.withColumns(
        {
            "a": F.least("a", "b", "c"),
            "b": F.expr("CASE least(a, b, c) WHEN a THEN b WHEN b THEN c ELSE a END"),
            "c": F.expr("CASE least(a, b, c) WHEN a THEN c WHEN b THEN a ELSE b END"),
        }
    )


def list_triangles(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Return every cycle ``(a, b, c)`` of three distinct accounts, starting at its lowest id."""
    return canonicalize_cycles(
        find_three_cycles(
            with_degrees(simple_edges(edges), edges), strategy=strategy
        ).select("a", "b", "c")
    )


def _self_loop_cycles(pairs: DataFrame) -> DataFrame:
    """Find walks ``x -> x -> y -> x`` over a self-loop and a mutual follow, with the multiplicity of each edge."""
    self_loops = store(pairs.where("src = dst").selectExpr("src AS x", "copies AS xx"))
    both_directions = pairs.selectExpr(
        "stack(2, src, dst, copies, 0L, dst, src, 0L, copies) AS (x, y, xy, yx)"
    )
    return (
        lookup_join(both_directions, self_loops, "x")
        .groupBy("x", "y", "xx")
        .agg(F.max("xy").alias("xy"), F.max("yx").alias("yx"))
        .where("xy > 0 AND yx > 0")
    )


def count_closed_walks(
    edges: DataFrame, rule: str, strategy: str = "auto"
) -> DataFrame:
    """Return ``(walks)``, the number of closed walks ``a -> b -> c -> a``, allowing self-loops.

    ``rule`` controls how duplicate edges count. ``closing_edges`` weights a walk by the multiplicity of its last edge
    and excludes it if that edge is a self-loop. ``closed_paths`` weights it by the product of its first two edges'
    multiplicities. Each cycle is found once and weighted for all its rotations, so duplicates add no work.
    """
    weights = {
        "closing_edges": ("ab + bc + ca", "if(x = y, 0, xy + yx)"),
        "closed_paths": (
            "ab * bc + bc * ca + ca * ab",
            "if(x = y, xx * xx, xx * xy + xy * yx + yx * xx)",
        ),
    }
    if rule not in weights:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    cycle_weight, self_loop_weight = weights[rule]
    ranked = with_degrees(count_edge_copies(edges), edges)
    weighted = find_three_cycles(ranked, "copies", strategy).selectExpr(
        f"{cycle_weight} AS walks"
    )
    weighted = weighted.union(
        _self_loop_cycles(ranked.frame).selectExpr(self_loop_weight)
    )
    return weighted.selectExpr("coalesce(sum(walks), 0) AS walks")


def count_triangles(
    edges: DataFrame, rule: str = "simple", strategy: str = "auto"
) -> DataFrame:
    """Return ``(triangles)``, the number of directed triangles.

    Rule ``simple`` ignores duplicate edges and self-loops; the others divide :func:`count_closed_walks` by three. All
    rules agree on a simple graph. ``strategy`` selects the join strategy and never changes the count: ``auto`` lets
    Spark choose, and ``broadcast`` falls back to ``shuffle`` if the edges exceed the broadcast size limit.
    """
    if rule == "simple":
        return list_triangles(edges, strategy).agg(F.count("*").alias("triangles"))
    return count_closed_walks(edges, rule, strategy).selectExpr(
        "walks div 3 AS triangles"
    )


def _count_sampled_triangles(
    edges: DataFrame, degrees: Snapshot, is_sampled: Column
) -> tuple[int, float]:
    """Return the sampled triangle count and the sum of squared per-edge counts.

    A triangle is counted if the edge into its lowest-ranked account satisfies ``is_sampled``. As long as the sample
    and its paths can be broadcast, all other edges are scanned without a shuffle.
    """
    incoming = _join_degrees(edges.where(is_sampled), degrees, edges).where(
        f"NOT ({_RISES})"
    )
    sample = store(incoming.selectExpr("src AS a", "dst AS b").distinct())
    outgoing = (
        _join_degrees(edges, degrees, edges)
        .where(_RISES)
        .selectExpr("src AS b", "dst AS c")
    )
    if sample.fits_broadcast:
        paths = store(outgoing.join(sample.join_side(), "b").where("a <> c"))
    else:
        paths = store(
            join_many_to_many(
                sample.frame, store(outgoing.distinct()).frame, "b"
            ).where("a <> c")
        )
    closing = edges.selectExpr("src AS c", "dst AS a")
    closing = closing if paths.fits_broadcast else closing.distinct()
    closing = store(
        closing.join(
            paths.select("c", "a").join_side(), ["c", "a"], "left_semi"
        ).distinct()
    )
    per_edge = (
        lookup_join(paths.frame, closing, "c", "a")
        .groupBy("a", "b")
        .agg(F.count_distinct("c").alias("found"))
    )
    return per_edge.selectExpr(
        "coalesce(sum(found), 0)", "coalesce(sum(pow(found, 2)), 0)"
    ).first()


def _is_within_tolerance(
    share: float, estimate: float, sum_squares: float, tolerance: float
) -> bool:
    variance = (1 - share) * (sum_squares / share + (UNSEEN_TRIANGLES / share) ** 2)
    return STANDARD_ERRORS * math.sqrt(variance) <= max(
        tolerance * estimate, 10 * math.sqrt(max(estimate, 100))
    )


def estimate_triangle_count(
    edges: DataFrame, tolerance: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return ``(triangles)``, a reproducible estimate of the triangle count.

    The target error is ``tolerance`` times the count or ten times its square root, whichever is larger. Edges are
    sampled before any shuffle, and each triangle is attributed to exactly one of its edges. The sample grows
    incrementally, reusing earlier counts, until its estimated standard error is small enough.
    """
    spark = edges.sparkSession
    draw = uniform_draw(seed, "src", "dst")
    share = 0.0
    next_share = min(FIRST_SAMPLE_SHARE, FIRST_SAMPLE_EDGES / max(edges.count(), 1))
    edges = edges.where("src <> dst").select("src", "dst")
    count = 0
    sum_squares = 0.0
    degrees = _high_degrees(edges)
    while next_share > share:
        with scratch_scope(spark):
            batch_count, batch_squares = _count_sampled_triangles(
                edges, degrees, (draw >= share) & (draw < next_share)
            )
        share = next_share
        count = count + batch_count
        sum_squares = sum_squares + batch_squares
        # A sample with few triangles is unreliable, so limit how much it grows per iteration.
        while next_share < 16 * share and not _is_within_tolerance(
            next_share, count / share, sum_squares / share, tolerance
        ):
            next_share = min(1.0, 1.5 * next_share)
    degrees.discard()
    return create_local_df(spark, [(round(count / share),)], "triangles bigint")


def account_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(id, open_paths, triangles, closure)``: two-hop paths through each account and the fraction closed."""
    paths = account_degrees(edges).selectExpr(
        "id", "followers * followees - mutuals AS open_paths"
    )
    triangle_counts = (
        list_triangles(edges)
        .selectExpr("explode(array(a, b, c)) AS id")
        .groupBy("id")
        .count()
    )
    joined = paths.join(triangle_counts, "id", "left").selectExpr(
        "id", "open_paths", "coalesce(count, 0) AS triangles"
    )
    return joined.withColumn("closure", F.try_divide("triangles", "open_paths"))


def edge_triangles(edges: DataFrame) -> DataFrame:
    """Return triangle counts ``(src, dst, triangles)`` for each distinct edge in at least one triangle."""
    triangle_edges = list_triangles(edges).selectExpr(
        "stack(3, a, b, b, c, c, a) AS (src, dst)"
    )
    return triangle_edges.groupBy("src", "dst").agg(F.count("*").alias("triangles"))


def id_bound_sweep(
    edges: DataFrame, bounds: Sequence[int | None] = (99, 1000, 10000, None)
) -> DataFrame:
    """Return subgraph counts ``(id_bound, edges, accounts, paths, triangles)`` for each inclusive upper bound on id.

    A bound of None includes all ids. Triangles are enumerated once for all bounds.
    """
    labeled_bounds = {
        "none" if bound is None else str(bound): bound for bound in bounds
    }

    def explode_by_bound(df: DataFrame, *id_cols: str) -> DataFrame:
        matching_labels = [
            (
                F.lit(label)
                if bound is None
                else F.when(F.greatest(*id_cols) <= bound, label)
            )
            for label, bound in labeled_bounds.items()
        ]
        return df.withColumn("id_bound", F.explode(F.array(*matching_labels))).where(
            "id_bound IS NOT NULL"
        )

    accounts = (
        explode_by_bound(drop_null_edges(edges), "src", "dst")
        .selectExpr(
            "id_bound", "stack(2, src, 0, 1, dst, 1, 0) AS (id, incoming, outgoing)"
        )
        .groupBy("id_bound", "id")
        .agg(
            F.sum("outgoing").alias("edges"),
            F.expr("sum(incoming) * sum(outgoing) AS paths"),
        )
        .selectExpr("id_bound", "edges", "1L AS accounts", "paths", "0L AS triangles")
    )
    triangles = explode_by_bound(list_triangles(edges), "a", "b", "c").selectExpr(
        "id_bound", "0L", "0L", "0L", "1L"
    )
    zeros = create_local_df(
        edges.sparkSession,
        [(label, 0, 0, 0, 0) for label in labeled_bounds],
        accounts.schema.toDDL(),
    )
    totals = [
        F.sum(name).alias(name) for name in ("edges", "accounts", "paths", "triangles")
    ]
    return accounts.union(triangles).union(zeros).groupBy("id_bound").agg(*totals)
