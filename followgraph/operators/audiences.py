"""Audience overlap and similarity. An account's audience is its set of distinct followers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.draws import seeded_hash
from followgraph.operators.degrees import follower_counts
from followgraph.operators.edges import simple_edges
from followgraph.plans.skew import join_many_to_many, lookup_join
from followgraph.plans.snapshot import store
from followgraph.sources.tables import create_local_df

# Capped because the overlap report has one row per pair of accounts.
MAX_REPORT_ACCOUNTS = 500
# Followers of more accounts than this generate candidates only when a similar pair could otherwise be missed.
LOW_ACTIVITY_THRESHOLD = 64


def _count_follow_patterns(edges: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Count accounts by the exact subset of two or more ``ids`` they follow. ``members`` holds indexes into ``ids``."""
    bit_positions = [(dst, *divmod(index, 64)) for index, dst in enumerate(ids)]
    bit_lookup = create_local_df(
        edges.sparkSession, bit_positions, "dst bigint, word int, bit int"
    )
    bitmask_exprs = [
        f"bit_or(if(word = {word}, shiftleft(1L, bit), 0L))"
        for word in range(len(ids) // 64 + 1)
    ]
    is_member = "getbit(pattern[int(index div 64)], index % 64) = 1"
    return (
        edges.where("src <> dst")
        .join(F.broadcast(bit_lookup), "dst")
        .groupBy("src")
        .agg(
            F.expr(f"array({', '.join(bitmask_exprs)}) AS pattern"),
            F.expr("min(dst) < max(dst) AS several"),
        )
        .where("several")
        .groupBy("pattern")
        .count()
        .selectExpr(
            f"filter(sequence(0, {64 * len(bitmask_exprs) - 1}), index -> {is_member}) AS members",
            "count",
        )
    )


def audience_overlap(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(a, b, shared, jaccard)`` for every pair of the ``k`` most followed accounts, with ``a < b``.

    Followers are first grouped by which of the ``k`` accounts they follow. There are few distinct patterns, so
    the patterns are exploded into pairs rather than the individual followers.
    """
    if k > MAX_REPORT_ACCOUNTS:
        raise ValueError(
            f"k must be at most {MAX_REPORT_ACCOUNTS}; use similar_audiences to search all accounts"
        )
    top_accounts = sorted(
        follower_counts(simple_edges(edges))
        .orderBy(F.desc("followers"), "id")
        .limit(k)
        .collect()
    )
    shared_counts = (
        _count_follow_patterns(edges, [account.id for account in top_accounts])
        .selectExpr("count", "members", "posexplode(members) AS (position, first)")
        .selectExpr(
            "count",
            "first",
            "explode(slice(members, position + 2, size(members))) AS second",
        )
        .groupBy("first", "second")
        .agg(F.sum("count").alias("shared"))
    )
    pair_rows = [
        (i, j, a.id, b.id, a.followers + b.followers)
        for (i, a), (j, b) in combinations(enumerate(top_accounts), 2)
    ]
    pairs = create_local_df(
        edges.sparkSession,
        pair_rows,
        "first int, second int, a bigint, b bigint, sizes bigint",
    )
    overlaps = pairs.join(shared_counts, ["first", "second"], "left").fillna(
        {"shared": 0}
    )
    return overlaps.selectExpr(
        "a", "b", "shared", "shared / (sizes - shared) AS jaccard"
    )


def _add_activity_cutoffs(edges: DataFrame, threshold: float) -> DataFrame:
    """Add the follower's ``activity`` and the followed account's prefix ``cutoff`` to ``edges (src, dst, size)``.

    Activity is a follower's out-degree. ``busy`` counts an account's followers with activity above its cutoff,
    and is less than the minimum overlap required for a similar pair. Where it is cheap to do so, ``busy`` is kept
    below half that overlap, which leaves far fewer candidates to verify.
    """
    activity = store(edges.groupBy("src").agg(F.count("*").alias("activity")))
    with_activity = lookup_join(edges, activity, "src")
    suffix_size = F.col("size") - F.sum("count").over(
        Window.partitionBy("dst").orderBy("activity")
    )
    share_at_or_above = F.expr("(busy + count) / size")
    cutoffs = store(
        with_activity.groupBy("dst", "size", "activity")
        .count()
        .withColumn("busy", suffix_size)
        .where(
            share_at_or_above
            >= F.when(F.col("activity") > LOW_ACTIVITY_THRESHOLD, threshold).otherwise(
                threshold / 2
            )
        )
        .groupBy("dst")
        .agg(F.max("activity").alias("cutoff"), F.min("busy").alias("busy"))
    )
    return store(
        lookup_join(with_activity.where("activity > 1"), cutoffs, "dst", skew_of=edges)
    ).frame


def _find_similar_pairs(edges: DataFrame, threshold: float) -> DataFrame:
    """Return ``(a, b, shared, jaccard)`` for similar pairs in ``edges (src, dst, size)``. Either id may come first."""
    with_cutoffs = _add_activity_cutoffs(edges, threshold)
    prefix_edges = with_cutoffs.where("activity <= cutoff")
    left = prefix_edges.selectExpr(
        "src", "dst AS a", "size AS a_size", "cutoff AS a_cutoff", "busy"
    )
    right = prefix_edges.selectExpr(
        "src", "dst AS b", "size AS b_size", "cutoff AS b_cutoff"
    )
    # Account a has the lower cutoff, so the only shared followers not counted here are those above a's cutoff.
    candidates = store(
        join_many_to_many(left, right, "src")
        .where("a_cutoff < b_cutoff OR (a_cutoff = b_cutoff AND a < b)")
        .where(F.expr("least(a_size, b_size) / greatest(a_size, b_size)") >= threshold)
        .groupBy("a", "b")
        .agg(
            F.expr("max(a_size + b_size) AS sizes"),
            F.count("*").alias("shared"),
            F.max("busy").alias("busy"),
        )
        .where(F.expr("(shared + busy) / (sizes - shared - busy)") >= threshold)
        .drop("busy")
    ).frame
    suffix_edges = with_cutoffs.where("activity > cutoff").selectExpr("src", "dst AS a")
    suffix_candidates = join_many_to_many(candidates.drop("shared"), suffix_edges, "a")
    suffix_matches = suffix_candidates.join(
        with_cutoffs.selectExpr("src", "dst AS b"), ["src", "b"], "left_semi"
    )
    return (
        candidates.union(suffix_matches.selectExpr("a", "b", "sizes", "1L"))
        .groupBy("a", "b")
        .agg(
            F.sum("shared").alias("shared"),
            F.expr("sum(shared) / (max(sizes) - sum(shared)) AS jaccard"),
        )
        .where(F.col("jaccard") >= threshold)
    )


def find_similar_audiences(
    edges: DataFrame, threshold: float = 0.5, min_followers: int = 10
) -> DataFrame:
    """Return ``(a, b, shared, jaccard)`` for all pairs ``a < b`` with audience Jaccard similarity >= ``threshold``.

    The result is exact. Identical audiences are deduplicated before the search. Candidates are generated by prefix
    filtering (Chaudhuri, Ganti and Kaushik, 2006): similar accounts must share many of their least active
    followers, so a follower who follows nearly everyone generates no candidates and is only used in verification.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    distinct_edges = store(simple_edges(edges)).frame
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    hashes = [
        F.bit_xor(seeded_hash(seed, "src")).alias(f"hash_{seed}") for seed in (1, 2)
    ]
    fingerprints = distinct_edges.groupBy("dst").agg(
        F.count("*").alias("size"), *hashes
    )
    accounts = store(fingerprints.where(F.col("size") >= min_followers)).frame
    audiences = store(
        accounts.groupBy(*fingerprint_cols).agg(
            F.min("dst").alias("leader"), F.count("*").alias("members")
        )
    )

    leader_edges = lookup_join(
        distinct_edges, audiences.select("leader AS dst", "size"), "dst"
    )
    identical_pairs = audiences.frame.where("members > 1").selectExpr(
        "leader", "leader", "size", "1D"
    )
    pairs = store(
        _find_similar_pairs(leader_edges, threshold).union(identical_pairs)
    ).frame

    members = lookup_join(accounts, audiences, *fingerprint_cols)
    for side in ("a", "b"):
        pairs = join_many_to_many(
            pairs,
            members.selectExpr(f"leader AS {side}", f"dst AS {side}_member"),
            side,
        )
    return pairs.where("a <> b OR a_member < b_member").selectExpr(
        "least(a_member, b_member) AS a",
        "greatest(a_member, b_member) AS b",
        "shared",
        "jaccard",
    )
