"""Triad census (Holland and Leinhardt, 1976): counts of each pattern of directed edges among three accounts.

Open triads far outnumber edges, so they are derived from counts of *wedges* (pairs of links that share an account).
Only triangles are enumerated, each from its lowest-degree account, and their three wedges are then subtracted.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from followgraph.functions.named import named_columns
from followgraph.operators.triangles import undirected_triangles, with_degrees
from followgraph.sources.tables import create_local_df

# Link direction relative to one endpoint; negate it for the other endpoint.
OUT, MUTUAL, IN = 1, 0, -1

# Open patterns are keyed by the center account's two link directions, closed patterns by their three wedges.
OPEN_PATTERNS = {
    (OUT, OUT): "021D",
    (IN, IN): "021U",
    (IN, OUT): "021C",
    (IN, MUTUAL): "111D",
    (MUTUAL, OUT): "111U",
    (MUTUAL, MUTUAL): "201",
}
CLOSED_PATTERNS = {
    ("021C", "021D", "021U"): "030T",
    ("021C", "021C", "021C"): "030C",
    ("021D", "111D", "111D"): "120D",
    ("021U", "111U", "111U"): "120U",
    ("021C", "111D", "111U"): "120C",
    ("111D", "111U", "201"): "210",
    ("201", "201", "201"): "300",
}


def _count_wedges(links: DataFrame) -> Counter[str]:
    def count_expr(kind: int) -> str:
        return f"count_if(kind = {kind})"

    wedges = {
        pattern: (
            f"{count_expr(a)} * {count_expr(b)}"
            if a != b
            else f"{count_expr(a)} * ({count_expr(a)} - 1) div 2"
        )
        for (a, b), pattern in OPEN_PATTERNS.items()
    }
    per_account = (
        links.selectExpr("stack(2, src, kind, dst, -kind) AS (id, kind)")
        .groupBy("id")
        .agg(*named_columns(**wedges))
    )
    return Counter(
        per_account.agg(
            *named_columns(**{name: f"nvl(sum(`{name}`), 0)" for name in wedges})
        )
        .first()
        .asDict()
    )


def triad_census(edges: DataFrame) -> DataFrame:
    """Return exact counts ``(pattern, triads)`` of the 13 connected patterns, ignoring duplicates and self-loops."""
    canonical = edges.where("src <> dst").selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        f"if(src < dst, {OUT}, {IN}) AS kind",
    )
    links = with_degrees(
        canonical.groupBy("src", "dst").agg(
            *named_columns(kind="int((min(kind) + max(kind)) / 2)")
        ),
        edges,
    )
    census = _count_wedges(links.frame)
    for ab, ac, bc, triangles in (
        undirected_triangles(links, signed="kind")
        .groupBy("ab", "ac", "bc")
        .count()
        .collect()
    ):
        wedge_patterns = sorted(
            OPEN_PATTERNS[tuple(sorted(wedge))]
            for wedge in ((ab, ac), (-ab, bc), (-ac, -bc))
        )
        census[CLOSED_PATTERNS[tuple(wedge_patterns)]] += triangles
        for wedge_pattern in wedge_patterns:
            census[wedge_pattern] -= triangles
    links.discard()
    patterns = [*OPEN_PATTERNS.values(), *CLOSED_PATTERNS.values()]
    return create_local_df(
        edges.sparkSession,
        [(name, census[name]) for name in patterns],
        "pattern string, triads bigint",
    )
