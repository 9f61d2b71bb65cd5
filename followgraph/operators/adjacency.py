"""Adjacency lists for export. The algorithms in this package operate on edge rows and do not need them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.operators.edges import drop_null_edges, bundle_edges, count_edge_copies
from followgraph.plans import settings
from followgraph.plans.skew import (
    HotKeys,
    aggregate_high_cardinality,
    add_row_number_per_key,
)

# Maximum chunk size, in characters, when parsing an adjacency list.
CHUNK_CHARS = 2**16


def _concat_sorted_ids(column: str) -> Column:
    return F.array_join(F.sort_array(F.collect_list(column)).cast("array<string>"), ",")


def _merge_partial_lists(partial_lists: DataFrame, *keys: str) -> DataFrame:
    """Concatenate partial lists in the order of their lowest ``dst``."""
    sorted_lists = F.sort_array(F.collect_list(F.struct("dst", "neighbors")))
    return partial_lists.groupBy(*keys).agg(
        F.min("dst").alias("dst"),
        F.sum("degree").alias("degree"),
        F.array_join(sorted_lists["neighbors"], ",").alias("neighbors"),
    )


def _to_partial_lists(counted_edges: DataFrame) -> DataFrame:
    """Convert each row to a partial list containing ``dst`` repeated ``copies`` times."""
    neighbors_expr = "concat(dst, repeat(concat(',', dst), copies - 1))"
    return counted_edges.selectExpr(
        "*", "copies AS degree", f"{neighbors_expr} AS neighbors"
    )


def _build_non_hub_lists(
    edges: DataFrame, hot_keys: HotKeys, include_sinks: bool
) -> DataFrame:
    entries = (
        edges.union(edges.select("dst").distinct().selectExpr("dst", "NULL"))
        if include_sinks
        else edges
    )
    # Map-side aggregation doesn't shrink lists, so shuffle the raw rows and aggregate once.
    return (
        hot_keys.other_rows(entries)
        .repartition("src")
        .groupBy("src")
        .agg(
            F.count("dst").alias("degree"), _concat_sorted_ids("dst").alias("neighbors")
        )
    )


def build_adjacency_lists(
    edges: DataFrame, include_sinks: bool = True, split_long: bool = False
) -> DataFrame:
    """Return ``(id, degree, neighbors)``, listing each account's followees as ascending comma-separated ids.

    Duplicates are kept. With ``include_sinks``, accounts with no outgoing edges get an empty string. A high-degree
    account's list is sorted and formatted in chunks across tasks; only the formatted strings go to a single task,
    since they form one output value. With ``split_long``, such an account gets several bounded-length rows instead.
    """
    edges = drop_null_edges(edges)
    hot_keys = HotKeys(edges, "src")
    lists = _build_non_hub_lists(edges, hot_keys, include_sinks)
    if hot_keys and split_long:
        partial_lists = _to_partial_lists(
            hot_keys.scatter(bundle_edges(hot_keys.hot_rows(edges)))
        )
        lists = lists.unionByName(
            _merge_partial_lists(partial_lists, *hot_keys.join_keys).select(
                lists.columns
            )
        )
    elif hot_keys:
        partial_lists = _to_partial_lists(
            hot_keys.ordered_pieces(count_edge_copies(hot_keys.hot_rows(edges)), "dst")
        )
        lists = lists.unionByName(
            _merge_partial_lists(
                _merge_partial_lists(partial_lists, "src", "piece"), "src"
            ).select(lists.columns)
        )
    return lists.withColumnRenamed("src", "id")


def explode_adjacency_lists(lists: DataFrame) -> DataFrame:
    """Explode ``lists (id, neighbors)`` into one ``(src, dst)`` row per entry.

    Lists are first split into chunks at commas, so a hub's list is never held as one array or parsed by one task.
    """
    chunk_expr = f"explode(regexp_extract_all(neighbors, '(.{{1,{CHUNK_CHARS}}})(?:,|$)')) AS chunk"
    chunks = lists.selectExpr("id AS src", chunk_expr).hint("rebalance")
    return chunks.selectExpr(
        "src", "explode(CAST(split(chunk, ',') AS array<bigint>)) AS dst"
    )


def paginate_followers(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return ``(id, page, size, followers)``: each account's distinct followers, ascending, in 1-based pages."""
    distinct_edges = aggregate_high_cardinality(
        edges.where("src <> dst"), "src", "dst", copies="count(1)"
    ).drop("copies")
    hot_keys = HotKeys(drop_null_edges(edges), "dst")
    num_partitions = settings.estimate_grouping_partitions(
        edges.sparkSession, hot_keys.estimated_rows
    )
    numbered = add_row_number_per_key(distinct_edges, hot_keys, "src", num_partitions)
    return numbered.groupBy(
        F.col("dst").alias("id"),
        F.expr(f"int((position - 1) div {page_size} + 1) AS page"),
    ).agg(
        F.count("*").cast("int").alias("size"),
        _concat_sorted_ids("src").alias("followers"),
    )
