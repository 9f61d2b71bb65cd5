"""Data quality checks for a crawl: file audits and comparisons with the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.edges import drop_null_edges, simple_edges
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import store
from followgraph.sources.text import edge_line_class


def audit_edge_files(lines: DataFrame) -> DataFrame:
    """Count ``lines (file_name, line_no, line)`` by file and class, and find the first line to fail a strict load."""
    counts = [
        F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
        for kind in ("blank", "short", "edge", "unreadable")
    ]
    first_bad_line = F.expr(
        "min(if(kind IN ('short', 'unreadable'), line_no, NULL)) AS first_bad_line"
    )
    classified = lines.withColumn("kind", edge_line_class())
    return classified.groupBy("file_name").agg(
        F.count("*").alias("line_count"), *counts, first_bad_line
    )


def crawl_diff(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Return ``(src, dst, change)`` for the edges that a crawl has 'added' or 'removed'.

    A crawl can miss entire accounts, so only accounts with outgoing edges in both inputs are compared.
    """
    tagged_edges = drop_null_edges(stored).selectExpr(
        "*", "true AS in_stored", "false AS in_crawl"
    )
    tagged_edges = tagged_edges.union(
        drop_null_edges(crawled).selectExpr("*", "false", "true")
    )
    presence_flags = [F.max(flag).alias(flag) for flag in ("in_stored", "in_crawl")]
    distinct_edges = store(
        tagged_edges.groupBy("src", "dst").agg(*presence_flags)
    ).frame
    common_sources = store(
        distinct_edges.groupBy("src")
        .agg(*presence_flags)
        .where("in_stored AND in_crawl")
        .select("src")
    )
    changed_edges = lookup_join(
        distinct_edges.where("in_stored <> in_crawl"), common_sources, "src"
    )
    return changed_edges.selectExpr(
        "src", "dst", "if(in_crawl, 'added', 'removed') AS change"
    )


def crawl_coverage(edges: DataFrame, reported: DataFrame) -> DataFrame:
    """Return ``(id, reported, crawled, coverage)``: crawled followers versus the maximum ``reported (id, value)``."""
    crawled = simple_edges(edges).selectExpr(
        "dst AS id", "double(NULL) AS value", "1L AS crawled"
    )
    return (
        crawled.union(reported.selectExpr("id", "value", "0L"))
        .groupBy("id")
        .agg(F.max("value").alias("reported"), F.sum("crawled").alias("crawled"))
        .withColumn("coverage", F.expr("if(reported >= 1, crawled / reported, NULL)"))
    )
