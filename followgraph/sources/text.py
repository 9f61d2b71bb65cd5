"""Readers for directories of headerless, comma-separated text files.

The ``parse_*`` functions accept any batch or streaming DataFrame with a ``line`` column. Blank lines are always
skipped. Any other line that cannot be parsed fails the job with ``on_bad="fail"`` and is dropped with
``on_bad="drop"``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.fields import as_integer, parse_number, field, is_blank
from followgraph.functions.records import strip_record_brackets

BAD_LINE_POLICIES = ("fail", "drop")

# Traversal state file format: status codes, the sentinel distance for unvisited accounts, and the maximum distance.
ACTIVE, VISITED, UNVISITED = "A", "V", "U"
UNVISITED_DIST = 10000
MAX_DIST = 2**31 - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files in a directory, as ``(line)``.

    A leading byte order mark is not included in a file's first line.
    """
    return spark.read.text(path).toDF("line")


def _parse(
    lines_df: DataFrame, fields: Mapping[str, Column], record_type: str, on_bad: str
) -> DataFrame:
    if on_bad not in BAD_LINE_POLICIES:
        raise ValueError(f"on_bad must be one of {BAD_LINE_POLICIES}, not {on_bad!r}")
    line = F.col("line")
    is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
    records = F.when(is_valid, F.array(F.struct(*fields)))
    if on_bad == "fail":
        records = records.when(
            ~is_blank(line),
            F.raise_error(F.concat(F.lit(f"bad {record_type} line: "), line)),
        )
    # Use a generator instead of a filter so each line is parsed once and predicate pushdown cannot bypass validation.
    return lines_df.withColumns(dict(fields)).select(F.inline(records))


def integer_fields(*names: str) -> dict[str, Column]:
    """Build expressions that parse the leading fields of ``line`` as integers, with null for malformed fields."""
    return {
        name: as_integer(field(F.col("line"), position))
        for position, name in enumerate(names, 1)
    }


def parse_edges(lines_df: DataFrame, on_bad: str = "fail") -> DataFrame:
    """``follower,followed`` lines as ``(src, dst)``; later fields are ignored."""
    return _parse(lines_df, integer_fields("src", "dst"), "edge", on_bad)


def parse_points(lines_df: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Parse ``id,count`` lines into ``(id, value)``, ignoring extra fields."""
    return _parse(
        lines_df,
        {**integer_fields("id"), "value": parse_number(field(F.col("line"), 2))},
        "point",
        on_bad,
    )


def parse_centroids(
    lines_df: DataFrame, on_bad: str = "fail", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``centroid`` or ``centroid,previous`` lines into ``(*keep, centroid)``."""
    fields = {name: F.col(name) for name in keep} | {
        "centroid": parse_number(field(F.col("line"), 1))
    }
    return _parse(lines_df, fields, "centroid", on_bad)


def parse_states(lines_df: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Parse ``id,status,dist,n1,n2,...`` lines into ``(id, status, dist, neighbors)``. All fields must be valid."""
    line = F.col("line")
    dist = F.col("dist")
    neighbors = F.col("neighbors")
    status = F.btrim(field(line, 2), F.lit(" \t"))
    raw_neighbors = F.split(F.get(F.split(line, ",", 4), 3), ",")
    unvalidated_df = lines_df.withColumns(
        {
            "dist": as_integer(field(line, 3)),
            "neighbors": F.coalesce(F.transform(raw_neighbors, as_integer), F.array()),
        }
    )
    fields = {
        **integer_fields("id"),
        "status": F.when(status.isin(ACTIVE, VISITED, UNVISITED), status),
        "dist": F.when(dist.between(0, MAX_DIST), dist).cast("int"),
        "neighbors": F.when(F.forall(neighbors, F.isnotnull), neighbors),
    }
    return _parse(unvalidated_df, fields, "state", on_bad)


def edge_line_class() -> Column:
    """Classify an edge file's ``line`` as ``blank``, ``short`` (no comma), ``edge`` or ``unreadable``."""
    line = F.col("line")
    src, dst = integer_fields("src", "dst").values()
    return (
        F.when(src.isNotNull() & dst.isNotNull(), "edge")
        .when(is_blank(line), "blank")
        .when(~line.contains(","), "short")
        .otherwise("unreadable")
    )


def read_integers(
    spark: SparkSession, path: str, *names: str, style: str = "csv"
) -> DataFrame:
    """Read a job's text output as integer columns."""
    lines_df = read_lines(spark, path).withColumn(
        "line", strip_record_brackets(F.col("line"), style)
    )
    return _parse(lines_df, integer_fields(*names), ",".join(names), "fail")


def read_edges(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """Read edge files as ``(src, dst)``."""
    return parse_edges(read_lines(spark, path), on_bad)


def read_points(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """Read follower-count files as ``(id, value)``."""
    return parse_points(read_lines(spark, path), on_bad)


def read_centroids(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """Read initial centroids, or the output of a k-means iteration, as ``(centroid)``."""
    return parse_centroids(read_lines(spark, path), on_bad)


def read_states(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """Read traversal state files as ``(id, status, dist, neighbors)``."""
    return parse_states(read_lines(spark, path), on_bad)
