"""Map sparse account ids to stable, consecutive surrogate keys, for tools that index arrays by account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators.edges import drop_null_edges, vertices
from followgraph.plans.skew import join_to_endpoints, add_global_row_number
from followgraph.plans.snapshot import store
from followgraph.sources import files
from followgraph.sources.sinks import write_csv
from followgraph.sources.tables import read_edge_table
from followgraph.sources.text import read_edges
from followgraph.sources.versioned import VersionedTable


class AccountDictionary:
    """An ``(id, number)`` mapping to surrogate keys that start at 1, have no gaps and never change once assigned."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = VersionedTable(spark, table_dir, "id bigint, number bigint")

    def add(self, edges: DataFrame) -> None:
        """Assign the next surrogate keys to unmapped edge endpoints, in ascending id order."""
        mapping = self.read()
        new_ids = store(vertices(edges).join(mapping, "id", "left_anti"))
        if new_ids.rows:
            numbered = add_global_row_number(new_ids.frame, "id").select(
                "id", f"place + {mapping.count() + 1} AS number"
            )
            self._table.append(self._table.latest_version() + 1, numbered.frame)
            numbered.discard()
        new_ids.discard()

    def read(self) -> DataFrame:
        """Return the current ``(id, number)`` mapping."""
        return self._table.read()


def renumber_accounts(
    spark: SparkSession,
    edge_table: str,
    input_dir: str,
    table_dir: str,
    output_dir: str,
    on_bad: str = "fail",
) -> DataFrame:
    """Renumber the accounts of a stored graph, then those of a crawl, and write both graphs as ``src_no,dst_no`` lines.

    Creates or extends the dictionary in ``table_dir``. Edges are deduplicated before writing. Returns
    ``(src, dst, src_no, dst_no)`` for the edges read back from the output.
    """
    files.require_absent(spark, output_dir)
    stored_edges = drop_null_edges(read_edge_table(spark, edge_table))
    crawled_edges = store(read_edges(spark, input_dir, on_bad)).frame
    dictionary = AccountDictionary(spark, table_dir)
    dictionary.add(stored_edges)
    dictionary.add(crawled_edges)

    mapping = store(dictionary.read())
    edges = stored_edges.union(crawled_edges)
    write_csv(
        join_to_endpoints(edges.distinct(), mapping, skew_of=edges).select(
            "src_number", "dst_number"
        ),
        output_dir,
    )
    saved_edges = join_to_endpoints(
        read_edges(spark, output_dir), mapping.select("number AS id", "id AS account")
    )
    return saved_edges.selectExpr(
        "src_account AS src", "dst_account AS dst", "src AS src_no", "dst AS dst_no"
    )
