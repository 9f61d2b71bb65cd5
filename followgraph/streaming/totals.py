"""Running totals over incoming text files, kept in Spark's state store with one row per account or cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.degrees import follower_counts
from followgraph.operators.kmeans import assign_clusters, centroids_to_df
from followgraph.sources.text import parse_edges, parse_points
from followgraph.sources.versioned import latest_by
from followgraph.streaming.base import StreamJob

STATE_STORE_OPTION = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class FollowerCountStream(StreamJob):
    """Maintain ``(id, followers)`` over a stream of edge lines. Each batch upserts only the counts that changed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, on_bad: str = "drop") -> None:
        super().__init__(spark, folder)
        self._on_bad = on_bad
        self._counts = self.table(
            "counts", "id bigint, followers bigint", latest_by("id")
        )

    def options(self) -> dict[str, str]:
        """Use RocksDB unless the session sets another state store, since per-account state would outgrow the heap."""
        return {
            STATE_STORE_OPTION: self.spark.conf.get(
                STATE_STORE_OPTION, ROCKSDB_STATE_STORE
            )
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return follower_counts(parse_edges(stream, self._on_bad))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._counts.read()


class ClusterTotalStream(StreamJob):
    """Maintain ``(cid, centroid, size, mean)`` over streamed ``id,count`` lines to track drift from fixed centroids."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centroids: Sequence[float],
        on_bad: str = "drop",
    ) -> None:
        super().__init__(spark, folder)
        self._centroids = centroids
        self._on_bad = on_bad
        self._totals = self.table("totals", "cid int, size bigint, mean double")

    def options(self) -> dict[str, str]:
        """Use few state partitions. Each task emits one row per cluster, so more would only add commit overhead."""
        return {"spark.sql.shuffle.partitions": "2"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        assignments = assign_clusters(
            parse_points(stream, self._on_bad), self._centroids
        )
        return assignments.groupBy("cid").agg(
            F.count("*").alias("size"), F.avg("value").alias("mean")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.replace(batch_id, batch_df)

    def read(self) -> DataFrame:
        all_clusters = centroids_to_df(self.spark, self._centroids).join(
            self._totals.read(), "cid", "left"
        )
        return all_clusters.fillna({"size": 0})
