"""Tests for the k-means operators and clustering jobs."""

import random
from collections import Counter

import pytest

from followgraph.jobs import clustering
from followgraph.operators import kmeans
from tests import brute_force
from tests.builders import (
    collect_dict,
    point_table,
    collect_rows,
    write_text,
    read_output_lines,
)
from tests.failures import Interrupted, count_calls

VALUES, SEEDS = [1, 2, 3, 10, 11, 12], [1, 3, 100]


def write_count_files(directory, values):
    return write_text(directory, [f"{id_},{value}" for id_, value in enumerate(values)])


def test_handles_ties_and_empty_clusters_and_stops_early(spark):
    history = kmeans.kmeans(point_table(spark, [*VALUES, None]), [100, 3, 1, 3.0])
    assert [kmeans.get_centroids(clusters) for clusters in history] == [
        [1.5, 9, 100],
        [2, 11, 100],
        [2, 11, 100],
    ]
    assert [[cluster.size for cluster in clusters] for clusters in history] == [
        [2, 4, 0],
        [3, 3, 0],
        [3, 3, 0],
    ]
    assert [
        sum(cluster.sse for cluster in clusters) for clusters in history
    ] == pytest.approx([50.5, 4, 4])


def test_stops_when_sse_is_below_tolerance(spark):
    assert len(kmeans.kmeans(point_table(spark, [1, 1.01, 50]), [0, 60])) == 1


def test_respects_max_iterations(spark):
    assert len(kmeans.kmeans(point_table(spark, VALUES), SEEDS, max_iterations=1)) == 1


@pytest.mark.parametrize("k", [1, 2, 3, 8, 9, 2000])
def test_assigns_points_to_nearest_centroid(spark, k):
    rng = random.Random(k)
    centroids = sorted(rng.sample(range(0, 8 * k, 2), k))
    values = [rng.randrange(-3, 8 * k + 3) for _ in range(300)]
    expected = {
        id_: min(range(k), key=lambda cid: abs(value - centroids[cid]))
        for id_, value in enumerate(values)
    }
    assert (
        collect_dict(
            kmeans.assign_clusters(point_table(spark, values), centroids).drop("value")
        )
        == expected
    )


def test_single_centroid_update(spark):
    updated = (
        kmeans.update_centroids(point_table(spark, VALUES), SEEDS)
        .orderBy("cid")
        .collect()
    )
    expected = [(0, 1, 2, 1.5, 0.5), (1, 3, 4, 9, 50), (2, 100, 0, 100, 0)]
    assert [tuple(row) for row in updated] == [pytest.approx(row) for row in expected]


def test_sse_is_numerically_stable_far_from_initial_centroid(spark):
    [[cluster]] = kmeans.kmeans(
        point_table(spark, [1e12] * 5 + [1e12 + 1] * 3), [-7], max_iterations=1
    )
    assert (cluster.size, cluster.sse) == (8, pytest.approx(15 / 8))


def test_rejects_invalid_centroids(spark):
    with pytest.raises(ValueError, match="no starting centroids"):
        kmeans.kmeans(point_table(spark, VALUES), [])
    with pytest.raises(ValueError, match="ascending"):
        kmeans.assign_clusters(point_table(spark, VALUES), [2, 1])
    with pytest.raises(ValueError, match="more than"):
        kmeans.collect_centroids(spark.range(kmeans.MAX_CENTROIDS + 1).toDF("centroid"))


def test_job_writes_every_iteration_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    counts_path = write_count_files(tmp_path / "in", VALUES)
    prefix = f"{tmp_path}/centroids"
    write_text(f"{prefix}0", ["100", ""], ["1", "3"])
    write_calls = count_calls(monkeypatch, clustering, "write_csv", fail_at=1)
    with pytest.raises(Interrupted):
        clustering.cluster_counts(spark, counts_path, prefix)
    # Simulate the partial output left by a crash during a write.
    write_text(f"{prefix}2", ["2.0,1"])

    resumed_df = clustering.cluster_counts(spark, counts_path, prefix)
    assert [call[1] for call in write_calls] == [
        f"{prefix}1",
        f"{prefix}2",
        f"{prefix}3",
    ]
    assert collect_rows(resumed_df) == collect_rows(
        kmeans.history_to_df(spark, kmeans.kmeans(point_table(spark, VALUES), SEEDS))
    )
    assert read_output_lines(f"{prefix}1") == ["1.5,1.0", "9.0,3.0", "100.0,100.0"]
    assert read_output_lines(f"{prefix}2") == ["2.0,1.5", "11.0,9.0", "100.0,100.0"]
    with pytest.raises(FileExistsError, match="other points"):
        clustering.cluster_counts(
            spark, write_count_files(tmp_path / "other", [5, 6]), prefix
        )


def test_finish_clustering_converges_to_fixed_point(spark, tmp_path):
    rng = random.Random(3)
    values = [int(rng.paretovariate(0.7)) for _ in range(300)] + [0, -1, 17.5]
    labels, centroids = brute_force.lloyd(values, [0.3, 2.1, 4.2, 1e15])
    counts_path = write_count_files(tmp_path / "in", values)
    centroids_path = write_text(
        tmp_path / "stopped", ["4.2,5", "0.3,1"], ["2.1,3", "1e15,1e15"]
    )

    assignments = (
        clustering.finish_clustering(
            spark, counts_path, centroids_path, f"{tmp_path}/first"
        )
        .orderBy("id")
        .collect()
    )
    assert [row.cid for row in assignments] == labels
    assert [row.centroid for row in assignments] == pytest.approx(
        [centroids[label] for label in labels]
    )
    rerun_df = clustering.finish_clustering(
        spark, counts_path, f"{tmp_path}/first", f"{tmp_path}/second"
    )
    assert collect_rows(rerun_df) == Counter(assignments)
