"""End-to-end tests for the command-line interface."""

import pytest

from followgraph.cli import COMMANDS, main
from followgraph.jobs import motifs
from followgraph.jobs.maintenance import EdgeTable
from followgraph.streaming.totals import FollowerCountStream
from tests.builders import (
    CLEAN_GRAPH,
    edge_lines,
    edge_table,
    event,
    event_table,
    collect_dict,
    write_text,
    read_output_lines,
)


@pytest.fixture
def edges(tmp_path):
    return write_text(
        tmp_path / "in", edge_lines(CLEAN_GRAPH[:3]), ["", *edge_lines(CLEAN_GRAPH[3:])]
    )


@pytest.fixture
def broken(tmp_path):
    """Synthetic edge input with two malformed lines."""
    return write_text(tmp_path / "broken", ["follower,followed", "1,2", " ", ' "3" '])


@pytest.fixture
def edge_path(spark, tmp_path):
    edge_table(spark, [(1, 2), (2, 3)]).write.parquet(f"{tmp_path}/edges")
    return f"{tmp_path}/edges"


@pytest.fixture
def event_path(spark, tmp_path):
    event_table(
        spark, [event(1, 1, 2, 0, "unfollow"), event(2, 3, 4, 0)]
    ).write.parquet(f"{tmp_path}/events")
    return f"{tmp_path}/events"


@pytest.mark.parametrize("command", COMMANDS)
def test_help_and_usage_error_exit_codes(command, capsys):
    for args, exit_code in (([command, "--help"], 0), ([command], 2)):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == exit_code
    assert f"usage: followgraph {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "options", "lines"),
    [
        ("count-followers", [], ["1,2", "2,1", "3,2", "4,1", "5,1", "7,1"]),
        (
            "count-followers",
            ["--style", "row"],
            ["[1,2]", "[2,1]", "[3,2]", "[4,1]", "[5,1]", "[7,1]"],
        ),
        (
            "two-hop-paths",
            ["--ids-below", "4"],
            ["1,2,3", "1,3,1", "2,3,1", "3,1,2", "3,1,3"],
        ),
        ("closed-paths", ["--max-id", "3"], ["3,1"]),
        ("closed-paths", ["--max-id", "2"], ["0,0"]),
        (
            "shortest-paths",
            ["--source", "3"],
            "(1,1) (2,2) (3,0) (4,1) (5,2) (6,100000) (7,100000)".split(),
        ),
    ],
)
def test_jobs_write_output_and_fail_if_it_exists(
    edges, tmp_path, command, options, lines
):
    args = [command, edges, f"{tmp_path}/out", *options]
    assert main(args) == 0
    assert main(args) == 1
    assert sorted(read_output_lines(tmp_path / "out")) == lines


@pytest.mark.parametrize(
    ("command", "options", "lines"),
    [
        ("adjacency-lists", [], ["1,2,3", "2,3", "3,1,4", "4,5", "5", "6,1,7", "7"]),
        (
            "sample-sources",
            ["--rate", "1", "--size", "99"],
            ["1", "1", "2", "3", "3", "4", "6", "6"],
        ),
    ],
)
def test_sampled_traversal_steps_overwrite_output(
    edges, tmp_path, command, options, lines
):
    output_path = write_text(tmp_path / "out", ["stale"])
    assert main([command, edges, output_path, *options]) == 0
    assert sorted(read_output_lines(output_path)) == lines
    assert not (tmp_path / "out" / "input-0.csv").exists()


@pytest.mark.parametrize("many_paths", [0, motifs.MANY_PATHS_PER_EDGE])
def test_closing_edges_writes_both_stages(edges, tmp_path, monkeypatch, many_paths):
    monkeypatch.setattr(motifs, "MANY_PATHS_PER_EDGE", many_paths)
    assert (
        main(
            [
                "closing-edges",
                edges,
                f"{tmp_path}/paths",
                f"{tmp_path}/out",
                "--max-id",
                "3",
            ]
        )
        == 0
    )
    assert sorted(read_output_lines(tmp_path / "paths")) == ["1,2", "2,3", "3,1"]
    assert read_output_lines(tmp_path / "out") == ["3,3,1"]
    assert main(["closing-edges", edges, f"{tmp_path}/other", f"{tmp_path}/out"]) == 1
    assert not (tmp_path / "other").exists()


@pytest.mark.parametrize(
    "command",
    ["count-followers", "two-hop-paths", "closed-paths", "shortest-paths", "traverse"],
)
def test_malformed_line_fails_job_and_leaves_no_output(broken, tmp_path, command):
    assert main([command, broken, f"{tmp_path}/out"]) == 1
    assert not (tmp_path / "out").exists()


def test_on_bad_drop_skips_malformed_lines(broken, tmp_path):
    assert main(["count-followers", broken, f"{tmp_path}/out", "--on-bad", "drop"]) == 0
    assert read_output_lines(tmp_path / "out") == ["2,1"]


def test_load_edges_quarantines_malformed_lines(spark, broken, tmp_path):
    assert (
        main(
            [
                "load-edges",
                broken,
                f"{tmp_path}/table",
                f"{tmp_path}/strict",
                "--strict",
            ]
        )
        == 1
    )
    assert not (tmp_path / "table").exists()
    assert (
        main(["load-edges", broken, f"{tmp_path}/table", f"{tmp_path}/quarantine"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/table").collect() == [(1, 2)]
    assert read_output_lines(tmp_path / "quarantine") == ["follower,followed", ' "3" ']


def test_kmeans_requires_initial_centroids(edges, tmp_path):
    assert main(["kmeans", edges, f"{tmp_path}/centroids"]) == 1
    write_text(tmp_path / "centroids0", [""])
    assert main(["kmeans", edges, f"{tmp_path}/centroids"]) == 1


def test_cluster_followers(edges, tmp_path):
    assert (
        main(
            [
                "cluster-followers",
                edges,
                f"{tmp_path}/counts",
                f"{tmp_path}/tiers",
                "--seeds",
                "0",
                "3",
            ]
        )
        == 0
    )
    assert len(read_output_lines(tmp_path / "counts")) == 6
    assert read_output_lines(tmp_path / "tiers1") == ["1.0,0.0", "2.0,3.0"]


def test_merge_events(spark, edge_path, event_path, tmp_path):
    assert (
        main(
            ["merge-events", event_path, f"{tmp_path}/graph", "--edge-table", edge_path]
        )
        == 0
    )
    assert collect_dict(
        EdgeTable(spark, f"{tmp_path}/graph").read().drop("changed_at")
    ) == {2: 3, 3: 4}


def test_upsert_counts_is_idempotent_and_exports_counts(
    spark, edge_path, event_path, tmp_path
):
    upsert_args = ["upsert-counts", event_path, f"{tmp_path}/counts"]
    assert main(upsert_args) == 1
    assert main([*upsert_args, "--edge-table", edge_path]) == 0
    assert main([*upsert_args, "--export", f"{tmp_path}/out"]) == 0
    assert collect_dict(spark.read.parquet(f"{tmp_path}/out")) == {
        2: (0, 0, 1),
        3: (1, 0, 0),
        4: (1, 1, 0),
    }


def test_update_distances(spark, edge_path, event_path, tmp_path):
    update_args = [
        "update-distances",
        edge_path,
        event_path,
        f"{tmp_path}/distances",
        "--source",
        "2",
    ]
    assert main([*update_args, "--export", edge_path]) == 1
    assert not (tmp_path / "distances").exists()
    assert main([*update_args, "--export", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(4, None, 2)]


def test_stream(spark, edges, tmp_path):
    assert (
        main(
            [
                "stream",
                "follower-counts",
                edges,
                f"{tmp_path}/job",
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert collect_dict(FollowerCountStream(spark, f"{tmp_path}/job").read()) == {
        1: 2,
        2: 1,
        3: 2,
        4: 1,
        5: 1,
        7: 1,
    }
    assert main(["stream", "new-triangles", edges, f"{tmp_path}/other"]) == 1


def test_report(spark, data_root, tmp_path):
    assert (
        main(["report", "top_followed", f"{data_root}/sf0.001", f"{tmp_path}/out"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
