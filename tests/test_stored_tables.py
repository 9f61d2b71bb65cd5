"""Tests for versioned tables and tables updated incrementally from follow events."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from followgraph.jobs.maintenance import (
    DistanceTable,
    EdgeTable,
    FollowerCountTable,
    daily_batches,
)
from followgraph.jobs.periods import FollowPeriodTable
from followgraph.jobs.renumbering import AccountDictionary
from followgraph.plans import settings
from followgraph.plans.buckets import hash_bucket, filter_bucketed_by_keys
from followgraph.plans.snapshot import store
from followgraph.sources import files, versioned
from followgraph.sources.versioned import VersionedTable, latest_by
from tests import brute_force, expected_reports
from tests.builders import (
    CLEAN_GRAPH,
    SMALL_BROADCASTS,
    START,
    edge_table,
    event,
    event_table,
    large_graph,
    collect_dict,
    messy_events,
    messy_graph,
    get_physical_plan,
    collect_rows,
)
from tests.comparison import assert_matches_rows
from tests.failures import Interrupted, count_calls
from tests.measures import shuffled


def crash_before_commit(monkeypatch, path_substring=""):
    """Fail writes to paths containing ``path_substring`` after the data is written but before the commit marker."""
    create_marker = files.create_marker

    def failing_create_marker(spark, path):
        if path_substring in path:
            raise Interrupted
        create_marker(spark, path)

    monkeypatch.setattr(files, "create_marker", failing_create_marker)


def test_versions_are_compacted_and_appends_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_WIDTH", 2)
    table = VersionedTable(
        spark,
        str(tmp_path),
        "src bigint, dst bigint",
        lambda df: df.groupBy("src").agg(F.sum("dst").alias("dst")),
    )
    assert (table.latest_version(), table.read().count()) == (-1, 0)
    for version in (0, 1, 1, 2, 3, 3, 4):
        table.append(version, edge_table(spark, [(0, 10**version)]).coalesce(1))
    assert (
        table.latest_version(),
        table.read().collect(),
        table.read(2).collect(),
    ) == (4, [(0, 11111)], [(0, 111)])
    assert len(table.read().inputFiles()) == 2
    assert len(table.unused_folders()) == len(list(tmp_path.glob("*/*"))) - 4
    assert not any(
        folder in path
        for folder in table.unused_folders()
        for path in table.read().inputFiles()
    )


def test_layer_discovery_does_not_list_past_versions(spark, tmp_path, monkeypatch):
    for version in range(2000):
        span = max(8**power for power in range(4) if version % 8**power == 0)
        layer_dir = tmp_path / f"v{version:08d}" / f"from{max(0, version - span + 1)}-1"
        layer_dir.mkdir(parents=True)
        (layer_dir / versioned.COMPLETE_MARKER).touch()
    table = VersionedTable(spark, str(tmp_path), "src bigint")
    list_calls = count_calls(monkeypatch, files, "entries")
    assert (table.latest_version(), table.read().count()) == (1999, 0)
    assert len(list_calls) < 80
    assert str(tmp_path) not in {folder for _, folder in list_calls}


def test_version_gaps_are_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "src bigint, dst bigint")
    with pytest.raises(ValueError, match="gap"):
        table.append(2, edge_table(spark, []))
    with pytest.raises(FileNotFoundError):
        table.read(2)


def test_key_lookup_prunes_buckets_and_limits_shuffle(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "src bigint, dst bigint", bucket=hash_bucket("src")
    )
    edges = table.append(0, large_graph(spark))
    for num_keys in (0, 3, 300):
        keys_df = store(spark.range(num_keys).toDF("src"))
        with settings.session_options(spark, SMALL_BROADCASTS), shuffled(
            spark
        ) as lookup_shuffle:
            matched_df = filter_bucketed_by_keys(
                table.read_unmerged(), keys_df, "src"
            ).drop("version")
            rows = collect_rows(matched_df)
        assert rows == collect_rows(edges.where(f"src < {num_keys}"))
        assert lookup_shuffle.bytes < 50_000
        assert num_keys != 3 or re.search(
            r"PartitionFilters: \[bucket#\d+ IN \(\d+(,\d+){1,2}\)",
            get_physical_plan(matched_df),
        )


def test_later_rows_replace_earlier_ones(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "src bigint, dst bigint", latest_by("src")
    )
    table.append(0, edge_table(spark, [(1, 9), (2, 9)]))
    table.append(1, edge_table(spark, [(2, 0), (3, 0)]))
    assert collect_dict(table.read()) == {1: 9, 2: 0, 3: 0}
    table.replace(2, edge_table(spark, [(4, 4)]))
    assert collect_dict(table.read()) == {4: 4}


def test_daily_batches_do_not_split_days(spark):
    events = event_table(spark, messy_events(2))
    batches = [
        batch.toArrow()["logged_at"].to_pylist() for batch in daily_batches(events, 3)
    ]
    days = [{timestamp.date() for timestamp in batch} for batch in batches]
    assert (len(batches), sum(map(len, batches))) == (3, events.count())
    assert sum(map(len, days)) == len(set.union(*days))


def test_edge_table_merge_is_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch
):
    pairs = messy_graph(3)
    events = messy_events(3)
    table = EdgeTable(spark, str(tmp_path))
    table.create(edge_table(spark, pairs))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        crash_before_commit(patch)
        table.merge(event_table(spark, [event(999, 7, 5, 999, "unfollow")]))
    assert collect_rows(table.read().drop("changed_at")) == Counter(
        set(brute_force.drop_null_pairs(pairs))
    )

    for batch in (events[100:], events[:50], events[50:100], events[100:]):
        table.merge(event_table(spark, batch))
    merged = {
        (row["src"], row["dst"]): row["changed_at"]
        for row in table.read().toArrow().to_pylist()
    }
    assert merged == brute_force.apply_events(pairs, events)


def test_tables_are_created_exactly_once(spark, tmp_path):
    table = EdgeTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.merge(event_table(spark, []))
    table.create(edge_table(spark, CLEAN_GRAPH))
    with pytest.raises(FileExistsError):
        table.create(edge_table(spark, CLEAN_GRAPH))


def test_follower_count_upsert_is_idempotent_and_order_independent(
    spark, either_plan, tmp_path, monkeypatch
):
    pairs = messy_graph(4)
    events = messy_events(4)
    table = FollowerCountTable(spark, str(tmp_path))
    table.create(edge_table(spark, pairs))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        crash_before_commit(patch, "/counts/")
        table.upsert(event_table(spark, events))
    for batch in (events[90:], events[:90], events[90:]):
        table.upsert(event_table(spark, batch))

    old = set(brute_force.drop_null_pairs(pairs))
    new = brute_force.apply_events(pairs, events).keys()
    counts = [Counter(dst for _, dst in edges) for edges in (new, new - old, old - new)]
    assert collect_dict(table.read()) == {
        dst: tuple(count[dst] for count in counts) for _, dst in old | new
    }


@pytest.mark.parametrize(
    "events",
    [
        [event(1, 3, 4, 0, "unfollow"), event(2, 2, 7, 0)],
        [event(1, 1, 5, 0), event(2, 1, 3, 0, "unfollow")],
        [event(1, 2, 3, 0, "unfollow"), event(2, 7, 5, 0), event(3, 5, 1, 0)],
    ],
    ids=["cut_off_and_newly_reached", "shortcut_and_detour", "nothing_that_matters"],
)
def test_distance_table(spark, tmp_path, events):
    edges = edge_table(spark, CLEAN_GRAPH)
    table = DistanceTable(spark, str(tmp_path))
    table.create(edges, source=1)
    changes_df = table.refresh(edges, event_table(spark, events))
    old = brute_force.distances(CLEAN_GRAPH, 1)
    new = brute_force.distances(brute_force.apply_events(CLEAN_GRAPH, events), 1)
    assert collect_dict(changes_df) == {
        id_: (old.get(id_), new.get(id_)) for id_, _ in old.items() ^ new.items()
    }
    assert collect_dict(table.read()) == new


def test_distance_refresh_ignores_stale_events(spark, tmp_path):
    graph = EdgeTable(spark, f"{tmp_path}/edges")
    table = DistanceTable(spark, f"{tmp_path}/distances")
    graph.create(edge_table(spark, [(1, 2), (2, 3)]))
    table.create(graph.read(), source=1)
    for event_row, expected_changes in (
        (event(1, 2, 3, 10, "unfollow"), {3: (2, None)}),
        (event(2, 2, 3, 5), {}),
    ):
        assert (
            collect_dict(table.refresh(graph.read(), event_table(spark, [event_row])))
            == expected_changes
        )
        graph.merge(event_table(spark, [event_row]))
    assert collect_dict(table.read()) == {1: 0, 2: 1}


def test_follower_count_upsert_does_not_shuffle_stored_graph(spark, tmp_path):
    table = FollowerCountTable(spark, str(tmp_path))
    with shuffled(spark) as create_shuffle:
        table.create(large_graph(spark))
    with shuffled(spark) as upsert_shuffle:
        table.upsert(event_table(spark, [event(id_, -1, id_, 0) for id_ in range(200)]))
    assert table.read().agg(F.sum("gained")).first() == (200,)
    assert upsert_shuffle.bytes < create_shuffle.bytes / 30


def test_period_updates_are_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch
):
    pairs = messy_graph(9)
    events = messy_events(9)
    table = FollowPeriodTable(spark, str(tmp_path))
    table.create(edge_table(spark, pairs))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        crash_before_commit(patch, "/periods/")
        table.apply(event_table(spark, [event(999, 7, 5, 999, "unfollow")]))
    for batch in (events[90:], events[:90], events[90:]):
        table.apply(event_table(spark, batch))
    tables = {"follow_edges": pairs, "follow_events": events}
    assert_matches_rows(table.read(), expected_reports.follow_periods_job(tables))
    cutoff = START + timedelta(hours=60)
    events_until_cutoff = [row for row in events if row[4] and row[4] <= cutoff]
    assert collect_rows(table.as_of(cutoff)) == Counter(
        brute_force.apply_events(pairs, events_until_cutoff).keys()
    )


def test_large_period_update_shuffles_only_affected_pairs(spark, tmp_path):
    table = FollowPeriodTable(spark, str(tmp_path))
    with shuffled(spark) as create_shuffle:
        table.create(spark.range(200_000).selectExpr("id AS src", "id + 1 AS dst"))
    with settings.session_options(spark, SMALL_BROADCASTS), shuffled(
        spark
    ) as update_shuffle:
        table.apply(
            event_table(
                spark, [event(id_, id_, id_ + 1, 1, "unfollow") for id_ in range(150)]
            )
        )
    assert collect_dict(table.read().where("valid_to IS NOT NULL")["src", "dst"]) == {
        id_: id_ + 1 for id_ in range(150)
    }
    assert update_shuffle.bytes < create_shuffle.bytes / 30


def test_account_surrogate_keys_are_stable_across_batches(spark, tmp_path):
    dictionary = AccountDictionary(spark, str(tmp_path))
    for pairs in ([(9, 5), (None, 1)], [(5, -3), (0, 7)], [(5, -3), (0, 7)]):
        dictionary.add(edge_table(spark, pairs))
    assert collect_dict(dictionary.read()) == {5: 1, 9: 2, -3: 3, 0: 4, 7: 5}
