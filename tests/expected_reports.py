"""Expected rows for selected reports, computed in plain Python from their definitions, independently of any SQL.

Each function is named after its report and takes the tables as lists of tuples.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, permutations

import numpy as np

from tests import brute_force

DAY = timedelta(days=1)
TIER_SEEDS = (1, 50, 200, 600)
# The edges of each connected triad type; "ab" means that a follows b.
TRIADS = {
    "021D": "ba bc",
    "021U": "ab cb",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba bc cb",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "120D": "ba bc ac ca",
    "120U": "ab cb ac ca",
    "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca",
    "300": "ab ba bc cb ac ca",
}


def _parse_integer(field):
    field = field.strip(" \t")
    return (
        int(field)
        if re.fullmatch("[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63
        else None
    )


def _parse_float(field):
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field.strip(" \t")
    )
    return float(field) if match and math.isfinite(float(field)) else None


def _parse_records(rows, parse_value):
    fields = ((row[-1] + ",").split(",") for row in rows)
    return brute_force.drop_null_pairs(
        (_parse_integer(key), parse_value(value)) for key, value, *_ in fields
    )


def _edges(tables):
    return brute_force.drop_null_pairs(tables["follow_edges"])


def _neighbors(pairs):
    return brute_force.followees(brute_force.reverse(pairs)), brute_force.followees(
        pairs
    )


def _simple_neighbors(tables):
    return _neighbors(brute_force.simple_edges(_edges(tables)))


def _valid_events(tables):
    return {
        event
        for event in tables["follow_events"]
        if None not in event and event[3] in ("follow", "unfollow")
    }


def _follows(tables):
    return [
        (id_, a, b, time)
        for id_, a, b, event_type, time, _ in _valid_events(tables)
        if event_type == "follow" and a != b
    ]


def _top_k(counts, k):
    return enumerate(
        sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k], 1
    )


def _kmeans_iterations(values, seeds):
    """Yield the cluster labels and updated centroids for each of ten k-means iterations."""
    values = np.array(values, float)
    centroids = np.array(sorted(set(seeds)), float)
    for _ in range(10):
        labels = np.abs(values[:, None] - centroids).argmin(axis=1)
        for cid in set(labels):
            centroids[cid] = values[labels == cid].mean()
        yield labels, centroids


def _tiers(tables):
    counts = Counter(dst for _, dst in _edges(tables))
    *_, (labels, _) = _kmeans_iterations(list(counts.values()), TIER_SEEDS)
    return dict.fromkeys(brute_force.accounts(_edges(tables)), -1) | dict(
        zip(counts, labels.tolist(), strict=True)
    )


def edge_file_audit(tables):
    def classify_line(row):
        if not row[2].strip(" \t"):
            return "blank"
        return (
            "short"
            if "," not in row[2]
            else "edge" if _parse_records([row], _parse_integer) else "unreadable"
        )

    for file_name, rows in groupby(sorted(tables["edge_lines"]), lambda row: row[0]):
        classes = {row[1]: classify_line(row) for row in rows}
        counts = [
            list(classes.values()).count(kind)
            for kind in ("blank", "short", "edge", "unreadable")
        ]
        malformed_lines = [
            line_number
            for line_number, kind in classes.items()
            if kind in ("short", "unreadable")
        ]
        yield file_name, len(classes), *counts, min(malformed_lines, default=None)


def crawl_diff(tables):
    stored = set(_edges(tables))
    crawled = set(_parse_records(tables["edge_lines"], _parse_integer))
    common_sources = {src for src, _ in stored} & {src for src, _ in crawled}
    return [
        (*pair, "added" if pair in crawled else "removed")
        for pair in stored ^ crawled
        if pair[0] in common_sources
    ]


def crawl_coverage(tables):
    reported, (followers, _) = dict(
        sorted(_parse_records(tables["count_lines"], _parse_float))
    ), _simple_neighbors(tables)
    for id_ in {*reported, *followers}:
        crawled = len(followers[id_])
        yield id_, reported.get(id_), crawled, (
            crawled / reported[id_] if reported.get(id_, 0) >= 1 else None
        )


def account_degrees(tables):
    followers, followees = _simple_neighbors(tables)
    for id_ in {*followers, *followees}:
        mutuals = len(followers[id_] & followees[id_])
        yield id_, len(followers[id_]), len(followees[id_]), mutuals, (
            mutuals / len(followers[id_]) if followers[id_] else None
        )


def follower_distribution(tables):
    targets = [dst for _, dst in _edges(tables)]
    counts = [targets.count(id_) for id_ in brute_force.accounts(_edges(tables))]
    for count in set(counts):
        tail_counts = [other for other in counts if other >= count]
        yield count, counts.count(count), len(tail_counts), sum(tail_counts) / len(
            targets
        )


def audience_overlap(tables):
    followers, _ = _simple_neighbors(tables)
    top_accounts = sorted(
        id_
        for _, (id_, _) in _top_k(
            {id_: len(ids) for id_, ids in followers.items()}, 100
        )
    )
    for a, b in combinations(top_accounts, 2):
        yield a, b, len(followers[a] & followers[b]), len(
            followers[a] & followers[b]
        ) / len(followers[a] | followers[b])


def graph_profile(tables):
    rows = tables["follow_edges"]
    edges = _edges(tables)
    pairs, ids, (followers, followees) = (
        set(edges),
        brute_force.accounts(edges),
        _neighbors(edges),
    )
    counts = (
        len(rows),
        len(rows) - len(edges),
        len(edges) - len(pairs),
        len(pairs),
        sum(a == b for a, b in pairs),
    )
    max_degrees = (
        max(map(len, adjacency.values())) for adjacency in (followers, followees)
    )
    yield *counts, len(ids), len(ids - followees.keys()), len(
        ids - followers.keys()
    ), *max_degrees


def mutual_follows(tables):
    return {(a, b) for a, b in _edges(tables) if a < b and (b, a) in _edges(tables)}


def two_hop_load(tables):
    out_degrees, in_degrees = map(Counter, zip(*_edges(tables), strict=True))
    open_paths = Counter(
        mid
        for src, mid, dst in set(brute_force.two_hop_paths(_edges(tables)))
        if src != dst
    )
    for id_ in out_degrees & in_degrees:
        yield id_, in_degrees[id_], out_degrees[id_], in_degrees[id_] * out_degrees[
            id_
        ], open_paths[id_]


def follow_suggestions(tables):
    _, followees = _simple_neighbors(tables)
    for id_ in list(followees):
        path_counts = Counter(
            dst
            for mid in followees[id_]
            for dst in followees[mid] - followees[id_] - {id_}
        )
        yield from (
            (id_, rank, *candidate) for rank, candidate in _top_k(path_counts, 5)
        )


def two_hop_audience(tables):
    followers, _ = _simple_neighbors(tables)
    for id_ in list(followers):
        hop_counts = Counter(brute_force.search(followers, id_, 2).values())
        yield id_, hop_counts[1], hop_counts[2], hop_counts[1] + hop_counts[2]


def account_triangles(tables):
    followers, followees = _simple_neighbors(tables)
    for id_ in {*followers, *followees}:
        is_closed = [
            a in followees[c] for a in followers[id_] for c in followees[id_] if a != c
        ]
        yield id_, len(is_closed), sum(is_closed), (
            sum(is_closed) / len(is_closed) if is_closed else None
        )


def edge_triangles(tables):
    followers, followees = _simple_neighbors(tables)
    return [
        (a, b, count)
        for a, b in brute_force.simple_edges(_edges(tables))
        if (count := len(followers[a] & followees[b]))
    ]


def triad_census(tables):
    edges = brute_force.simple_edges(_edges(tables))
    census = Counter()
    for members in combinations(brute_force.accounts(edges), 3):
        triad_edges = [pair for pair in permutations(members, 2) if pair in edges]
        labelings = (
            dict(zip(members, labels, strict=True)) for labels in permutations("abc")
        )
        edge_sets = [
            {labeling[src] + labeling[dst] for src, dst in triad_edges}
            for labeling in labelings
        ]
        census.update(
            pattern
            for pattern, pattern_edges in TRIADS.items()
            if set(pattern_edges.split()) in edge_sets
        )
    return [(pattern, census[pattern]) for pattern in TRIADS]


def id_bound_sweep(tables):
    for name, bound in {
        "99": 99,
        "1000": 1000,
        "10000": 10000,
        "none": math.inf,
    }.items():
        edges = [pair for pair in _edges(tables) if max(pair) <= bound]
        yield name, *map(
            len,
            (
                edges,
                brute_force.accounts(edges),
                brute_force.two_hop_paths(edges),
                brute_force.triangles(edges),
            ),
        )


def pagerank_step(tables):
    initial_ranks = {
        id_: pr
        for id_, pr in tables["start_ranks"]
        if pr is not None and 0 < pr < math.inf
    }
    return brute_force.pagerank(_edges(tables), 1, initial_ranks).items()


def rank_mass(tables):
    source_ids = {src for src, _ in _edges(tables)}
    for iteration in range(1, 11):
        prev_ranks, ranks = (
            brute_force.pagerank(_edges(tables), steps)
            for steps in (iteration - 1, iteration)
        )
        dangling_mass = sum(pr for id_, pr in ranks.items() if id_ not in source_ids)
        yield iteration, sum(ranks.values()), dangling_mass, sum(
            abs(pr - prev_ranks[id_]) for id_, pr in ranks.items()
        )


def top_ranked(tables):
    ranks = brute_force.pagerank(_edges(tables), 10)
    follower_counts = Counter(dst for _, dst in _edges(tables))
    rounded = {id_: float(f"{pr:.8e}") for id_, pr in ranks.items()}
    return [
        (id_, position, ranks[id_], follower_counts[id_])
        for position, (id_, _) in _top_k(rounded, 100)
    ]


def hubs_and_authorities(tables):
    edges = brute_force.simple_edges(_edges(tables))
    ids = sorted(brute_force.accounts(edges))
    adjacency = np.array([[(src, dst) in edges for dst in ids] for src in ids], float)
    hub = np.ones(len(ids))
    for _ in range(10):
        hub = adjacency @ (authority := hub @ adjacency)
    return zip(ids, hub / hub.sum(), authority / authority.sum(), strict=True)


def hop_histogram(tables):
    for (source,) in set(tables["source_accounts"]):
        for direction, adjacency in zip(
            ("in", "out"), _neighbors(_edges(tables)), strict=True
        ):
            hops = list(brute_force.search(adjacency, source).values())
            yield from (
                (
                    source,
                    direction,
                    depth,
                    hops.count(depth),
                    sum(hop <= depth for hop in hops),
                )
                for depth in set(hops)
            )


def ego_networks(tables):
    edges = brute_force.simple_edges(_edges(tables))
    for (source,) in set(tables["source_accounts"]):
        distances = brute_force.distances(edges, source, 2)
        yield from (
            (source, a, b, distances[a], distances[b])
            for a, b in edges
            if a in distances and b in distances
        )


def renumber_accounts_job(tables):
    stored = _edges(tables)
    crawled = _parse_records(tables["edge_lines"], _parse_integer)
    existing_ids = brute_force.accounts(stored)
    ordered_ids = [
        None,
        *sorted(existing_ids),
        *sorted(brute_force.accounts(crawled) - existing_ids),
    ]
    return {
        (src, dst, ordered_ids.index(src), ordered_ids.index(dst))
        for src, dst in stored + crawled
    }


def kmeans_start_comparison(tables):
    values = np.array(
        [value for _, value in _parse_records(tables["count_lines"], _parse_float)]
    )
    seeds_by_folder = defaultdict(set)
    for folder, *_, line in tables["centroid_lines"]:
        if (centroid := _parse_float(line.split(",")[0])) is not None:
            seeds_by_folder[folder].add(centroid)
    for folder, seeds in seeds_by_folder.items():
        sse_history = [0]
        for labels, _ in _kmeans_iterations(values, seeds):
            errors = [
                brute_force.squared_error(values[labels == cid]) for cid in set(labels)
            ]
            sse_history.append(sum(int(error * 1000) for error in errors))
            if sse_history[-1] == sse_history[-2]:
                break
        yield folder, len(seeds), len(sse_history) - 1, len(seeds) - len(errors), sum(
            errors
        )


def cluster_follow_matrix(tables):
    tiers = _tiers(tables)
    outgoing_counts = Counter(tiers[src] for src, _ in _edges(tables))
    pair_counts = Counter((tiers[src], tiers[dst]) for src, dst in _edges(tables))
    return [
        (*pair, count, count / outgoing_counts[pair[0]])
        for pair, count in pair_counts.items()
    ]


def cluster_rank_profile(tables):
    tiers = _tiers(tables)
    ranks = brute_force.pagerank(_edges(tables), 10)
    for tier in set(tiers.values()):
        members = {id_ for id_ in tiers if tiers[id_] == tier}
        yield tier, len(members), sum(dst in members for _, dst in _edges(tables)), sum(
            map(ranks.get, members)
        )


def follower_history(tables):
    events, before = _valid_events(tables), set(_edges(tables))
    for day in sorted({event[4].date() for event in events}):
        after = set(
            brute_force.apply_events(
                before, [event for event in events if event[4].date() == day]
            )
        )
        gained, lost, totals = (
            Counter(dst for _, dst in pairs)
            for pairs in (after - before, before - after, after)
        )
        yield from (
            (id_, day, gained[id_], lost[id_], totals[id_]) for id_ in gained + lost
        )
        before = after


def follow_periods_job(tables):
    periods_by_edge = defaultdict(
        list, {pair: [[None, None]] for pair in _edges(tables)}
    )
    for _, src, dst, event_type, time, _ in sorted(
        _valid_events(tables), key=lambda event: (event[4], event[0])
    ):
        periods = periods_by_edge[src, dst]
        is_open = periods and periods[-1][1] is None
        if event_type == "follow" and not is_open:
            periods.append([time, None])
        elif event_type == "unfollow" and is_open:
            periods[-1][1] = time
    return [
        (*pair, number, *period)
        for pair, periods in periods_by_edge.items()
        for number, period in enumerate(periods, 1)
    ]


def tier_transitions(tables):
    graphs = set(_edges(tables)), brute_force.apply_events(
        _edges(tables), _valid_events(tables)
    )
    old_counts, new_counts = (Counter(dst for _, dst in pairs) for pairs in graphs)
    *_, (_, centroids) = _kmeans_iterations(list(old_counts.values()), TIER_SEEDS)
    transitions = defaultdict(list)
    for id_ in old_counts + new_counts:
        tiers = tuple(
            int(np.abs(count - centroids).argmin()) if count else -1
            for count in (old_counts[id_], new_counts[id_])
        )
        transitions[tiers].append(new_counts[id_] - old_counts[id_])
    return [(*tiers, len(deltas), sum(deltas)) for tiers, deltas in transitions.items()]


def stream_event_ingest(tables):
    return [
        (*event[:5], event[4].date(), event[5] - event[4] > DAY)
        for event in _valid_events(tables)
    ]


def stream_hourly_gain(tables):
    hourly_counts = defaultdict(Counter)
    for _, _, dst, event_type, time, logged_at in _valid_events(tables):
        if logged_at - time <= DAY:
            hourly_counts[dst, time.replace(minute=0, second=0, microsecond=0)][
                event_type
            ] += 1
    return [
        (*key, n["follow"], n["unfollow"], n["follow"] - n["unfollow"])
        for key, n in hourly_counts.items()
    ]


def stream_trending(tables):
    windows = defaultdict(set)
    for _, src, dst, time in _follows(tables):
        latest_start = time.replace(
            hour=time.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        for offset in range(4):
            windows[latest_start - offset * DAY / 4].add((src, dst))
    for start, pairs in windows.items():
        yield from (
            (start, rank, *entry)
            for rank, entry in _top_k(Counter(dst for _, dst in pairs), 10)
        )


def stream_follow_backs(tables):
    for (id_, src, dst, time), (back_id, *back_edge, back_time) in permutations(
        _follows(tables), 2
    ):
        if back_edge == [dst, src] and timedelta(0) < back_time - time <= DAY:
            yield id_, back_id, src, dst, int((back_time - time).total_seconds())


def stream_new_triangles(tables):
    old_edges = set(_edges(tables))
    latest_first = sorted(_follows(tables), key=lambda follow: follow[3], reverse=True)
    new_edge_times = {
        (src, dst): time
        for _, src, dst, time in latest_first
        if (src, dst) not in old_edges
    }
    for a, b, c in brute_force.triangles([*old_edges, *new_edge_times]):
        if times := [
            new_edge_times[pair]
            for pair in ((a, b), (b, c), (c, a))
            if pair in new_edge_times
        ]:
            yield a, b, c, max(times)
