"""Brute-force reference implementations that follow the algorithms' definitions directly."""

from collections import Counter, defaultdict

import numpy as np


def drop_null_pairs(pairs):
    return [(src, dst) for src, dst in pairs if src is not None and dst is not None]


def simple_edges(pairs):
    return {(src, dst) for src, dst in drop_null_pairs(pairs) if src != dst}


def reverse(pairs):
    return [(dst, src) for src, dst in pairs]


def undirected(pairs):
    return simple_edges(pairs) | simple_edges(reverse(pairs))


def accounts(pairs):
    return {account for pair in drop_null_pairs(pairs) for account in pair}


def followees(pairs):
    adjacency = defaultdict(set)
    for src, dst in drop_null_pairs(pairs):
        adjacency[src].add(dst)
    return adjacency


def search(adjacency, source, max_hops=None):
    dist, frontier, hops = {source: 0}, {source}, 0
    while frontier and hops != max_hops:
        hops += 1
        frontier = (
            set().union(*(adjacency[account] for account in frontier)) - dist.keys()
        )
        dist.update(dict.fromkeys(frontier, hops))
    return dist


def distances(pairs, source, max_hops=None):
    return search(followees(pairs), source, max_hops)


def shortest_paths(pairs, source):
    """Return all shortest paths from ``source``, keyed by destination account."""
    adjacency = followees(pairs)
    dist = distances(pairs, source)
    paths = defaultdict(list)
    stack = [(source,)]
    while stack:
        path = stack.pop()
        paths[path[-1]].append(path)
        stack += [(*path, dst) for dst in adjacency[path[-1]] if dist[dst] == len(path)]
    return paths


def two_hop_paths(pairs):
    edges = drop_null_pairs(pairs)
    return [(a, b, d) for a, b in edges for c, d in edges if b == c]


def triangles(pairs):
    adjacency = followees(simple_edges(pairs))
    return {
        (a, b, c)
        for a, b in simple_edges(pairs)
        for c in adjacency[b]
        if a < b and a < c and a in adjacency[c]
    }


def pagerank(pairs, iterations, initial_ranks=None, damping=1.0, restart=None):
    edges = drop_null_pairs(pairs)
    ids = accounts(pairs) | set(restart or ())
    out_degree = Counter(src for src, _ in edges)
    uniform = dict.fromkeys(ids, 1 / len(ids))
    ranks = {id_: (initial_ranks or uniform).get(id_, 0.0) for id_ in ids}
    for _ in range(iterations):
        teleport_mass = sum(
            rank * (1 - damping if out_degree[id_] else 1)
            for id_, rank in ranks.items()
        )
        next_ranks = {
            id_: teleport_mass * (restart or uniform).get(id_, 0.0) for id_ in ids
        }
        for src, dst in edges:
            next_ranks[dst] += damping * ranks[src] / out_degree[src]
        ranks = next_ranks
    return ranks


def core(pairs, k):
    edges = undirected(pairs)
    while True:
        degree = Counter(src for src, _ in edges)
        remaining_edges = {
            (a, b) for a, b in edges if degree[a] >= k and degree[b] >= k
        }
        if remaining_edges == edges:
            return dict(degree)
        edges = remaining_edges


def modularity(pairs, community):
    edges = undirected(pairs)
    community_degrees = Counter(community[a] for a, _ in edges)
    num_internal_edges = sum(community[a] == community[b] for a, b in edges)
    return num_internal_edges / len(edges) - sum(
        (degree / len(edges)) ** 2 for degree in community_degrees.values()
    )


def squared_error(values):
    return float(np.var(values) * len(values)) if len(values) else 0.0


def lloyd(values, centroids):
    """Run Lloyd's k-means algorithm to convergence and return the cluster labels and centroids."""
    values = np.array(values, dtype=float)
    centroids = np.array(centroids, dtype=float)
    labels = None
    while True:
        new_labels = np.abs(values[:, None] - centroids).argmin(axis=1)
        if labels is not None and (labels == new_labels).all():
            return labels.tolist(), centroids.tolist()
        labels = new_labels
        for cid in set(labels):
            centroids[cid] = values[labels == cid].mean()


def apply_events(pairs, events):
    """Replay valid events in event-time order and map each resulting edge to the time of its last event."""
    graph = dict.fromkeys(drop_null_pairs(pairs))
    valid_events = [
        event
        for event in events
        if None not in event and event[3] in ("follow", "unfollow")
    ]
    for _, src, dst, kind, event_time, _ in sorted(
        valid_events, key=lambda event: (event[4], event[0])
    ):
        if kind == "follow":
            graph[src, dst] = event_time
        else:
            graph.pop((src, dst), None)
    return graph


def area_under_roc(positive_scores, negative_scores):
    negatives = np.sort(negative_scores)
    rank_sums = np.searchsorted(negatives, positive_scores, "left") + np.searchsorted(
        negatives, positive_scores, "right"
    )
    return rank_sums.mean() / 2 / len(negatives)
