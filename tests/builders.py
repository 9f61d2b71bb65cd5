"""Small synthetic inputs for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

from followgraph.plans import settings
from followgraph.sources.tables import EDGE_SCHEMA, EVENT_SCHEMA, create_local_df

LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1
START = datetime(2024, 3, 20, tzinfo=timezone.utc)

# A 3-cycle, a 2-cycle, a reachable dangling node (5), and two accounts unreachable from 1 (6 and 7).
CLEAN_GRAPH = [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (4, 5), (6, 1), (6, 7)]
NULL_ROWS = [(None, 3), (777, None), (None, None)]

# These thresholds force tiny inputs to use the plans meant for large, skewed data.
LARGE_SCALE_OPTIONS = {
    settings.ROWS_PER_KEY: "8",
    settings.BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# With these options, a batch of a few hundred rows is too large for a single broadcast.
SMALL_BROADCASTS = {
    settings.BROADCAST_BYTES: "3000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def edge_table(spark, pairs):
    return create_local_df(spark, pairs, EDGE_SCHEMA)


def id_table(spark, ids):
    return create_local_df(spark, [(id_,) for id_ in ids], "id bigint")


def point_table(spark, values):
    return create_local_df(spark, enumerate(values), "id bigint, value double")


def event_table(spark, events):
    return create_local_df(spark, events, EVENT_SCHEMA)


def chain_edges(ids):
    return list(pairwise(ids))


def large_graph(spark, accounts=100_000):
    """Build a graph in which each account follows two pseudorandom accounts."""
    return spark.range(2 * accounts).selectExpr(
        "id div 2 AS src", f"pmod(xxhash64(id), {accounts}) AS dst"
    )


def ring_graph(spark, accounts=2000):
    """Build a ring in which each account follows ten others at fixed offsets, giving it 100 two-hop paths."""
    return spark.range(10 * accounts).selectExpr(
        "id div 10 AS src",
        f"(id div 10 + shiftleft(1, int(id % 10))) % {accounts} AS dst",
    )


def messy_graph(seed, accounts=30, edges=70):
    """Generate random edges with hot src and dst keys, a heavily duplicated edge, self-loops, nulls and extreme ids."""
    rng = random.Random(seed)
    ids = [*range(-2, accounts - 4), LEAST_ID, GREATEST_ID]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)]
    pairs += [(id_, 7) for id_ in rng.sample(ids, 2 * accounts // 3)]
    pairs += [(5, id_) for id_ in rng.sample(ids, 2 * accounts // 3)]
    pairs += [(7, 5)] * 12 + [
        (5, 7),
        (7, 7),
        (7, 7),
        (500, 500),
        (600, 601),
        (601, 600),
        (2, 602),
        (603, 1),
        (1, 2),
    ]
    pairs += rng.sample(pairs, 10) + NULL_ROWS
    rng.shuffle(pairs)
    return pairs


def event(event_id, src, dst, hours, event_type="follow", delay_hours=0):
    """Build an event that occurs ``hours`` after ``START`` and is logged ``delay_hours`` later."""
    event_time = START + timedelta(hours=hours or 0)
    return (
        event_id,
        src,
        dst,
        event_type,
        None if hours is None else event_time,
        event_time + timedelta(hours=delay_hours),
    )


def messy_events(seed, count=160):
    """Generate random events with a hot pair, timestamp ties, late arrivals, duplicates, nulls and unknown types."""
    rng = random.Random(seed)
    accounts = [*range(9), 7, 7, 7, 900, None]
    event_types = ["follow"] * 12 + ["unfollow"] * 5 + ["Follow", "unfollow ", "", None]
    events = []
    for event_id in range(-5, count - 5):
        pair = (
            rng.sample([3, 4], 2) if event_id % 3 == 0 else rng.choices(accounts, k=2)
        )
        hours = (
            None
            if rng.random() < 0.03
            else rng.randrange(0, 192, 6) + rng.choice([0, 0, 0.50001])
        )
        events.append(
            event(
                event_id,
                *pair,
                hours,
                rng.choice(event_types),
                rng.choice([0, 0, 1, -1, 24, 25, 70]),
            )
        )
    events += rng.sample(events, count // 8)
    rng.shuffle(events)
    return events


def write_text(directory, *files):
    """Write each list of lines to its own file in a new directory, and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True)
    for index, lines in enumerate(files):
        (directory / f"input-{index}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def edge_lines(pairs):
    return [f"{src},{dst}" for src, dst in pairs]


def read_output_lines(directory):
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def collect_rows(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_dict(df):
    """Map a DataFrame's first column, which must be unique, to its second column or a tuple of the remaining ones."""
    rows = df.collect()
    mapping = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(mapping) == len(rows)
    return mapping


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
