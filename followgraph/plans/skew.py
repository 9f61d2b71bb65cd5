"""Skew-aware joins, aggregations and row numbering.

Only detected hot keys are salted, so data without skew uses a plain join. Detection does not affect correctness:
an undetected hot key is simply processed by a single task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.plans import settings
from followgraph.plans.snapshot import Snapshot, store
from followgraph.sources.tables import create_local_df

# Cap the hot key list because it is broadcast. Any key beyond the cap accounts for under 1/100000 of the work.
MAX_HOT_KEYS = 100_000
MAX_SHARDS = 100_000

# Target sample size for a key at the skew threshold. Join output is a product of both sides, so it needs more rows.
SAMPLED_ROWS_PER_SHARD = 100
SAMPLED_ROWS_PER_CELL = 10_000

# This many keys per word gives a Bloom filter false positive rate of about 1%. Each word is stored as one row.
KEYS_PER_FILTER_WORD = 4
FILTER_ROW_BYTES = 24


def _shard_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit("shard"), *columns)


def _join_key_info(
    rows: DataFrame, keys: Sequence[str], key_info: DataFrame, how: str = "left"
) -> DataFrame:
    return rows.join(
        F.broadcast(key_info), F.xxhash64(*keys) == F.col("key_hash"), how
    ).drop("key_hash")


class HotKeys:
    """Keys with too many rows for a single task, estimated from a sample. Falsy if there are none.

    For pre-aggregated input, pass one row per key and set ``counted`` to the name of the count column.
    ``spread_by`` lists the columns hashed to assign a row's shard (default: all). ``load`` is the cost of each
    joined row relative to a narrow row; the per-key row limit is divided by it.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: str,
        counted: str | None = None,
        spread_by: Sequence[str] = (),
        load: int = 1,
    ) -> None:
        limit = math.ceil(settings.max_rows_per_key(rows.sparkSession) / load)
        key_hash = F.xxhash64(*keys).alias("key_hash")
        if counted:
            counts = rows.select(key_hash, F.col(counted).alias("size"))
        else:
            fraction = min(1.0, SAMPLED_ROWS_PER_SHARD / limit)
            sample = rows.select(key_hash).sample(fraction, seed=0)
            counts = sample.rollup("key_hash").agg(
                (F.count("*") / fraction).alias("size")
            )
        top_counts = counts.where(f"key_hash IS NULL OR size > {limit}").orderBy(
            F.desc("size")
        )
        sizes = dict(top_counts.limit(MAX_HOT_KEYS + 1).collect())
        self.keys = list(keys)
        # Only available when sampling; 0 for pre-aggregated input.
        self.estimated_rows = int(sizes.pop(None, 0))
        self._spark = rows.sparkSession
        self._spread_by = spread_by
        self._shards = {
            key: min(MAX_SHARDS, math.ceil(size / limit)) for key, size in sizes.items()
        }

    def __bool__(self) -> bool:
        return bool(self._shards)

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the salted and replicated sides, including ``shard`` if any key is hot."""
        return [*self.keys, "shard"] if self else self.keys

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        shard_counts = create_local_df(
            self._spark, self._shards.items(), "key_hash bigint, shards int"
        )
        return _join_key_info(rows, self.keys, shard_counts, how)

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._match(rows, "left_semi")

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._match(rows, "left_anti") if self else rows

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt each row with one of its key's shards. Duplicates hash to the same shard, so deduplicate first."""
        if not self:
            return rows
        shard = F.pmod(
            _shard_hash(self._spread_by or rows.columns), F.coalesce("shards", F.lit(1))
        ).cast("int")
        return self._match(rows, "left").withColumn("shard", shard).drop("shards")

    def replicate(self, rows: DataFrame, hot_only: bool = False) -> DataFrame:
        """Replicate each row to every shard of its key. With ``hot_only``, keep only rows with a hot key."""
        if not self:
            return rows.limit(0) if hot_only else rows
        explode_shards = "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
        return (
            self._match(rows, "inner" if hot_only else "left")
            .selectExpr("*", explode_shards)
            .drop("shards")
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with few rows per key, salting the hot keys."""
        return (
            self.scatter(rows)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop("shard")
        )

    def ordered_pieces(self, rows: DataFrame, order_by: str) -> DataFrame:
        """Range-partition hot key rows into bounded partitions. Within a key, ``piece`` increases with ``order_by``."""
        partitioned = rows.repartitionByRange(
            min(MAX_SHARDS, sum(self._shards.values())), *self.keys, order_by
        )
        # Range boundaries are sampled, so materialize the result to give every reader the same partition IDs.
        return store(partitioned.withColumn("piece", F.spark_partition_id())).frame


def aggregate_high_cardinality(
    rows: DataFrame, *keys: str, skew_of: DataFrame | None = None, **aggregates: str
) -> DataFrame:
    """Compute SQL aggregates, with bounded task sizes, over keys that mostly occur only once or twice.

    Map-side aggregation of such keys would hold a whole input split in memory without reducing the shuffle, so only
    hot keys are pre-aggregated and the other rows are shuffled as is. ``skew_of`` is an optional DataFrame for skew
    detection that is cheaper to scan than ``rows`` and contains every key at least as often.
    """
    hot_keys = HotKeys(rows if skew_of is None else skew_of, *keys)
    agg_columns = named_columns(**aggregates)
    num_partitions = settings.estimate_grouping_partitions(
        rows.sparkSession, hot_keys.estimated_rows
    )
    aggregated = (
        hot_keys.other_rows(rows)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*agg_columns)
    )
    return (
        aggregated.union(hot_keys.hot_rows(rows).groupBy(*keys).agg(*agg_columns))
        if hot_keys
        else aggregated
    )


def lookup_join(
    rows: DataFrame,
    lookup: Snapshot,
    *keys: str,
    how: str = "inner",
    skew_of: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table with few rows per key, broadcasting it if it fits and salting hot keys otherwise.

    ``skew_of`` is an optional DataFrame for skew detection that is cheaper to scan than ``rows`` and has the same
    hot keys. See :class:`HotKeys` for ``spread_by``.
    """
    if lookup.fits_broadcast:
        return rows.join(F.broadcast(lookup.frame), list(keys), how)
    return HotKeys(
        rows if skew_of is None else skew_of, *keys, spread_by=spread_by
    ).join(rows, lookup.frame, how)


def _split_by_bloom_filter(
    rows: DataFrame, build_side: Snapshot, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose keys may occur in ``build_side`` and those whose keys definitely do not.

    Each build-side key sets three bits in one word of a Bloom filter. The filter size is capped at the broadcast
    threshold; once it reaches the cap, additional keys raise the false positive rate.
    """
    max_words = settings.max_broadcast_bytes(rows.sparkSession) // FILTER_ROW_BYTES
    num_words = min(build_side.rows // KEYS_PER_FILTER_WORD + 1, max_words)
    if num_words < 1:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(F.lit("filter"), *keys)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = store(
        build_side.frame.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
    )
    might_match = (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.bitwise_not("filter_bits")) == 0
    )
    return tuple(
        rows.join(F.broadcast(bloom.frame), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def apply_bloom_filter(rows: DataFrame, build_side: Snapshot, *keys: str) -> DataFrame:
    """Keep rows whose keys occur in ``build_side``, plus some false positives, without shuffling them.

    Key types must match on both sides.
    """
    return _split_by_bloom_filter(rows, build_side, *keys)[0]


def bloom_anti_join(rows: DataFrame, excluded: Snapshot, *keys: str) -> DataFrame:
    """Anti join on nearly unique keys of matching types, shuffling only the rows that pass a Bloom filter."""
    if excluded.fits_broadcast:
        return rows.join(excluded.join_side(), list(keys), "left_anti")
    candidates, unmatched = _split_by_bloom_filter(rows, excluded, *keys)
    return unmatched.unionByName(
        candidates.join(excluded.frame, list(keys), "left_anti")
    )


def join_to_endpoints(
    edges: DataFrame,
    accounts: Snapshot,
    how: str = "inner",
    skew_of: DataFrame | None = None,
    may_drop_repeats: bool = False,
) -> DataFrame:
    """Join a table keyed by ``id`` to both edge endpoints, adding its columns as ``src_<name>`` and ``dst_<name>``.

    With ``may_drop_repeats``, edges are deduplicated, but only if the join requires a shuffle.
    """
    value_columns = [name for name in accounts.frame.columns if name != "id"]
    skew_of = edges if skew_of is None else skew_of
    if may_drop_repeats and not accounts.fits_broadcast:
        edges = edges.distinct()
    for endpoint in ("src", "dst"):
        lookup = accounts.select(
            f"id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in value_columns),
        )
        edges = lookup_join(edges, lookup, endpoint, how=how, skew_of=skew_of)
    return edges


def _choose_grid_shape(left_rows: int, right_rows: int, limit: int) -> tuple[int, int]:
    """Return the shard count per side that keeps each cell's output near ``limit`` with minimal replication."""
    num_cells = min(MAX_SHARDS, math.ceil(left_rows * right_rows / limit))
    left_shards = min(
        num_cells, math.ceil(math.sqrt(num_cells * left_rows / right_rows))
    )
    return left_shards, math.ceil(num_cells / left_shards)


def _find_skewed_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], limit: int
) -> list[Row]:
    """Return ``(key_hash, left_rows, right_rows)`` for keys whose sample-estimated join output exceeds ``limit``."""
    fraction = min(1.0, SAMPLED_ROWS_PER_CELL / limit)
    key_hash = F.xxhash64(*keys).alias("key_hash")
    tagged_keys = left.select(key_hash, F.lit(True).alias("on_left")).union(
        right.select(key_hash, F.lit(False))
    )
    estimates = named_columns(
        left_rows=f"greatest(ceil(count_if(on_left) / {fraction}D), 1)",
        right_rows=f"greatest(ceil(count_if(NOT on_left) / {fraction}D), 1)",
    )
    key_counts = (
        tagged_keys.sample(fraction, seed=0).groupBy("key_hash").agg(*estimates)
    )
    output_rows = F.expr("double(left_rows) * right_rows")
    return (
        key_counts.where(output_rows > limit)
        .orderBy(output_rows.desc())
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def salt_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each key whose join output exceeds ``limit`` rows across a two-dimensional grid.

    Each left row is replicated across one grid row and each right row across one grid column, so every pair joins in
    exactly one cell. Returns both sides and the list of added salt columns, which is empty if no key is skewed.
    """
    skewed_keys = _find_skewed_join_keys(left, right, keys, limit)
    if not skewed_keys:
        return left, right, []

    shapes = [
        (key, *_choose_grid_shape(left_rows, right_rows, limit))
        for key, left_rows, right_rows in skewed_keys
    ]
    grids = create_local_df(
        left.sparkSession, shapes, "key_hash bigint, left_shards int, right_shards int"
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return _join_key_info(rows, keys, grids).select(
            *rows.columns,
            F.pmod(_shard_hash(rows.columns), F.coalesce(f"{side}_shards", F.lit(1)))
            .cast("int")
            .alias(f"{side}_shard"),
            F.expr(
                f"explode(sequence(0, coalesce({other_side}_shards, 1) - 1)) AS {other_side}_shard"
            ),
        )

    return (
        add_salt(left, "left", "right"),
        add_salt(right, "right", "left"),
        ["left_shard", "right_shard"],
    )


def join_many_to_many(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys with many distinct rows on both sides, salting those with too much output for one task."""
    left, right, salt_columns = salt_join_keys(
        left, right, keys, settings.max_rows_per_key(left.sparkSession)
    )
    # Hint a sort-merge join: a broadcast would concentrate a skewed key's output in the few tasks that stream its rows.
    return left.join(
        right.hint("merge") if salt_columns else right, [*keys, *salt_columns]
    ).drop(*salt_columns)


def add_row_number_per_key(
    rows: DataFrame, hot_keys: HotKeys, order_by: str, partitions: int | None = None
) -> DataFrame:
    """Add ``position``, a 1-based row number within each key in ascending ``order_by`` order.

    Hot keys are numbered per range partition and offset by the key's row count in earlier partitions. ``partitions``
    sets the partition count for sorting the other keys and defaults to the session setting.
    """

    def row_number_over(*partition_by: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_by).orderBy(order_by))
            .cast("bigint")
        )

    cold_rows = (
        hot_keys.other_rows(rows).repartition(partitions, *hot_keys.keys)
        if partitions
        else hot_keys.other_rows(rows)
    )
    cold_ranked = cold_rows.withColumn("position", row_number_over(*hot_keys.keys))
    if not hot_keys:
        return cold_ranked
    range_keys = [*hot_keys.keys, "piece"]
    hot_rows = hot_keys.ordered_pieces(hot_keys.hot_rows(rows), order_by)
    rows_before = F.sum("count").over(
        Window.partitionBy(*hot_keys.keys).orderBy("piece")
    ) - F.col("count")
    # Safe to broadcast: at most MAX_SHARDS + MAX_HOT_KEYS rows.
    offsets = (
        hot_rows.groupBy(*range_keys)
        .count()
        .select(*range_keys, rows_before.alias("rows_before"))
    )
    hot_ranked = hot_rows.join(F.broadcast(offsets), range_keys).withColumn(
        "position", F.col("rows_before") + row_number_over(*range_keys)
    )
    return cold_ranked.unionByName(hot_ranked.drop("piece", "rows_before"))


def add_global_row_number(rows: DataFrame, *order_by: Column | str) -> Snapshot:
    """Add ``place``, a 0-based global row number, using range partitioning to avoid a single-task sort.

    ``order_by`` must not produce ties.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    snapshot = store(
        sorted_rows.withColumns(
            {"piece": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    offsets, rows_before = [], 0
    # Collects only one row per partition.
    for partition_id, min_id, size in sorted(
        snapshot.frame.groupBy("piece").agg(F.min("place"), F.count("*")).collect()
    ):
        offsets += [rows_before - min_id] * (partition_id + 1 - len(offsets))
        rows_before += size
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("piece")]
    return snapshot.derive(
        snapshot.frame.select(*rows.columns, (F.col("place") + offset).alias("place"))
    )
