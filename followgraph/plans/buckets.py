"""Hash bucketing and partition-pruned key lookups for stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.plans.skew import apply_bloom_filter, lookup_join
from followgraph.plans.snapshot import Snapshot

BUCKETS = 16


def hash_bucket(*keys: str) -> Column:
    """Return the hash bucket number for the given key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def filter_bucketed_by_keys(table: DataFrame, batch: Snapshot, *keys: str) -> DataFrame:
    """Return the rows of ``table`` whose keys occur in ``batch``. The table must be partitioned by :func:`hash_bucket`.

    Only the partitions for those keys are read. The table is not shuffled unless the batch is too large to broadcast,
    in which case only rows that pass a Bloom filter are shuffled.
    """
    (buckets,) = batch.frame.agg(F.collect_set(hash_bucket(*keys))).first()
    distinct_keys = batch.derive(batch.frame.select(*keys).distinct())
    pruned = table.where(F.col("bucket").isin(buckets)).drop("bucket")
    candidates = (
        pruned if batch.fits_broadcast else apply_bloom_filter(pruned, batch, *keys)
    )
    return lookup_join(
        candidates, distinct_keys, *keys, how="left_semi", skew_of=pruned
    )
