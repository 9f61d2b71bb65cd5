"""Near-duplicate detection that clusters SimHash fingerprints (Charikar, 2002) by Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.covering import find_spanning_edges
from followgraph.llm.rows import document_key, filter_by_key, unique_column_name
from followgraph.operators.components import component_labels
from followgraph.plans.skew import HotKeys, lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, shift, None) for shift in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words joined by spaces, and every occurrence is counted. A text with fewer words forms a single shingle. Null
    texts and texts with no words return 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprint(text.cast("binary"))


def _cluster_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> Snapshot:
    """Return ``(fingerprint, key, first)`` for each row, where ``first`` is the minimum key in its cluster."""
    hashed = store(
        documents.select(document_key(), simhash(F.col("text"), shingle_words)).toDF(
            "key", "fingerprint"
        )
    )
    # Deduplicate by fingerprint so that all copies of a text are clustered as a single row.
    min_key = F.min(F.struct(F.isnull("key.id").alias("unnamed"), "key")).alias("first")
    distinct = store(hashed.frame.groupBy("fingerprint").agg(min_key))
    edges = store(
        find_spanning_edges(distinct.frame.select("fingerprint"), max_distance)
    )
    labels = component_labels(edges.frame).withColumnRenamed("id", "fingerprint")
    labelled = store(distinct.frame.join(labels, "fingerprint"))
    canonical_keys = store(
        labelled.frame.groupBy("label").agg(F.min("first").alias("first"))
    )
    remapped = lookup_join(
        labelled.frame.drop("first"), canonical_keys, "label"
    ).select("fingerprint", "first")
    clusters = store(
        distinct.frame.union(remapped)
        .groupBy("fingerprint")
        .agg(F.min("first")["key"].alias("first"))
    )
    # There are about as many clusters as documents, so use a shuffle join rather than a broadcast.
    clustered = store(
        HotKeys(hashed.frame, "fingerprint").join(hashed.frame, clusters.frame)
    )
    for snapshot in (hashed, distinct, edges, labelled, canonical_keys, clusters):
        snapshot.discard()
    return clustered


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    Documents are connected if their :func:`simhash` fingerprints differ in at most ``max_distance`` bits; no such pair
    is missed. ``component_id`` is the minimum id in the connected component, and is null only if all its ids are null.
    Null and empty texts have fingerprint 0 and are clustered like any other. Long texts are not truncated, and a bit
    that is set in exactly half of the shingle hashes is 0.
    """
    clustered = _cluster_near_duplicates(documents, shingle_words, max_distance)
    return clustered.frame.selectExpr(
        "key.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` cluster, preserving all columns.

    The row with the lowest id (nulls last) is kept, with ties broken by the lowest text hash.
    """
    clustered = _cluster_near_duplicates(documents, shingle_words, max_distance)
    key_counts = clustered.frame.where("key = first").groupBy("key").count()
    canonical = replace_snapshot(clustered, key_counts, repeated="count_if(count > 1)")
    unique_df = filter_by_key(
        documents,
        document_key(),
        canonical.frame.where("count = 1").hint("merge"),
        keep=True,
    )
    if not canonical.metrics["repeated"]:
        return unique_df
    duplicates_df = filter_by_key(
        documents, document_key(), canonical.frame.where("count > 1"), keep=True
    )
    key_col = unique_column_name(documents)
    return unique_df.union(
        duplicates_df.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
