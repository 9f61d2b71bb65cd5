"""Exact deduplication by exchanging compressed fingerprints (Sanders, Schlag and Müller, 2013).

1. Each input partition (*sender*) sorts the short fingerprints of its texts, splits them by range, and sends one
   Golomb-coded message to the *owner* of each range.
2. The owner responds to each message with a bitmap of the fingerprints it received more than once.
3. The bitmaps are returned to the input partitions. Only the flagged texts (*candidates*) are shuffled and compared
   byte by byte, so a hash collision costs time but never affects correctness.

A unique text therefore costs about three bytes of shuffle, and nothing is broadcast. A sender reports a fingerprint at
most twice and sends identical texts once, so a duplicate group of any size reaches a task as a few rows per sender.

Step 3 attaches side data to each partition of a table that must not be shuffled. No DataFrame join supports this, so
the senders are the partitions of a single RDD, which is read twice and zipped with the bitmaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from followgraph.llm import golomb
from followgraph.llm.expressions import collapse_whitespace, text_or_empty
from followgraph.plans.snapshot import Snapshot, checkpoint, store, replace_snapshot

# Approximate number of fingerprints that each owner holds in memory.
OWNER_ROWS = 2**22
# Size limit, in bytes, of each sender's cache of already sent texts.
SENT_BYTES = 2**25

MESSAGE_SCHEMA = "sender int, owner int, rows bigint, size int, code binary"
SUSPICION_SCHEMA = "place bigint, proxy bigint, content binary"


@dataclass(frozen=True)
class _FingerprintRanges:
    """Range partitioning of the fingerprint space, with ``span`` values per owner."""

    owners: int
    span: int

    def fingerprint(self, content: bytes) -> int:
        return xxhash.xxh3_64_intdigest(content) % (self.owners * self.span)


def _encode_fingerprint_messages(
    sender: int, rows: Iterable[Row], ranges: _FingerprintRanges
) -> Iterator[tuple]:
    """Yield a partition's message to each owner, with the row count, fingerprint count and encoded fingerprints."""
    fingerprints = np.sort(
        np.fromiter((ranges.fingerprint(content) for _, content in rows), np.int64)
    )
    owners, starts = np.unique(fingerprints // ranges.span, return_index=True)
    for owner, shard in zip(
        owners.tolist(), np.split(fingerprints % ranges.span, starts)[1:], strict=True
    ):
        reported = np.concatenate([shard[:2], shard[2:][shard[2:] > shard[:-2]]])
        yield sender, owner, len(shard), len(reported), golomb.encode(
            reported, ranges.span
        )


def _flag_duplicate_fingerprints(messages: pa.Table, span: int) -> pa.Table:
    """Return a bitmap per message, flagging the fingerprints that this owner received more than once."""
    sizes = messages["size"].to_pylist()
    shards = map(golomb.decode, messages["code"].to_pylist(), sizes, repeat(span))
    _, inverse, counts = np.unique(
        np.concatenate(list(shards)), return_inverse=True, return_counts=True
    )
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(counts[inverse] > 1, np.cumsum(sizes)[:-1])
    ]
    return messages.select(["sender", "owner"]).append_column(
        "bitmap", pa.array(bitmaps, pa.binary())
    )


def _decode_responses(
    mail: tuple[list[Row], list[Row]], span: int
) -> Iterator[np.ndarray | None]:
    """Yield a sender's candidate fingerprint array, then pad with None, as ``RDD.zip`` needs one item per row."""
    messages, responses = mail
    flagged = {
        owner: np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        for _, owner, bitmap in responses
    }
    if candidates := [
        msg.owner * span + golomb.decode(msg.code, msg.size, span)[flagged[msg.owner]]
        for msg in messages
    ]:
        yield np.concatenate(candidates)
        yield from repeat(None, sum(message.rows for message in messages) - 1)


def _exchange_fingerprints(messages: Snapshot, span: int) -> RDD:
    """Shuffle messages to their owners and route the responses back to the originating partitions."""
    responses = messages.frame.groupBy("owner").applyInArrow(
        lambda received: _flag_duplicate_fingerprints(received, span),
        "sender int, owner int, bitmap binary",
    )
    messages_rdd = messages.frame.rdd.glom()
    responses_rdd = responses.repartitionById(
        messages_rdd.getNumPartitions(), "sender"
    ).rdd.glom()
    return messages_rdd.zip(responses_rdd).flatMap(
        partial(_decode_responses, span=span)
    )


def _mark_candidates(
    sender: int,
    answered: Iterable[tuple[Row, np.ndarray | None]],
    ranges: _FingerprintRanges,
) -> Iterator[tuple]:
    """Assign each row an id (``place``) and each candidate the id of its representative (``proxy``).

    The representative is a row in the same partition with identical content. Only representatives carry the content.
    """
    candidates = set()
    representatives = {}
    cached_bytes = 0
    for row_id, ((row, content), response) in enumerate(answered, sender << 32):
        if response is not None:
            candidates = set(response.tolist())
        if ranges.fingerprint(content) not in candidates:
            yield row, row_id, None, None
        elif (content := bytes(content)) in representatives:
            yield row, row_id, representatives[content], None
        else:
            if (cached_bytes := cached_bytes + len(content)) > SENT_BYTES:
                representatives, cached_bytes = {}, 0
            representatives[content] = row_id
            yield row, row_id, row_id, content


def _find_duplicate_candidates(contents: DataFrame, false_alarm_bits: int) -> Snapshot:
    """Map ``(row, content)`` to ``(row, place, proxy, content)``, as produced by :func:`_mark_candidates`."""
    spark = contents.sparkSession
    row_count = contents.count()
    schema = StructType([contents.schema["row"], *StructType.fromDDL(SUSPICION_SCHEMA)])
    if not row_count:
        return store(spark.createDataFrame([], schema))
    num_owners = math.ceil(row_count / OWNER_ROWS)
    ranges = _FingerprintRanges(
        num_owners, math.ceil(row_count / num_owners) << false_alarm_bits
    )
    contents_rdd = contents.rdd
    messages_rdd = contents_rdd.mapPartitionsWithIndex(
        partial(_encode_fingerprint_messages, ranges=ranges)
    )
    messages = checkpoint(
        spark.createDataFrame(messages_rdd, MESSAGE_SCHEMA, verifySchema=False)
    )
    marked_rdd = contents_rdd.zip(
        _exchange_fingerprints(messages, ranges.span)
    ).mapPartitionsWithIndex(partial(_mark_candidates, ranges=ranges))
    return replace_snapshot(
        messages, spark.createDataFrame(marked_rdd, schema, verifySchema=False)
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``(row, keep_id, group_size, kept)`` for each candidate, shuffling the representatives' content once."""
    group_id = F.min("proxy").over(Window.partitionBy("content")).alias("group")
    groups = candidates.where("place = proxy").select("proxy", group_id)
    first_row = F.min(
        F.struct(F.isnull("row.doc_id").alias("unnamed"), "row.doc_id", "place")
    ).alias("first")
    partial_stats = (
        candidates.groupBy("proxy")
        .agg(first_row, F.count("*").alias("rows"))
        .join(groups.hint("merge"), "proxy")
    )
    group_window = Window.partitionBy("group")
    group_stats = partial_stats.select(
        "proxy", F.min("first").over(group_window), F.sum("rows").over(group_window)
    )
    joined = candidates.join(
        group_stats.toDF("proxy", "first", "group_size").hint("merge"), "proxy"
    )
    return joined.selectExpr(
        "row", "first.doc_id AS keep_id", "group_size", "place = first.place AS kept"
    )


def _mark_duplicates(
    documents: DataFrame, row: Column, content: Column | None, false_alarm_bits: int
) -> DataFrame:
    if not 0 <= false_alarm_bits <= 20:
        raise ValueError("false_alarm_bits must be from 0 to 20")
    content = collapse_whitespace(text_or_empty()) if content is None else content
    contents = documents.select(
        row, F.coalesce(content.cast("binary"), F.lit(b""))
    ).toDF("row", "content")
    rows = _find_duplicate_candidates(contents, false_alarm_bits).frame
    unique_rows = rows.where("proxy IS NULL").selectExpr(
        "row", "row.doc_id", "1L", "true"
    )
    return _verify_candidates(rows.where("proxy IS NOT NULL")).union(unique_rows)


def exact_duplicate_groups(
    documents: DataFrame, content: Column | None = None, false_alarm_bits: int = 10
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Rows are duplicates if their ``content`` is equal. It defaults to the full text, with each run of ASCII whitespace
    collapsed to one space. Null is treated as empty. Exactly one row per group is ``kept``, and ``keep_id`` is its id:
    the lowest, nulls last. Identical rows are all counted, and ties on id go to the earliest row in the table.

    Other columns pass through unless they share a name with an added column, and empty input gives empty output. About
    one in ``2**false_alarm_bits`` unique texts is a false positive and is shuffled unnecessarily. The input is read
    twice, so materialize it first if it is nondeterministic.
    """
    marked = _mark_duplicates(
        documents, F.struct("*").dropFields("text"), content, false_alarm_bits
    )
    row = F.col("row")
    for name in ("keep_id", "group_size", "kept"):
        row = row.withField(name, F.col(name))
    return marked.select(row.alias("row")).select("row.*")


def drop_exact_duplicates(
    documents: DataFrame, content: Column | None = None, false_alarm_bits: int = 10
) -> DataFrame:
    """Deduplicate documents, returning the rows that :func:`exact_duplicate_groups` marks as ``kept``, unchanged."""
    # Cast the text to binary so that invalid UTF-8 survives the round trip through Python.
    marked = _mark_duplicates(
        documents,
        F.struct("*").withField("text", F.col("text").cast("binary")),
        content,
        false_alarm_bits,
    )
    restored = F.col("row").withField("text", F.col("row.text").cast("string"))
    return marked.where("kept").select(restored.alias("row")).select("row.*")
