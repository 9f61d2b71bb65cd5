"""Compression of embeddings to a byte per part, by product quantization (Jégou, Douze and Schmid, 2011).

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry in that position's
codebook, which :class:`Orchard` finds. The codebooks are learned from all vectors by Lloyd's algorithm: in each round,
every task sends the sums of the parts that it has assigned to each entry, so no vector is ever shuffled.

All arithmetic is on integers. The result therefore depends neither on the order of the rows nor on their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.batches import byte_view
from followgraph.llm.orchard import OrchardIndex
from followgraph.llm.rows import unique_column_name
from followgraph.plans.snapshot import store

MAX_ENTRIES = 256


@dataclass(frozen=True, eq=False)
class Codebooks:
    """``entries[part, index]`` is a part of a vector whose components ``x`` have become ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int


def _is_valid_vector(column: str) -> Column:
    # NaN is greater than infinity, and a null component makes the result null.
    return F.forall(column, lambda component: F.abs(component) < math.inf)


def _split_subvectors(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Vectors as integers ``[part, row, position]``; short ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    size = parts * width
    components = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if lengths.max(initial=0) > size:
        raise ValueError(f"the codebooks are for vectors of at most {size} components")
    if np.abs(components).max(initial=0) >= 2**29.5 / math.sqrt(size):
        raise ValueError(
            "squared distances between these vectors exceed 64 bits; choose a smaller scale"
        )
    filled = np.zeros((len(vectors), size), np.int64)
    filled[np.arange(size) < lengths[:, None]] = components
    return np.ascontiguousarray(
        filled.reshape(len(vectors), parts, width).swapaxes(0, 1)
    )


def _sum_by_entry(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    """For each component of a used entry, by its place in the codebooks: the sum and number of the assigned ones."""
    parts, _, width = codebooks.entries.shape
    searches = list(map(OrchardIndex, codebooks.entries))
    totals = np.zeros_like(codebooks.entries)
    counts = np.zeros_like(codebooks.entries)
    for batch in batches:
        for part, points in enumerate(
            _split_subvectors(batch["vector"], parts, width, codebooks.scale)
        ):
            indexes = searches[part].nearest(points).indexes
            np.add.at(
                totals[part].ravel(),
                (indexes[:, None] * width + np.arange(width)).ravel(),
                points.ravel(),
            )
            counts[part] += np.bincount(indexes, minlength=counts.shape[1])[:, None]
    used = np.flatnonzero(counts)
    yield pa.record_batch(
        {"place": used, "total": totals.ravel()[used], "count": counts.ravel()[used]}
    )


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """One round: each entry becomes the mean, rounded down, of the parts that are nearest to it. Unused ones stay."""
    sums = vectors.mapInArrow(
        partial(_sum_by_entry, codebooks=codebooks),
        "place bigint, total bigint, count bigint",
    )
    places, totals, counts = (
        column.to_numpy()
        for column in sums.groupBy("place").sum("total", "count").toArrow()
    )
    entries = codebooks.entries.copy()
    entries.ravel()[places] = totals // counts
    return Codebooks(entries, codebooks.scale)


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Learn a codebook for each part of ``embeddings (vec_id, embedding)``.

    Vectors that are null or hold a null or non-finite component are left out. All others are filled up with zeros,
    even empty ones, to the least multiple of ``parts`` that holds the longest. Repeated rows all count.

    The codebooks start as the vectors with the least ids; null comes last, and ties go to the lesser vector. With fewer
    vectors than ``entries`` they are shorter, and those of an empty table are empty. Components so large that squared
    distances wouldn't fit in 64 bits are refused.
    """
    if min(parts, entries, scale) < 1 or entries > MAX_ENTRIES:
        raise ValueError(
            f"parts, entries and scale must be positive, and entries at most {MAX_ENTRIES}"
        )
    usable = embeddings.where(_is_valid_vector("embedding")).select(
        "vec_id", F.col("embedding").alias("vector")
    )
    stored = store(usable, longest="max(size(vector))")
    width = math.ceil((stored.metrics["longest"] or 1) / parts)
    first = (
        stored.frame.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(
        _split_subvectors(first.combine_chunks(), parts, width, scale), scale
    )
    for _ in range(rounds if stored.rows else 0):
        codebooks = _update_codebooks(stored.frame.select("vector"), codebooks)
    stored.discard()
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``embedding`` by ``code``, a byte per part, and ``error``, its squared distance in scaled units.

    Of equally near entries the lower index is taken. Rows are left out and filled up as in :func:`fit_codebooks`, and
    each is encoded on its own. Other columns pass through, unless they are named like one of the two.
    """
    parts, _, width = codebooks.entries.shape

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [
            OrchardIndex(entries) for entries in codebooks.entries if len(entries)
        ]
        for vectors in batches:
            if not searches:
                raise ValueError("the codebooks are empty")
            found = list(
                map(
                    OrchardIndex.nearest,
                    searches,
                    _split_subvectors(vectors, parts, width, codebooks.scale),
                )
            )
            codes = np.column_stack([nearest.indexes for nearest in found]).astype(
                np.uint8
            )
            errors = sum(nearest.errors for nearest in found)
            yield pa.StructArray.from_arrays(
                [pa.array(map(bytes, codes), pa.binary()), errors], ["code", "error"]
            )

    encoded = embeddings.where(_is_valid_vector("embedding")).withColumn(
        work := unique_column_name(embeddings), encode("embedding")
    )
    return encoded.withColumns(
        {name: F.col(work)[name] for name in ("code", "error")}
    ).drop(work, "embedding")


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``embedding``, the vector that each ``code`` of :func:`encode_vectors` stands for; null stays null."""
    parts, _, width = codebooks.entries.shape

    @F.arrow_udf("array<float>")
    def decode(values: pa.Array) -> pa.Array:
        indexes, offsets = byte_view(values)
        # An integer stands for the middle of the interval that was rounded down to it.
        vectors = (
            codebooks.entries[np.arange(parts), indexes.reshape(-1, parts)] + 0.5
        ) / codebooks.scale
        return pa.ListArray.from_arrays(
            offsets * width, vectors.astype(np.float32).ravel(), mask=values.is_null()
        )

    return codes.withColumn("embedding", decode("code"))
