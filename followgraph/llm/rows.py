"""How operators decide on narrow rows and bring their decisions back to the texts.

Texts are the bulk of a corpus. An operator therefore reduces each row to a key and a few numbers, does its shuffles
on those, stores the outcome, and joins it to the texts once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.functions.draws import uniform_draw

KEY_TYPE = "struct<id: bigint, digest: bigint>"
# How many narrow rows a row weighs in a join if it carries a sketch or outline of a text, and if it carries the text.
SKETCH_LOAD, TEXT_LOAD = 50, 500


def content_hash(*content: str) -> Column:
    """A 64-bit hash of some columns, in which a null counts like any other value."""
    return F.xxhash64(
        *(part for name in content for part in (F.col(name), F.isnull(name)))
    )


def row_key(id_column: str, *content: str) -> Column:
    """``(id, digest)``: never null, and equal for two rows only if they agree in id and content."""
    return F.struct(
        F.col(id_column).cast("bigint").alias("id"),
        content_hash(*content).alias("digest"),
    )


def document_key() -> Column:
    """The :func:`row_key` of a document's id and text."""
    return row_key("doc_id", "text")


def unique_column_name(rows: DataFrame) -> str:
    """A name for a working column that clashes with none of the table's."""
    taken = {name.lower() for name in rows.columns}
    return next(name for number in count() if (name := f"_work{number}") not in taken)


def add_lookup_columns(
    rows: DataFrame,
    key: Column,
    outcomes: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns that are computed from each row's match in a table with a unique ``key``.

    ``columns`` gets the matching row as a struct, which is null if there is none. A key is hot only if very many rows
    are copies of one, and adaptive execution splits those.
    """
    # With the key as a column, a text that nobody reads afterwards is dropped before the join's shuffle.
    keyed = rows.withColumn(own_key := unique_column_name(rows), key)
    match = unique_column_name(keyed)
    # Outcomes grow with the corpus, so a trial on a small one takes the plan that a large one needs.
    matches = outcomes.select(F.struct("*").alias(match)).hint("merge")
    joined = keyed.join(matches, F.col(own_key) == F.col(match)["key"], "left")
    return joined.withColumns(dict(columns(F.col(match)))).drop(own_key, match)


def filter_by_key(
    rows: DataFrame, key: Column, listed: DataFrame, keep: bool
) -> DataFrame:
    """Keep only, or drop, the rows whose key is a ``key`` of ``listed``."""
    work = unique_column_name(rows)
    return rows.join(
        listed.select(F.col("key").alias(work)),
        key == F.col(work),
        "left_semi" if keep else "left_anti",
    )


def sample_rows(rows: DataFrame, total: int, wanted: int, seed: int) -> DataFrame:
    """A repeatable random sample, in random order, of ``wanted`` out of about ``total`` distinct rows.

    They are thinned first, because each task would otherwise send that many rows of its own to be chosen from.
    """
    draw = uniform_draw(seed, *rows.columns)
    return (
        rows.where(draw < (2 * wanted + 100) / max(total, 1))
        .orderBy(draw)
        .limit(wanted)
    )
