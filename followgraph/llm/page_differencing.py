"""Extract the main text of web pages by diffing each page against neighboring pages on the same site.

Pages with the same host and similar paths share a template. Each page's lines are aligned with those of its nearest
neighbors by longest common subsequence (LCS), and the shared lines are removed. Ads, teasers and comments vary between
pages and survive the diff; they are removed if their markup identifies them or if they are outside the element that
contains the main content.

Neighbor matching uses line hashes and a range-partitioned sort, so a host of any size is distributed across all tasks.
Near-duplicates of a page form a contiguous run in that order, and the neighbor search skips the whole run in one step.
The number of comparisons is therefore linear in the number of pages, regardless of their content.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.article import article_text
from followgraph.llm.batches import rebatch_by_key
from followgraph.llm.expressions import text_or_empty
from followgraph.llm.html_lines import read_lines
from followgraph.llm.rows import (
    SKETCH_LOAD,
    add_lookup_columns,
    row_key,
    unique_column_name,
)
from followgraph.plans.skew import HotKeys, add_global_row_number
from followgraph.plans.snapshot import Snapshot, store

# Number of consecutive pages per tile. A single task runs the neighbor search for a whole tile.
TILE_PAGES = 64

OUTLINE_TYPE = "struct<title: bigint, lines: array<bigint>, sizes: array<int>>"
_ARROW_OUTLINE = pa.struct(
    {"title": pa.int64(), "lines": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32())}
)
VOTE_SCHEMA = "host string, content bigint, place bigint, witnesses int, votes array<int>, short boolean, leads array<boolean>"
_ARROW_VOTES = pa.schema(
    {
        "host": pa.string(),
        "content": pa.int64(),
        "place": pa.int64(),
        "witnesses": pa.int32(),
        "votes": pa.list_(pa.int32()),
        "short": pa.bool_(),
        "leads": pa.list_(pa.bool_()),
    }
)

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?([^#]*)"


def url_host(url: Column) -> Column:
    """Return the URL's lowercased host, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL, 1)), F.lit(""))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _align_sequences(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    end = offset + len(left)
    yield from range(offset, offset + n_prefix)
    left = left[n_prefix : len(left) - n_suffix]
    right = right[n_prefix : len(right) - n_suffix]
    offset = offset + n_prefix
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int((_lcs_lengths(left[:mid], right) + backward).argmax())
        yield from _align_sequences(left[:mid], right[:split], offset)
        yield from _align_sequences(left[mid:], right[split:], offset + mid)
    yield from range(end - n_suffix, end)


def common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indexes in ``left`` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    common = set(left).intersection(right)
    indexes = [index for index, item in enumerate(left) if item in common]
    lhs = [left[index] for index in indexes]
    rhs = [item for item in right if item in common]
    return (
        indexes
        if lhs == rhs
        else [indexes[i] for i in _align_sequences(np.array(lhs), np.array(rhs), 0)]
    )


def _fingerprint_page(html: str) -> tuple[int, list[int], list[int]]:
    """Return the title hash, line hashes (block type and text) and line lengths (0 for markup-flagged boilerplate)."""
    title, lines = read_lines(html)
    hashes = [
        xxhash.xxh64_intdigest(f"{line.block.name} {line.text}".encode()) >> 1
        for line in lines
    ]
    return (
        zlib.crc32(title.encode()),
        hashes,
        [0 if line.block.furniture else len(line.text) for line in lines],
    )


def _flag_shared_lines(page: dict, other: dict) -> list[int] | None:
    """Return a 0/1 flag per content line for whether ``other`` shares it, or None if ``other`` is a near-duplicate."""
    shared = set(common_subsequence(page["lines"], other["lines"]))
    total_chars = sum(page["sizes"])
    unique_chars = total_chars - sum(page["sizes"][index] for index in shared)
    if page["title"] == other["title"] and (
        not unique_chars or (page["title"] and 4 * unique_chars < total_chars)
    ):
        return None
    return [int(index in shared) for index, chars in enumerate(page["sizes"]) if chars]


def _collect_neighbor_votes(
    page: dict, candidates: Iterable[dict], neighbors: int
) -> tuple[int, dict]:
    """Return the number of nearest neighbors found, excluding near-duplicates, and the page with per-line votes."""

    def distance_key(other: dict) -> tuple[int, int, int]:
        prefix_len = len(os.path.commonprefix([page["path"], other["path"]]))
        return -prefix_len, abs(other["place"] - page["place"]), other["place"]

    comparisons = (
        (other["title"], _flag_shared_lines(page, other))
        for other in sorted(candidates, key=distance_key)
    )
    nearest = list(
        islice(
            ((title, votes) for title, votes in comparisons if votes is not None),
            neighbors,
        )
    )
    # A neighbor with every line of this page may be quoting it. If most do, under different titles, it is all template.
    superset_titles = [title for title, votes in nearest if all(votes)]
    all_template = len(set(superset_titles)) > 1 and 2 * len(superset_titles) > len(
        nearest
    )
    valid = [votes for _, votes in nearest if all_template or not all(votes)]
    return len(nearest), {
        **page,
        "witnesses": len(valid),
        "votes": [sum(line) for line in zip(*valid, strict=True)],
    }


def _compare_adjacent_pages(pages: Sequence[dict], neighbors: int) -> Iterator[dict]:
    """Compare a tile's pages with adjacent pages, setting ``short`` if near-duplicates leave too few neighbors.

    ``leads`` holds two flags: whether the page starts a run of near-duplicates, and whether it starts a same-title run.
    """
    for i, page in enumerate(pages):
        if page["place"] // TILE_PAGES != page["tile"]:
            continue
        before = [
            other
            for other in pages[max(0, i - neighbors) : i]
            if other["host"] == page["host"]
        ]
        after = [
            other
            for other in pages[i + 1 : i + 1 + neighbors]
            if other["host"] == page["host"]
        ]
        n_found, result = _collect_neighbor_votes(page, before + after, neighbors)
        new_title = not before or before[-1]["title"] != page["title"]
        changed = (
            new_title
            or _flag_shared_lines(page, before[-1]) is not None
            or _flag_shared_lines(before[-1], page) is not None
        )
        yield {
            **result,
            "short": n_found < neighbors == max(len(before), len(after)),
            "leads": [changed, new_title],
        }


def _compare_adjacent_runs(rows: Sequence[dict], neighbors: int) -> Iterator[dict]:
    """Compare each ``short`` page in a tile with the first pages of the runs surrounding its own runs."""
    run_heads = {run: page for page in rows for run in page["heads"]}
    for page in rows:
        if page["lies_in"]:
            runs = (
                run + offset
                for run in page["lies_in"]
                for offset in range(-neighbors, neighbors + 1)
                if offset
            )
            candidates = {
                run_heads[run]["place"]: run_heads[run]
                for run in runs
                if run in run_heads
            }.values()
            yield _collect_neighbor_votes(
                page,
                (other for other in candidates if other["host"] == page["host"]),
                neighbors,
            )[1]


def _apply_per_tile(
    rows: DataFrame, func: Callable[[list[dict]], Iterable[dict]]
) -> DataFrame:
    """Apply ``func`` to the pages of each ``tile``, sorted by ``place``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            _, offsets, sizes = np.unique(
                batch["tile"].to_numpy(), return_index=True, return_counts=True
            )
            tiles = (
                batch.slice(offset, size).to_pylist()
                for offset, size in zip(offsets, sizes, strict=True)
            )
            yield pa.concat_batches(
                [
                    pa.RecordBatch.from_pylist(list(func(tile)), _ARROW_VOTES)
                    for tile in tiles
                ]
            )

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "place")
        .mapInArrow(process_partition, VOTE_SCHEMA)
    )


def _number_runs(compared: Snapshot, neighbors: int) -> Snapshot:
    """Assign sequential run IDs, returning ``(place, short, leads, run)`` per page for each of the two run types."""
    flags = compared.frame.selectExpr(
        "place AS page", "short", "posexplode(leads) AS (kind, leads)"
    )
    numbered = add_global_row_number(
        flags.withColumn("at", F.expr(f"kind * {compared.rows}L + page")),
        F.desc("leads"),
        "at",
    )
    # Run heads are numbered first. Any other row's number gives the running count of non-head rows.
    run_id_sql = f"if(leads, place, at - (place - {compared.metrics['runs']} + 1))"
    # Leave a gap between the ID ranges so that the neighbor search never crosses run types.
    return numbered.select(
        "page AS place", "short", "leads", f"{run_id_sql} + kind * {neighbors} AS run"
    )


def _expand_neighbor_search(
    ordered: DataFrame, compared: Snapshot, neighbors: int
) -> Snapshot:
    """Recompute votes for ``short`` pages, choosing neighbors from the first pages of the runs on either side."""
    runs = _number_runs(compared, neighbors)
    pending = runs.frame.where("short").selectExpr(
        f"place div {TILE_PAGES} AS tile", "place", "run AS own"
    )
    nearby_runs_sql = f"explode(sequence(own - {neighbors}, own + {neighbors})) AS run"
    tile_runs = store(pending.selectExpr("tile", nearby_runs_sql).distinct())
    run_heads = runs.frame.where("leads")
    tile_heads = HotKeys(tile_runs.frame, "run").join(
        tile_runs.frame, run_heads.select("run", "place").hint("merge")
    )
    aggs = F.collect_list("own").alias("lies_in"), F.collect_list("run").alias("heads")
    tile_pages = store(
        pending.unionByName(tile_heads, allowMissingColumns=True)
        .groupBy("tile", "place")
        .agg(*aggs)
    )
    hot_keys = HotKeys(tile_pages.frame, "place", spread_by=["tile"], load=SKETCH_LOAD)
    recomputed = _apply_per_tile(
        hot_keys.join(tile_pages.frame, ordered.hint("merge")),
        partial(_compare_adjacent_runs, neighbors=neighbors),
    )
    result = store(compared.frame.where("NOT short").union(recomputed))
    for snapshot in (runs, tile_runs, tile_pages, compared):
        snapshot.discard()
    return result


def _find_shared_lines(pages: DataFrame, neighbors: int) -> Snapshot:
    """Return ``(key, witnesses, votes)`` for pages that share at least one line with a neighbor."""

    @F.arrow_udf(OUTLINE_TYPE)
    def fingerprint_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint_page(html.as_py()) for html in htmls], _ARROW_OUTLINE
        )

    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": F.regexp_extract("url", _URL, 2)}
    )
    fingerprinted = parsed.where("host IS NOT NULL").withColumn(
        "outline", fingerprint_pages("html")
    )
    content_hash_sql = "xxhash64(filter(outline.lines, (line, at) -> outline.sizes[at] > 0)) AS content"
    fingerprints = store(
        fingerprinted.selectExpr("key", "host", "path", content_hash_sql, "outline.*")
    )
    # Deduplicate by content, ignoring titles and boilerplate, so that duplicates are compared only once (under their
    # smallest path) and never with each other.
    canonical_page = F.min(F.struct("path", "title", "lines", "sizes")).alias("copy")
    deduped = (
        fingerprints.frame.groupBy("host", "content")
        .agg(canonical_page)
        .select("host", "content", "copy.*")
    )
    ordered = add_global_row_number(deduped, "host", "path", "content")

    tiles_sql = f"sequence(greatest(place - {neighbors}, 0) div {TILE_PAGES}, (place + {neighbors}) div {TILE_PAGES})"
    tiles = ordered.frame.selectExpr("*", f"explode({tiles_sql}) AS tile")
    adjacent_votes = _apply_per_tile(
        tiles, partial(_compare_adjacent_pages, neighbors=neighbors)
    )
    compared = store(
        adjacent_votes,
        short_pages="count_if(short)",
        runs="count_if(leads[0]) + count_if(leads[1])",
    )
    if compared.metrics["short_pages"]:
        compared = _expand_neighbor_search(ordered.frame, compared, neighbors)
    votes = (
        compared.frame.where("array_max(votes) > 0")
        .select("host", "content", "witnesses", "votes")
        .hint("merge")
    )
    keys = fingerprints.frame.select("key", "host", "content").distinct()
    shared = store(
        HotKeys(fingerprints.frame, "host", "content")
        .join(keys, votes)
        .select("key", "witnesses", "votes")
    )
    for snapshot in (fingerprints, ordered, compared):
        snapshot.discard()
    return shared


def extract_main_text(pages: DataFrame, neighbors: int = 8) -> DataFrame:
    """Replace ``html`` in ``pages (page_id, url, html)`` with ``text``: the article's blocks, joined by spaces.

    Each host's pages are sorted by path. From the ``neighbors`` pages on either side, a page is compared with the
    ``neighbors`` that share the longest path prefix with it; ties go to the nearer page, then the earlier one. A line
    is removed if any neighbor shares it, but a paragraph within the article body only if all do, regardless of host
    size. ``n_lines_deleted`` counts the lines removed this way that markup-only extraction would have kept.

    Exact duplicates (including duplicate rows) and near-duplicates (pages with the same title and over 75% of the
    page's text) do not count as neighbors. If too few remain, the search expands to the first pages of ``neighbors``
    near-duplicate runs and as many same-title runs on either side, regardless of run length. A page with no neighbors,
    such as one with a null URL, falls back to markup-only extraction.

    Pages are never truncated. ``text`` is empty if the page is null, empty or has no article, or if every one of its
    lines appears in most of its neighbors.
    """
    if neighbors < 1:
        raise ValueError("neighbors must be positive")

    @F.arrow_udf("binary")
    def compress_html(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.compress(html.as_buffer()) for html in htmls], pa.binary()
        )

    @F.arrow_udf("struct<text: string, n_lines_deleted: bigint>")
    def extract_articles(
        compressed: pa.Array, neighbor_counts: pa.Array, votes: pa.Array
    ) -> pa.Array:
        htmls = (zlib.decompress(page.as_buffer()).decode() for page in compressed)
        articles = map(
            article_text, htmls, neighbor_counts.fill_null(0).tolist(), votes.tolist()
        )
        return pa.array(
            list(articles),
            pa.struct({"text": pa.string(), "n_lines_deleted": pa.int64()}),
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        article = extract_articles("html", match["witnesses"], match["votes"])
        return {name: article[name] for name in ("text", "n_lines_deleted")}

    key = row_key("page_id", "url", "html")
    html = F.make_valid_utf8(text_or_empty("html"))
    shared = _find_shared_lines(
        pages.select(key, F.make_valid_utf8("url"), html).toDF("key", "url", "html"),
        neighbors,
    )
    # The join shuffles the HTML, and zlib compresses it far better than Spark's own compression does.
    key_col = unique_column_name(pages)
    compressed = pages.withColumns({key_col: key, "html": compress_html(html)})
    return add_lookup_columns(
        compressed, F.col(key_col), shared.frame, build_output_columns
    ).drop(key_col, "html")
