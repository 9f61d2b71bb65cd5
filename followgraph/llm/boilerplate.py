"""Removal of boilerplate lines that repeat across many pages of a site.

Lines are counted by hash. Each site's boilerplate hashes are collected into one array and joined to the site's pages.
If the arrays together are small enough to broadcast, no text is shuffled; otherwise large sites are split across tasks.

An article published twice on a site isn't boilerplate, so exact and near duplicates are excluded from the counts. Only
duplicates that share a line matter, which avoids an all-pairs search: among the pages containing a line, the one with
the smallest hash is the representative (``lead``), and the others are compared with it. Sketches filter out most
candidate pairs, and full texts are joined only for the rest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.expressions import let, sorted_contains
from followgraph.llm.resemblance import (
    SKETCH_MARGIN,
    estimate_jaccard_similarity,
    jaccard_similarity,
    sketch,
)
from followgraph.llm.rows import SKETCH_LOAD, TEXT_LOAD, content_hash, document_key
from followgraph.plans.skew import HotKeys, lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

PADDING_CHARS = " \t\r"
# Shorter lines are treated as menu items rather than sentences.
MIN_SENTENCE_BYTES = 24

_PAGE_KEYS = ["site", "page"]


def _line_hash(line: Column) -> Column:
    """Hash a trimmed line, setting the lowest bit if it is sentence-length. Returns null for a blank line."""
    trimmed = F.btrim(line.cast("binary"), F.lit(PADDING_CHARS.encode()))
    is_sentence = (F.length(trimmed) >= MIN_SENTENCE_BYTES).cast("int")
    return F.when(
        F.length(trimmed) > 0, F.shiftleft(F.xxhash64(trimmed), 1) + is_sentence
    )


def _find_frequent_lines(pages: DataFrame, min_pages: int) -> Snapshot:
    """Return ``(site, line, pages, lead, site_pages)`` for lines on at least ``min_pages`` of ``pages (site, page, lines)``."""
    site_totals = store(pages.groupBy("site").agg(F.count("*").alias("site_pages")))
    by_line = pages.selectExpr(*_PAGE_KEYS, "explode(lines) AS line").groupBy(
        "site", "line"
    )
    line_counts = store(
        by_line.agg(F.count("*").alias("pages"), F.min("page").alias("lead")).where(
            f"pages >= {min_pages}"
        )
    )
    frequent_lines = replace_snapshot(
        line_counts, lookup_join(line_counts.frame, site_totals, "site")
    )
    site_totals.discard()
    return frequent_lines


def _filter_similar_pairs(
    pairs: Snapshot, pages: DataFrame, condition: Column, load: int
) -> Snapshot:
    """Filter ``pairs (site, page, lead)`` by a condition on ``value`` and ``lead_value``, both looked up in ``pages``."""
    representatives = pages.selectExpr(
        "site", "page AS lead", "value AS lead_value"
    ).hint("merge")
    hot_keys = HotKeys(pairs.frame, "site", "lead", spread_by=["page"], load=load)
    joined = hot_keys.join(
        pairs.frame.join(pages.hint("merge"), _PAGE_KEYS), representatives
    )
    return replace_snapshot(pairs, joined.where(condition).select(*_PAGE_KEYS, "lead"))


def _find_near_duplicates(
    texts: DataFrame, pages: DataFrame, min_similarity: float
) -> Snapshot:
    """Return ``(site, page, lead)`` pairs where a page is a near duplicate of the representative of one of its lines."""
    frequent_lines = _find_frequent_lines(pages, min_pages=2)
    informative_lines = frequent_lines.frame.where(
        "pages < site_pages OR line % 2 <> 0"
    )
    page_lines = pages.selectExpr(*_PAGE_KEYS, "explode(lines) AS line")
    candidates = HotKeys(informative_lines, "site", "line", counted="pages").join(
        page_lines, informative_lines.hint("merge")
    )
    pairs = replace_snapshot(
        frequent_lines,
        candidates.where("page <> lead").select(*_PAGE_KEYS, "lead").distinct(),
    )
    if pairs.rows:
        sketch_filter = (
            estimate_jaccard_similarity("value", "lead_value")
            >= min_similarity - SKETCH_MARGIN
        )
        pairs = _filter_similar_pairs(
            pairs,
            pages.selectExpr(*_PAGE_KEYS, "sketch AS value"),
            sketch_filter,
            SKETCH_LOAD,
        )
    if pairs.rows:
        candidate_keys = pairs.derive(
            pairs.frame.selectExpr(
                "site", "explode(array(page, lead)) AS page"
            ).distinct()
        )
        candidate_texts = store(
            texts.join(
                candidate_keys.join_side(), _PAGE_KEYS, "left_semi"
            ).dropDuplicates(_PAGE_KEYS)
        )
        exact_filter = jaccard_similarity("value", "lead_value") >= min_similarity
        pairs = _filter_similar_pairs(
            pairs,
            candidate_texts.frame.withColumnRenamed("text", "value"),
            exact_filter,
            TEXT_LOAD,
        )
        candidate_texts.discard()
    return pairs


def _deduplicate_pages(
    documents: DataFrame, site: str, min_similarity: float
) -> Snapshot:
    """Drop exact and near duplicates within each site, returning ``(site, page, lines)``, all as hashes."""
    page_hash = F.conv(F.substring(F.md5("text"), 1, 15), 16, 10).cast("bigint")
    texts = documents.select(
        content_hash(site).alias("site"), page_hash.alias("page"), "text"
    )
    line_hashes = F.array_distinct(
        F.array_compact(F.transform(F.split("text", "\n"), _line_hash))
    )
    pages = store(
        texts.select(
            *_PAGE_KEYS, line_hashes.alias("lines"), sketch("text").alias("sketch")
        ).dropDuplicates(_PAGE_KEYS)
    )
    duplicates = _find_near_duplicates(texts, pages.frame, min_similarity)
    deduplicated = replace_snapshot(
        pages,
        pages.frame.drop("sketch").join(
            duplicates.join_side(), _PAGE_KEYS, "left_anti"
        ),
    )
    duplicates.discard()
    return deduplicated


def _collect_boilerplate_hashes(
    pages: Snapshot, max_ratio: float, min_pages: int
) -> Snapshot:
    """Return ``(site, boilerplate)`` with the sorted boilerplate line hashes of each site that has any.

    Regardless of a site's page count, its array is shorter than the mean lines per page divided by ``max_ratio``.
    """
    lines = _find_frequent_lines(pages.frame, min_pages)
    pages.discard()
    boilerplate = lines.frame.where(F.col("pages") / F.col("site_pages") > max_ratio)
    return replace_snapshot(
        lines,
        boilerplate.groupBy("site").agg(
            F.sort_array(F.collect_list("line")).alias("boilerplate")
        ),
    )


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 2,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``max_ratio`` of its site's pages.

    ``site`` names the host column; null is treated as its own site. A line must also appear on at least ``min_pages``
    pages, which by default exempts only lines unique to one page. Lines are split on line feeds, trimmed of spaces,
    tabs and carriage returns, and compared by hash. Blank lines are kept, as are lines whose page ratio is exactly
    ``max_ratio``.

    A site's pages are its distinct texts, including null and empty ones, so exact duplicates count once. A page is
    excluded from the counts if its :func:`jaccard_similarity` to the representative of one of its lines is at least
    ``min_similarity``. A menu item found on every page of the site isn't evidence of duplication and has no representative.

    Every row is returned with ``n_lines_removed``, overwriting any column of that name. Long texts are never truncated.
    A text may become empty, null text stays null, and empty input produces empty output.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    boilerplate = _collect_boilerplate_hashes(
        _deduplicate_pages(documents, site, min_similarity), max_ratio, min_pages
    )
    # Wrap the input columns in a struct to avoid name collisions with intermediate columns.
    rows = documents.select(F.struct("*"), content_hash(site), document_key()).toDF(
        "row", "site", "key"
    )
    joined = lookup_join(
        rows, boilerplate, "site", how="left", spread_by=["key"]
    ).withColumn("lines", F.split("row.text", "\n"))
    is_boilerplate = partial(sorted_contains, F.col("boilerplate"))
    filtered = joined.withColumn(
        "kept", F.filter("lines", lambda line: ~let(_line_hash(line), is_boilerplate))
    )

    num_removed = F.coalesce(
        F.array_size("lines") - F.array_size("kept"), F.lit(0)
    ).cast("bigint")
    text = F.when(num_removed > 0, F.array_join("kept", "\n")).otherwise(
        F.col("row.text")
    )
    cleaned = (
        F.col("row").withField("text", text).withField("n_lines_removed", num_removed)
    )
    return filtered.select(cleaned.alias("row")).select("row.*")
