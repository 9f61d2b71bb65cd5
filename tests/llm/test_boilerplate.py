"""Tests for removing boilerplate: lines that are frequent within a site."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from followgraph.llm.boilerplate import remove_boilerplate
from followgraph.llm.expressions import sorted_contains
from followgraph.sources.tables import create_local_df
from tests.builders import collect_dict, get_physical_plan
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.measures import largest_partition_fraction


def test_line_frequency_is_computed_per_site(spark, either_plan):
    rows = [
        (n, f"Menu\nown {n}\n\n Menu\r" if n < 3 else f"own {n}", "small")
        for n in range(5)
    ]
    rows += [
        (n, f"Menu\nown {n}" if n < 13 else f"own {n}", "exactly_half")
        for n in range(10, 16)
    ]
    rows += [(20, "Menu", None), (21, "Menu\na", None), (22, "b\nMenu", None)]
    rows += [(n, "An article\nwith copies", "copied") for n in range(30, 39)]
    rows += [(40, "Menu\na", "tiny"), (41, "Menu\nb", "tiny")]
    cleaned_df = remove_boilerplate(
        document_table(spark, rows), max_ratio=0.5, min_pages=3
    )
    expected = {id_: (text, 0) for id_, text, _ in rows} | {
        20: ("", 1),
        21: ("a", 1),
        22: ("b", 1),
    }
    expected |= {n: (f"own {n}\n", 2) for n in range(3)}
    assert (
        collect_dict(cleaned_df.select("doc_id", "text", "n_lines_removed")) == expected
    )


def test_max_ratio_applies_to_small_sites(spark):
    pages_with_menu = {1: 1, 2: 2, 4: 4, 100: 3, 200: 2}
    rows = [
        (n, f"Menu\nown {n}" if n < menu_count else f"own {n}", str(page_count))
        for page_count, menu_count in pages_with_menu.items()
        for n in range(page_count)
    ]
    removed_counts_df = (
        remove_boilerplate(document_table(spark, rows))
        .groupBy("source")
        .sum("n_lines_removed")
    )
    assert collect_dict(removed_counts_df) == {
        "1": 0,
        "2": 2,
        "4": 4,
        "100": 3,
        "200": 0,
    }


def test_removes_menu_but_preserves_article_in_near_duplicates(spark, either_plan):
    menu = "Home | News | Shop | About us | Contact"
    article = [prose(f"paragraph{n}", 50) for n in range(6)]
    poem = [prose(n, 2) for n in range(30)]
    corrected = [replace_words(line, 30) for line in article[:4]] + article[4:]
    unrelated = [[prose(n, 12)] for n in range(100)]
    sites = {
        "large": [
            article,
            [*article, "Updated."],
            corrected,
            poem,
            [*poem, "Updated."],
            *unrelated,
        ],
        "nothing_else": [[*article, "On Monday."], [*article, "On Tuesday."]],
        "small": [[menu, *lines] for lines in unrelated[:4]],
        "small_with_copies": [
            [menu, *lines] for lines in (article, corrected, unrelated[0])
        ],
    }
    pages = [
        ("\n".join(lines), site)
        for site, site_pages in sites.items()
        for lines in site_pages
    ]
    cleaned_df = remove_boilerplate(
        document_table(spark, [(id_, *page) for id_, page in enumerate(pages)])
    )
    expected = {
        id_: text.removeprefix(f"{menu}\n") for id_, (text, _) in enumerate(pages)
    }
    assert collect_dict(cleaned_df.select("doc_id", "text")) == expected


def test_random_sites_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], {}
    for site in range(40):
        template_probs = {
            prose(rng.random(), rng.choice([1, 2, 9])): rng.choice([0.1, 0.3, 1])
            for _ in range(3)
        }
        articles = [
            [prose(rng.random(), rng.randrange(60)) for _ in range(8)]
            for _ in range(rng.randint(1, 12))
        ]
        texts = []
        for article in rng.choices(articles, k=rng.randint(1, 15)):
            lines = [
                replace_words(line, 12) if rng.random() < 0.15 else line
                for line in article
            ]
            texts.append(
                "\n".join(
                    lines
                    + [
                        line
                        for line, prob in template_probs.items()
                        if rng.random() < prob
                    ]
                )
            )
        boilerplate_lines = brute_force.boilerplate(texts, 0.2)
        for text in texts:
            expected[len(rows)] = "\n".join(
                line for line in text.split("\n") if line not in boilerplate_lines
            )
            rows.append((len(rows), text, str(site)))
    cleaned_df = remove_boilerplate(document_table(spark, rows), max_ratio=0.2)
    assert collect_dict(cleaned_df.select("doc_id", "text")) == expected


def test_handles_edge_case_rows(spark, either_plan):
    pages = [
        (n, "\n".join(["Menu", f"own {n}"] * (30_000 if n == 0 else 1)))
        for n in range(5)
    ]
    actual = remove_boilerplate(
        with_conflicting_columns(document_table(spark, edge_case_rows() + pages * 2))
    ).collect()
    expected = [row[:2] for row in edge_case_rows()] + [
        (n, text.replace("Menu\n", "")) for n, text in pages
    ] * 2
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert_conflicting_columns_preserved(actual)


def test_cleans_long_pages_that_are_mostly_boilerplate(spark):
    template = [f"entry {number}" for number in range(50_000)]
    pages = [
        (n, "\n".join([*template[:n], f"own {n}", *template[n:]])) for n in range(5)
    ]
    cleaned_df = remove_boilerplate(
        document_table(spark, pages).withColumn("N_Lines_Removed", F.lit("old"))
    )
    expected = {n: (f"own {n}", 50_000) for n in range(5)}
    assert (
        collect_dict(cleaned_df.select("doc_id", "text", "n_lines_removed")) == expected
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(cleaned_df)


def test_large_duplicate_group_does_not_skew_partitions(
    spark, large_scale_plans, fixed_partitions
):
    cleaned_df = remove_boilerplate(
        document_table(spark, [(n, f"Menu\nown {min(n, 10)}") for n in range(400)])
    )
    assert largest_partition_fraction(cleaned_df.where("n_lines_removed = 1")) < 0.25


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(document_table(spark, [])).collect() == []


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        remove_boilerplate(document_table(spark, []), max_ratio=0)


def test_sorted_contains_matches_python_membership(spark):
    arrays = [None, *(list(range(0, 2 * size, 2)) for size in range(18))]
    cases = [(members, value) for members in arrays for value in (None, *range(-1, 36))]
    df = create_local_df(spark, cases, "members array<bigint>, value bigint")
    rows = df.withColumn(
        "held", sorted_contains(F.col("members"), F.col("value"))
    ).collect()
    assert [row.held for row in rows] == [
        row.value in (row.members or []) for row in rows
    ]
