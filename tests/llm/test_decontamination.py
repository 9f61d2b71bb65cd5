"""Tests for benchmark leak detection. All benchmark items are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np

from followgraph.llm.alignment import smith_waterman
from followgraph.llm.decontamination import drop_contaminated, find_leaks, mark_leaks
from followgraph.llm.tables import SCHEMAS
from followgraph.sources.tables import create_local_df
from tests.builders import collect_dict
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

BENCHMARK_ITEMS = [prose(f"item{i}", 40) for i in range(8)]


def benchmark_table(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["benchmark"])


def test_smith_waterman_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        item, passage = (
            rng.choices(range(4), k=rng.randrange(size)) for size in (10, 25)
        )
        score, start, end = smith_waterman(np.array(item), np.array(passage))
        assert score == brute_force.local_alignment_score(item, passage)
        assert score == brute_force.local_alignment_score(item, passage[start:end])


def test_detects_edited_copies_without_false_positives(spark, either_plan):
    words = [item.split() for item in BENCHMARK_ITEMS]
    cases = [
        (BENCHMARK_ITEMS[0], [0]),
        ("“" + BENCHMARK_ITEMS[1].upper().replace(" ", ",\n") + "”", [1]),
        (replace_words(BENCHMARK_ITEMS[2], 4), [2]),
        (" ".join(word for i, word in enumerate(words[3]) if i % 5), [3]),
        (
            " ".join(
                word if i % 4 else f"indeed {word}" for i, word in enumerate(words[4])
            ),
            [4],
        ),
        (" ".join(words[5][20:] + words[5][:20]), [5]),
        (" ".join(words[6][10:24]), [6]),
        (f"{BENCHMARK_ITEMS[7]} {prose(1, 500)} {BENCHMARK_ITEMS[0]}", [0, 7]),
        (" ".join(words[6][:6]), []),
        (" ".join(sorted(words[7])), []),
        *[("", [])] * 100,
    ]
    rows = [
        (id_, f"{prose(id_, 100)} {passage} {prose(id_ + 999, 100)}")
        for id_, (passage, _) in enumerate(cases)
    ]
    marked_df = mark_leaks(
        document_table(spark, rows), benchmark_table(spark, enumerate(BENCHMARK_ITEMS))
    )
    leaks = collect_dict(marked_df.select("doc_id", "leaks"))
    assert [[leak.item_id for leak in leaks[id_]] for id_, _ in rows] == [
        item_ids for _, item_ids in cases
    ]
    assert leaks[0] == [(0, 80, 1.0, 100, 140)]


def test_detects_item_present_in_almost_all_documents(spark):
    documents = document_table(
        spark,
        [
            (0, prose(0)),
            *((id_, f"{BENCHMARK_ITEMS[0]} {id_}") for id_ in range(1, 300)),
        ],
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            documents, benchmark_table(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
    ] == [0]


def test_shared_template_is_not_flagged_as_leak(spark, either_plan):
    template = prose("template", 15)
    benchmark_df = benchmark_table(
        spark, [(id_, f"{template} {prose(id_, 30)}") for id_ in range(30)]
    )
    documents = document_table(
        spark, [(1, template), (2, f"{template} {prose(7, 30)}")]
    )
    assert collect_dict(
        mark_leaks(documents, benchmark_df).select("doc_id", "leaks.item_id")
    ) == {1: [], 2: [7]}


def test_template_match_is_reported_once_and_optionally_counts_as_leak(spark):
    template = prose("template", 15)
    benchmark_df = benchmark_table(
        spark, [(id_, f"{template} {prose(id_, 60 - id_)}") for id_ in range(2)]
    )
    # The second document also matches an item's first word after the template, which is inevitable with many items.
    documents = document_table(
        spark, [(1, template), (2, f"{template} {prose(0, 1)} and so on")]
    )
    marked_df = mark_leaks(documents, benchmark_df).select(
        "doc_id", "leaks", "template_matches"
    )
    assert collect_dict(marked_df) == dict.fromkeys(
        (1, 2), ([], [(1, 30, 15 / 74, 0, 15)])
    )
    assert drop_contaminated(documents, benchmark_df, count_templates=True).isEmpty()


def test_shared_text_is_aligned_once_and_classified_independently_of_item_count(spark):
    passage = prose("passage", 28)
    template = prose("template", 15)
    alignment_counts = []
    texts = [
        f"Read this: {passage} The end.",
        f"{template} The end.",
        " ".join(passage.split()[:10]),
    ]
    for count in (20, 21, 1000):
        items = [(id_, f"{passage} {prose(id_, 5)}") for id_ in range(count)]
        items += [
            (count + id_, f"{template} {prose(-id_, 30)}") for id_ in range(count)
        ]
        result = find_leaks(
            document_table(spark, enumerate(texts)), benchmark_table(spark, items)
        )
        leaks_df = result.frame.where("NOT template").select(
            "item_id", "key.id", "similarity"
        )
        assert collect_dict(leaks_df) == dict.fromkeys(range(count), (0, 28 / 33))
        alignment_counts.append(result.metrics["alignments"])
    assert max(alignment_counts) <= 2 * len(texts)


def test_detects_leaks_from_fragmented_shared_text(spark, either_plan):
    template_words = prose("form", 40).split()
    base_words = prose("base", 40).split()

    def fill_slots(words, positions, prefix):
        return " ".join(
            f"{prefix}x{i}" if i in positions else word for i, word in enumerate(words)
        )

    items = [fill_slots(template_words, range(3, 40, 4), id_) for id_ in range(30)]
    items += [
        fill_slots(base_words, random.Random(id_).sample(range(40), 6), id_)
        for id_ in range(30, 60)
    ]
    items += [
        f"what is {left} plus {right}" for left, right in product(range(5), repeat=2)
    ] + ["what is 4 plus"]
    texts = [
        fill_slots(template_words, range(3, 40, 4), "other"),
        " ".join(base_words),
        "So what is 1 plus 2?",
        "what is 4 plus nine",
    ]
    marked_df = mark_leaks(
        document_table(spark, enumerate(texts)),
        benchmark_table(spark, enumerate(items)),
    )
    expected = {0: list(range(30)), 1: list(range(30, 60)), 2: [67], 3: [85]}
    assert collect_dict(marked_df.select("doc_id", "leaks.item_id")) == expected


def apply_random_edits(text, edit_rate, rng):
    """Yield the words of `text`, applying a substitution, deletion or insertion to each with probability `edit_rate`."""
    for word in text.split():
        random_word = prose(rng.random(), 1)
        yield from (
            rng.choice([[random_word], [], [word, random_word]])
            if rng.random() < edit_rate
            else [word]
        )


def test_recall_against_all_pairs_alignment(spark):
    rng = random.Random(2)
    items = [
        f"{prose(f'passage{id_ // 4}', 35 * (id_ < 16))} {prose(id_, rng.randint(10, 50))}"
        for id_ in range(40)
    ]
    copies = (
        " ".join(apply_random_edits(rng.choice(items), id_ % 6 / 10 + 0.1, rng))
        for id_ in range(300)
    )
    texts = [
        f"{prose(rng.random(), 20)} {copy} {prose(rng.random(), 20)}" for copy in copies
    ]
    # The filler document makes every word so frequent that an alignment seed needs three words.
    documents = document_table(
        spark,
        [*enumerate(texts), (-1, " ".join(sorted(prose("filler", 600_000).split())))],
    )
    leaks_df = find_leaks(documents, benchmark_table(spark, enumerate(items))).frame
    scores = {
        (id_, item_id): score
        for id_, item_id, score in leaks_df.select(
            "key.id", "item_id", "score"
        ).collect()
    }

    def enumerate_word_hashes(input_texts):
        return enumerate(
            np.array([hash(word) for word in re.findall(r"\w+", text.lower())])
            for text in input_texts
        )

    expected = {
        (id_, item_id): score
        for (id_, text), (item_id, item) in product(
            enumerate_word_hashes(texts), enumerate_word_hashes(items)
        )
        if (score := smith_waterman(item, text)[0])
        >= min(26, max(16, 4 * len(item) / 5))
    }
    print(f"found {len(scores)} of {len(expected)} leaks")
    assert all(score <= expected[pair] for pair, score in scores.items())
    assert len(scores) >= 0.97 * len(expected) > 400


def test_document_containing_entire_benchmark_does_not_skew_partitions(
    spark, fixed_partitions
):
    items = [prose(id_, 20) for id_ in range(200)]
    leaks_df = find_leaks(
        document_table(spark, [(1, " ".join(items))]),
        benchmark_table(spark, enumerate(items)),
    ).frame
    assert collect_dict(leaks_df.select("item_id", "first_word")) == {
        id_: 20 * id_ for id_ in range(200)
    }
    assert largest_partition_fraction(leaks_df) < 0.5


def test_long_shared_passage_is_flagged_for_every_item(spark, either_plan):
    passage = prose("passage", 200)
    benchmark_df = benchmark_table(
        spark, [(id_, f"{passage} {prose(id_, 10)}") for id_ in range(30)]
    )
    texts = [
        passage,
        replace_words(passage, 5),
        " ".join(passage.split()[50:70]),
        prose("clean"),
    ]
    leaks = collect_dict(
        mark_leaks(document_table(spark, enumerate(texts)), benchmark_df).select(
            "doc_id", "leaks"
        )
    )
    assert [[leak.item_id for leak in leaks[id_]] for id_ in range(4)] == [
        list(range(30))
    ] * 3 + [[]]
    assert leaks[0][0] == (0, 400, 200 / 210, 0, 200)


def test_detects_item_via_template_when_edits_remove_its_unique_seeds(spark):
    template = prose("template", 15)
    benchmark_df = benchmark_table(
        spark, [(id_, f"{template} {prose(id_, 60)}") for id_ in range(30)]
    )
    documents = document_table(
        spark, [(1, f"{template} now {replace_words(prose(7, 60), 2)}")]
    )
    assert collect_dict(
        mark_leaks(documents, benchmark_df).select("doc_id", "leaks.item_id")
    ) == {1: [7]}


def test_duplicate_items_are_not_treated_as_template(spark):
    words = prose("listed often", 200).split()
    benchmark_df = benchmark_table(spark, [(id_, " ".join(words)) for id_ in range(30)])
    documents = document_table(
        spark,
        [(start, " ".join(words[start : start + 20])) for start in range(0, 200, 20)],
    )
    actual = collect_dict(
        mark_leaks(documents, benchmark_df).select("doc_id", "leaks.item_id")
    )
    assert actual == {start: list(range(30)) for start in range(0, 200, 20)}


def test_handles_edge_case_rows(spark):
    items = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (2, None),
        (3, ""),
        (4, "baba"),
        (5, "just three words"),
    ]
    contaminated_rows = [
        (1, f"{prose(1, 50_000)} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[1]),
        (-6, "Just three words!"),
    ]
    documents = with_conflicting_columns(
        document_table(spark, edge_case_rows() + contaminated_rows)
    )
    marked_rows = mark_leaks(
        documents, with_conflicting_columns(benchmark_table(spark, items))
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, *(leak.item_id for leak in row.leaks))
        for row in marked_rows
    )
    expected_leaks = [
        (*row, item_id)
        for row, item_id in zip(contaminated_rows, (0, None, None, 5), strict=True)
    ]
    assert actual == Counter([row[:2] for row in edge_case_rows()] + expected_leaks)
    assert_conflicting_columns_preserved(marked_rows)
