"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import functions as F

from followgraph.llm.tables import SCHEMAS
from followgraph.sources.tables import create_local_df

_SYLLABLES = "ba ce di fo gu la me ni ón pä ro su ta ve wi zo".split()
VOCABULARY = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "n", "ster")
]

# Names of the operators' temporary columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = "key _work0 _WORK1 shard shards key_hash count row label group piece lines data start a.b".split()


def prose(seed, words=60):
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=words)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def replace_words(text, interval):
    """Return the text with every ``interval``-th word replaced."""
    return " ".join(
        "changed" if i % interval == interval - 1 else word
        for i, word in enumerate(text.split())
    )


def document_table(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""

    def build_row(doc_id, text, source="site", lang="en"):
        return doc_id, text, lang, source, None if text is None else len(text)

    return create_local_df(
        spark, [build_row(*row) for row in rows], SCHEMAS["documents"]
    )


def edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, prose("long", 40_000)),
        (-5, prose("twice")),
        (-5, prose("twice")),
        (-6, prose("one")),
        (-6, prose("other")),
        (None, prose("nameless"), None, None),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(rows):
    assert rows
    assert all(
        row[name] == {name: 1} for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
