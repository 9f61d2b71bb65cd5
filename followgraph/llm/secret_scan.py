"""Secret scanning: permissive regexes extract candidates, and a random forest filters out false positives.

A *finding* is a ``candidate`` string with the text ``before`` and ``after`` it and the ``path`` of its document. The
model is trained on findings labelled 1 (a credential) or 0 (a false positive, such as a checksum or placeholder).
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.rows import sample_rows
from followgraph.plans.snapshot import store, replace_snapshot

CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 4, 16
NAME_BUCKETS = 16
TRAINING_PARTITIONS = 8

# Keywords found in credential names, in names of non-secret random strings, and in placeholder values.
SECRET_WORDS = "apikey auth authorization bearer credential credentials key passwd password pwd secret token".split()
NON_SECRET_WORDS = "checksum commit digest etag fingerprint hash id integrity md public revision sha uuid version".split()
PLACEHOLDER_WORDS = "changeme dummy example fake here insert placeholder redacted replace sample test xxxx your".split()
# Path keywords for files that tend to contain real credentials, and for those that tend to contain fake ones.
PRODUCTION_PATH_WORDS = "conf config credentials deploy env ini prod production properties secrets settings yaml yml".split()
DEMO_PATH_WORDS = "demo doc docs example examples fixture fixtures lock md mock readme sample spec test tests".split()

# Each pattern captures the candidate in group 1. Earlier rules take precedence when matches overlap.
RULES = {
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{30,}[\w=])"
    ),
    "url_password": re.compile(r"://[^\s:/@]+:([^\s/@]{6,})@"),
    "assigned": re.compile(r"""[:=][ \t]*["']([^\s"']{8,})["']"""),
    "named": re.compile(
        r"""(?:password|passwd|secret|token)[ \t]*[:=][ \t]*([^\s"',;]{8,})""",
        re.IGNORECASE,
    ),
}
# Stop each value at the next secret assignment or query parameter, so that one match cannot consume the next.
_SECRET_NAME = rf"(?:{'|'.join(SECRET_WORDS)})[ \t]*[:=][ \t]*"
_UNQUOTED = r"""[^\s"',;]"""
_NEXT_VALUE = rf"&\w+=|\W?\b\w*{_SECRET_NAME}{_UNQUOTED}{{8}}"
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    rf"{_SECRET_NAME}((?:(?!{_NEXT_VALUE}){_UNQUOTED}){{8,}})", re.IGNORECASE
)
# Long tokens are matched on a masked copy of the text in which every valid key character is replaced with "x".
_KEY_CHARS = (string.ascii_letters + string.digits + "+/_-").encode()
_KEY_CHAR_MASK = bytes(ord("x" if value in _KEY_CHARS else " ") for value in range(256))
_LONG_TOKEN_PATTERN = re.compile(b"x" * 20 + b"x*")
_RANDOM_TOKEN_PATTERN = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]|^A[KS]IA")

_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, "a"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "0"),
}

CANDIDATES_TYPE = "array<struct<rule: string, start: int, end: int, before: string, candidate: string, after: string>>"
_ARROW_CANDIDATE = pa.struct(
    {
        "rule": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "before": pa.string(),
        "candidate": pa.string(),
        "after": pa.string(),
    }
)
FINDING_COLUMNS = ("path", "before", "candidate", "after")


def _iter_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text or "-----" in text:
        for rule, pattern in RULES.items():
            yield from ((rule, *match.span(1)) for match in pattern.finditer(text))
    for token in _LONG_TOKEN_PATTERN.finditer(
        text.encode("ascii", "replace").translate(_KEY_CHAR_MASK)
    ):
        if _RANDOM_TOKEN_PATTERN.search(text[token.start() : token.end()]):
            yield "long_token", *token.span()
    # Names like "key" and "auth" can also precede URLs and nested settings, so more specific matches take precedence.
    if ":" in text or "=" in text:
        yield from (
            ("named", *match.span(1))
            for match in _SECRET_ASSIGNMENT_PATTERN.finditer(text)
        )


def _find_candidates(text: str) -> list[tuple]:
    candidates = []
    matched_mask = bytearray(len(text))
    for rule, start, end in _iter_rule_matches(text):
        if matched_mask.find(1, start, end) < 0:
            matched_mask[start:end] = b"\1" * (end - start)
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append((rule, start, end, before, text[start:end], after))
    return candidates


def extract_findings(documents: DataFrame, path: str = "path") -> DataFrame:
    """Return ``(doc_id, path, rule, start, end, before, candidate, after)`` for each potential credential.

    Label these rows to create training data. Offsets are in code points, ``end`` is exclusive, and candidates do not
    overlap.
    """

    @F.arrow_udf(CANDIDATES_TYPE)
    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_candidates(text.as_py() or "") for text in texts],
            pa.list_(_ARROW_CANDIDATE),
        )

    return documents.select(
        "doc_id",
        F.col(path).alias("path"),
        F.inline(find_candidates(F.make_valid_utf8("text"))),
    )


def _dictionary_coverage(candidate: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy left-to-right longest matching."""
    lowered, pos, covered = candidate.lower(), 0, 0
    while pos < len(lowered):
        lengths = range(min(LONGEST_WORD, len(lowered) - pos), SHORTEST_WORD - 1, -1)
        length = next(
            (length for length in lengths if lowered[pos : pos + length] in dictionary),
            0,
        )
        covered, pos = covered + length, pos + max(1, length)
    return covered / max(1, len(lowered))


def _string_features(candidate: str, dictionary: frozenset[str]) -> list[float]:
    """Compute a candidate's length, entropy, character class and transition frequencies, and word features."""
    size = max(1, len(candidate))
    classes = [_CHAR_CLASSES.get(char, "-") for char in candidate]
    transitions = Counter(pairwise(classes))
    return [
        len(candidate),
        -sum(
            count / size * math.log2(count / size)
            for count in Counter(candidate).values()
        ),
        *(classes.count(char_class) / size for char_class in "aA0-"),
        *(transitions[pair] / size for pair in product("aA0-", repeat=2)),
        sum(0 <= ord(second) - ord(first) <= 1 for first, second in pairwise(candidate))
        / size,
        _dictionary_coverage(candidate, dictionary),
        sum(word in candidate.lower() for word in PLACEHOLDER_WORDS),
    ]


def _context_features(path: str, before: str, after: str) -> list[float]:
    """Compute features for keyword proximity on each side of the candidate, adjacent delimiters and path words."""
    left, right, path_words = (
        [part.lower() for part in _NAME_PART_PATTERN.findall(s)]
        for s in (before, after, path)
    )
    path_buckets = {zlib.crc32(word.encode()) % NAME_BUCKETS for word in path_words}
    return [
        *(
            next(
                (
                    1 / distance
                    for distance, word in enumerate(side, 1)
                    if word in keywords
                ),
                0,
            )
            for side, keywords in product(
                (left[::-1], right), (SECRET_WORDS, NON_SECRET_WORDS, PLACEHOLDER_WORDS)
            )
        ),
        before.rstrip(" \t\"'").endswith((":", "=")),
        before.endswith(("'", '"')),
        after.startswith("@"),
        *(
            sum(word in keywords for word in path_words)
            for keywords in (PRODUCTION_PATH_WORDS, DEMO_PATH_WORDS)
        ),
        *(bucket in path_buckets for bucket in range(NAME_BUCKETS)),
    ]


def _build_feature_vector(dictionary: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def featurize(
        paths: pa.Array, prefixes: pa.Array, candidates: pa.Array, suffixes: pa.Array
    ) -> pa.Array:
        columns = (
            column.fill_null("").to_pylist()
            for column in (paths, prefixes, candidates, suffixes)
        )
        rows = (
            _string_features(candidate, dictionary)
            + _context_features(path, before, after)
            for path, before, candidate, after in zip(*columns, strict=True)
        )
        return pa.array([list(map(float, row)) for row in rows], pa.list_(pa.float64()))

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream score filter and evaluate it twice.
    return array_to_vector(
        featurize.asNondeterministic()(
            *(F.col(name).cast("string") for name in FINDING_COLUMNS)
        )
    )


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestRegressionModel
    dictionary: frozenset[str]


def _build_dictionary(findings: DataFrame, size: int) -> frozenset[str]:
    """Combine the built-in keywords with the ``size`` most frequent words in the findings' context."""
    pattern = F.lit(rf"\b\p{{L}}{{{SHORTEST_WORD},{LONGEST_WORD}}}\b")
    words = findings.select(
        F.explode(
            F.regexp_extract_all(
                F.lower(F.concat_ws(" ", "before", "after")), pattern, 0
            )
        )
    )
    top_words = (
        words.groupBy("col")
        .count()
        .orderBy(F.desc("count"), "col")
        .limit(size)
        .collect()
    )
    return frozenset(
        [
            *SECRET_WORDS,
            *NON_SECRET_WORDS,
            *PLACEHOLDER_WORDS,
            *(word for word, _ in top_words),
        ]
    )


def fit_secret_model(
    findings: DataFrame,
    trees: int = 30,
    depth: int = 10,
    max_examples: int = 50_000,
    dictionary_size: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train a model on ``findings (path, before, candidate, after, label)``, which must contain both classes.

    Inputs larger than ``max_examples`` are reduced to a reproducible random sample. Rows are deduplicated, null
    strings are treated as empty, and labels other than 0 and 1 are ignored.
    """
    labelled = findings.where(F.col("label").isin(0, 1)).select(
        *FINDING_COLUMNS, F.col("label").cast("double")
    )
    distinct = store(labelled.distinct())
    sampled_df = sample_rows(distinct.frame, distinct.rows, max_examples, seed)
    sample = replace_snapshot(distinct, sampled_df, labels="size(collect_set(label))")
    if sample.metrics["labels"] < 2:
        raise ValueError("the findings must include credentials and false alarms")
    dictionary = _build_dictionary(sample.frame, dictionary_size)
    # Bootstrap sampling is done per partition, so fix the partitioning and row order to make training reproducible.
    train_df = sample.frame.repartition(TRAINING_PARTITIONS).sortWithinPartitions(
        sample.frame.columns
    )
    # With 0/1 labels, variance gives the same splits as Gini impurity, and the mean leaf value is a probability.
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    fitted = forest.fit(
        train_df.select(_build_feature_vector(dictionary).alias("features"), "label")
    )
    sample.discard()
    return SecretModel(fitted, dictionary)


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the predicted probability that a finding is a credential."""
    features_df = findings.select(
        F.struct("*").alias("finding"),
        _build_feature_vector(model.dictionary).alias("features"),
    )
    scored = F.col("finding").withField("score", F.col("prediction"))
    return (
        model.forest.transform(features_df)
        .select(scored.alias("finding"))
        .select("finding.*")
    )


def scan_secrets(
    documents: DataFrame, model: SecretModel, path: str = "path", min_score: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, rule, start, end, candidate, score)`` for each detected credential.

    Texts are scanned in full, without a shuffle. ``path`` names the column holding each document's source path; null
    paths are treated as empty. Null and empty texts produce no findings, and duplicate rows are reported separately.
    """
    scored = score_findings(extract_findings(documents, path), model)
    return scored.where(F.col("score") >= min_score).select(
        "doc_id", "rule", "start", "end", "candidate", "score"
    )
