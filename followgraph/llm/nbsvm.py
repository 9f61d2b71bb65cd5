"""Text quality classification with NBSVM, an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratios between the two classes.
A linear model with hinge loss is fitted to the scaled vectors by dual coordinate descent (Hsieh et al., 2008).
Margins are calibrated into probabilities with a sigmoid fitted to cross-validated margins (Platt, 1999).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.batches import run_starts, mix64
from followgraph.llm.expressions import text_or_empty
from followgraph.llm.rows import KEY_TYPE, document_key, sample_rows
from followgraph.llm.words import (
    TokenizedTexts,
    bucket_indices,
    build_byte_mask,
    iter_ngram_hashes,
    split_words,
)
from followgraph.plans.snapshot import store
from followgraph.sources.tables import create_local_df

logger = logging.getLogger(__name__)

FEATURE_BITS = 20
WORD_NGRAMS, SHAPE_NGRAMS = 2, 3
FOLDS = 3
MAX_EPOCHS = 1000
TOLERANCE = 0.1

_NOT_SPACE = build_byte_mask(bytes(range(256)).translate(None, b" \t\n\x0b\x0c\r"))
# Character classes for word shapes: lowercase, uppercase, digit and non-ASCII. Any other byte maps to itself.
_LOOKS = np.arange(256, dtype=np.int64)
(
    _LOOKS[ord("a") : ord("z") + 1],
    _LOOKS[ord("A") : ord("Z") + 1],
    _LOOKS[ord("0") : ord("9") + 1],
) = b"aA0"
_LOOKS[128:] = 128


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character classes, length bucket, and whether it repeats the previous word."""
    is_repeat = ~run_starts(hashes, words.texts())
    length_bucket = np.minimum((words.ends - words.starts) // 4, 4)
    first_class = _LOOKS.take(words.data.take(words.starts))
    last_class = _LOOKS.take(words.data.take(words.ends - 1))
    return mix64(
        ~(((first_class * 256 + last_class) * 8 + length_bucket) * 2 + is_repeat).view(
            np.uint64
        )
    )


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices in CSR layout, as ``(indices, offsets)``.

    Word shape n-grams let the model recognize low-quality patterns in words it has never seen.
    """
    hashes, text_ids = words.hashes(), words.texts()
    key_prefixes = text_ids << FEATURE_BITS
    ngram_groups = [
        *iter_ngram_hashes(hashes, text_ids, WORD_NGRAMS),
        *iter_ngram_hashes(_hash_word_shapes(words, hashes), text_ids, SHAPE_NGRAMS),
    ]
    keys = np.concatenate(
        [
            (key_prefixes[: len(ngrams)] | bucket_indices(ngrams, FEATURE_BITS))[valid]
            for ngrams, valid in ngram_groups
        ]
    )
    keys.sort()
    keys = keys[run_starts(keys)]
    return keys & (2**FEATURE_BITS - 1), np.searchsorted(
        keys, np.arange(len(words.offsets)) << FEATURE_BITS
    )


def ngram_features(text: Column) -> Column:
    """Return the hashed feature indices of all word n-grams and word shape n-grams in a text."""

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        chunks = (
            _extract_features(words) for _, words in split_words(texts, _NOT_SPACE)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, indices.astype(np.int32))
                for indices, offsets in chunks
            ]
        )

    return features(text)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(np.append(values, 0.0), offsets[:-1]) * (
        np.diff(offsets) > 0
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


@dataclass(frozen=True)
class LinearClassifier:
    """A linear classifier over binary features that are scaled by ``ratios`` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        scaled = self.ratios.take(features)
        norms = np.sqrt(_segment_sums(scaled * scaled, offsets))
        return (
            _segment_sums(scaled * self.weights.take(features), offsets)
            / np.where(norms > 0, norms, 1.0)
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and the Platt scaling parameters that convert its margins to probabilities."""

    separator: LinearClassifier
    slope: float
    intercept: float


def log_count_ratios(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in the positive class to that in the negative class.

    Smoothing is proportional to class size, so unseen features have a log ratio of 0.
    """
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for features, label in zip(examples, is_positive, strict=True):
        counts[int(label)][features] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies = counts / totals + smoothing / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def fit_separator(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, cost: float, seed: int
) -> LinearClassifier:
    """Minimize ``|w|^2 / 2 + cost * sum(hinge loss)`` by dual coordinate descent, with the bias as an extra weight."""
    ratios = log_count_ratios(examples, is_positive)
    scales = [
        1.0 / (float(np.linalg.norm(ratios.take(features))) or 1.0)
        for features in examples
    ]
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    active = all_indices = list(range(len(examples)))
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for index in rng.permutation(active).tolist():
            features = examples[index].astype(np.intp)
            values = ratios.take(features) * scales[index]
            gradient = (
                signs[index] * (float(weights.take(features) @ values) + bias) - 1.0
            )
            dual = min(
                cost, max(0.0, duals[index] - gradient / (float(values @ values) + 1.0))
            )
            if step := (dual - duals[index]) * signs[index]:
                weights[features] += step * values
                bias, duals[index], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < TOLERANCE and active is all_indices:
            break
        # Shrinking heuristic: skip examples outside the margin until the active set converges, then recheck them all.
        active = (
            all_indices
            if max_violation < TOLERANCE
            else [index for index in active if duals[index]]
        )
    else:
        logger.warning(
            "dual coordinate descent has not converged after %d epochs", MAX_EPOCHS
        )
    return LinearClassifier(ratios, weights, bias)


def _out_of_fold_margins(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, cost: float, seed: int
) -> np.ndarray:
    """Return each example's margin from a classifier fitted on the other folds."""
    folds = np.argsort(np.argsort(is_positive, kind="stable")) % FOLDS
    margins = np.zeros(len(examples))
    for fold in np.unique(folds):
        train_indices = np.flatnonzero(folds != fold)
        classifier = fit_separator(
            [examples[index] for index in train_indices],
            is_positive[train_indices],
            cost,
            seed,
        )
        for index in np.flatnonzero(folds == fold):
            (margins[index],) = classifier.margins(
                examples[index], np.array([0, len(examples[index])])
            )
    return margins


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept by Newton's method, using smoothed targets to keep both finite."""
    num_positive = int(is_positive.sum())
    num_negative = int((~is_positive).sum())
    prior = np.array([0.0, np.log((num_positive + 1) / (num_negative + 1))])
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return float(
            np.sum(np.logaddexp(0.0, inputs @ params) - targets * (inputs @ params))
        )

    params, step = prior, np.ones(2)
    while num_positive and num_negative and np.abs(step).max() > 1e-6:
        probabilities = _sigmoid(inputs @ params)
        hessian = inputs.T @ (
            inputs * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        while np.abs(step).max() > 1e-6 and loss(params - step) >= loss(params):
            step /= 2
        params = params - step
    return tuple((params if params[0] > 0 else prior).tolist())


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> list[tuple]:
    """Sample ``(key, label)`` pairs in seeded hash order, limited by ``max_examples`` and ``max_bytes``."""
    snapshot = store(labelled.select("key", "label", "bytes"))
    sampled = []
    for key, label, num_bytes in sample_rows(
        snapshot.frame, snapshot.rows, max_examples, seed
    ).collect():
        if num_bytes <= max_bytes:
            sampled.append((tuple(key), label))
            max_bytes -= num_bytes
    snapshot.discard()
    return sampled


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = 20_000,
    max_sample_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict the 0/1 labels in ``labels (doc_id, label)`` from document text alone.

    Training uses a reproducible random sample of full labelled documents, limited to ``max_examples`` documents and
    ``max_sample_bytes`` of text in total. Null ids, non-binary labels and ids with conflicting labels are ignored, and
    rows are deduplicated. With only one class, every score is the smoothed class prior; with no examples, it is 0.5.
    """
    mean_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    text_sizes = texts.select(
        "key", F.col("key.id").alias("doc_id"), F.octet_length("text").alias("bytes")
    )
    labelled = text_sizes.join(
        mean_labels.where(F.col("label").isin(0, 1)), "doc_id"
    ).distinct()
    sampled_labels = _sample_examples(labelled, max_examples, max_sample_bytes, seed)
    label_lookup = F.broadcast(
        create_local_df(
            documents.sparkSession, sampled_labels, f"key {KEY_TYPE}, label double"
        )
    )
    sample = texts.join(label_lookup, "key").dropDuplicates(["key"])
    table = sample.select(
        F.xxhash64("key"), "label", ngram_features(F.col("text"))
    ).toArrow()

    order = np.argsort(table.column(0).to_numpy())
    features = [np.asarray(row.values) for row in table.column(2)]
    examples = [features[index] for index in order]
    is_positive = table["label"].to_numpy()[order] == 1
    slope, intercept = _fit_platt_scaling(
        _out_of_fold_margins(examples, is_positive, cost, seed), is_positive
    )
    return QualityModel(
        fit_separator(examples, is_positive, cost, seed), slope, intercept
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, based on the full text.

    Rows are scored independently, without a shuffle. Null and empty texts have no features and all get the same score.
    """
    # The broadcast holds two arrays of 2**FEATURE_BITS values.
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        vars(model.separator)
    )
    slope, intercept = model.slope, model.intercept

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        classifier = LinearClassifier(**broadcast_params.value)
        margins = [
            classifier.margins(*_extract_features(words))
            for _, words in split_words(texts, _NOT_SPACE)
        ]
        return pa.array(_sigmoid(slope * np.concatenate(margins) + intercept))

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream score filter and evaluate it twice.
    return documents.withColumn("score", quality.asNondeterministic()("text"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    scored = score_quality(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= min_score).select("row.*")
