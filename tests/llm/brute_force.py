"""Brute-force reference implementations of the text operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
import xxhash

from followgraph.llm.mcd import chi_squared_quantile, chi_squared_cdf

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def find_duplicate_spans(texts, length):
    """For each text in corpus order, yield the byte spans of previously seen substrings and the remaining bytes."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield [run.span() for run in re.finditer(b"\1+", duplicate_mask)], remaining


def _passes_luhn(digits):
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def base_personal_data(text):
    """Return ``(kind, start, end)`` for emails, IPv4 addresses, card numbers and international phone numbers."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text, shingle_size=4):
    """Return the SimHash fingerprint as an unsigned integer."""
    tokens = words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_size + 1) if tokens else 0)
    hashes = [
        f"{xxhash.xxh64(' '.join(tokens[i : i + shingle_size]).encode(), 42).intdigest():064b}"
        for i in starts
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def hamming_groups(fingerprints, max_distance):
    """Return the connected components formed by linking fingerprints within Hamming distance ``max_distance``."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.add(frozenset(component))
    return components


def text_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def source_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing any excess."""
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def local_alignment_score(left, right, match=2, mismatch=-1, gap=-1):
    scores = defaultdict(int)
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            diagonal = scores[i - 1, j - 1] + (
                match if left_item == right_item else mismatch
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + gap, scores[i, j - 1] + gap
            )
    return max(scores.values(), default=0)


def common_subsequence_length(left, right):
    return local_alignment_score(left, right, match=1, mismatch=0, gap=0)


def group_by_column(rows, key):
    """Group rows by a column's value, in sorted order with nulls last."""
    sorted_rows = sorted(rows, key=lambda row: (row[key] is None, row[key]))
    return {
        value: list(members)
        for value, members in groupby(sorted_rows, lambda row: row[key])
    }


def periodic_runs(items, min_length):
    """Return ``(start, length, period)`` runs sorted by start and period, found by comparing items at every lag."""
    codes = np.unique(items, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(items) // 2 + 1):
        equal_mask = (codes[period:] == codes[:-period]).tobytes()
        for match in (
            re.finditer(b"\1+", equal_mask) if b"\1" * period in equal_mask else ()
        ):
            if len(match[0]) + period >= max(min_length, 2 * period):
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_runs(items, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [item for i, item in enumerate(items) if i not in dropped_indices]


def run_summary(items):
    """Return a row of the periodic runs report, without the id."""
    runs = periodic_runs(items, 12)
    start, length, period = min(
        runs, key=lambda run: -run[1], default=(None, None, None)
    )
    texts = "".join(",".join(map(str, run)) + "\n" for run in runs), " ".join(
        remove_runs(items, runs)
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return (
        len(runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *digests,
    )


def nearest_codeword(point, entries):
    """Return ``(squared distance, index)`` for the codebook entry nearest to ``point``."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), i)
        for i, entry in enumerate(entries)
    )


def product_quantize(vectors, parts=8, entries=16, rounds=6, scale=4096):
    """Return the codebooks and each vector's code and error, given equal-length vectors sorted by id."""
    subvector_dim = len(vectors[0]) // parts
    codebooks, assignments = [], []
    for start in range(0, parts * subvector_dim, subvector_dim):
        points = [
            [math.floor(scale * x) for x in vector[start : start + subvector_dim]]
            for vector in vectors
        ]
        codebook = points[:entries]
        for _ in range(rounds):
            clusters = defaultdict(list)
            for point in points:
                clusters[nearest_codeword(point, codebook)[1]].append(point)
            for code, members in clusters.items():
                codebook[code] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
        codebooks.append(codebook)
        assignments.append([nearest_codeword(point, codebook) for point in points])
    by_vector = zip(*assignments, strict=True)
    return codebooks, [
        (bytes(code for _, code in pairs), sum(error for error, _ in pairs))
        for pairs in by_vector
    ]


def jaccard_similarity(text, other):
    """Return the Jaccard similarity of two texts' five-word shingles."""
    left, right = (
        {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}
        for tokens in (words(text), words(other))
    )
    return len(left & right) / max(1, len(left | right))


def boilerplate(texts, max_ratio):
    """Return the lines repeated on more than ``max_ratio`` of a site's pages, not counting near-duplicate pages."""
    by_hash = sorted(texts, key=lambda text: hashlib.md5(text.encode()).digest())
    pages = {text: set(text.split("\n")) - {""} for text in by_hash}
    deduplicated = set(pages)
    for line in set().union(*pages.values()):
        representative, *others = (
            text for text, lines in pages.items() if line in lines
        )
        if 1 + len(others) < len(pages) or len(line.encode()) >= 24:
            deduplicated -= {
                text
                for text in others
                if jaccard_similarity(text, representative) >= 0.8
            }
    counts = Counter(line for text in deduplicated for line in pages[text])
    return {
        line
        for line, count in counts.items()
        if count > 1 and count / len(deduplicated) > max_ratio
    }


def mahalanobis(vectors, weights, center, covariance):
    """Return the weighted squared Mahalanobis distances."""
    return weights * np.sum(
        (vectors - center) @ np.linalg.inv(covariance) * (vectors - center), axis=1
    )


def robust_estimate(vectors, weights, floors, support):
    """Estimate ``(center, covariance, confidence)`` with MCD concentration steps that sort all rows."""
    n_rows, n_features = vectors.shape
    octiles = np.quantile(vectors, np.arange(9) / 8, axis=0)
    shrinkage = 1 / (1 + (n_rows / 2 / n_features) ** 2)
    variances = (np.min(octiles[4:] - octiles[:5], axis=0) / 1.349) ** 2

    def fit(membership, fraction):
        center = np.average(vectors, axis=0, weights=membership * weights)
        scatter = (
            membership
            * weights
            * (vectors - center).T
            @ (vectors - center)
            / membership.sum()
        )
        scatter *= fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, n_features), n_features + 2
        )
        return center, (1 - shrinkage) * scatter + np.diag(
            np.where(variances, shrinkage * variances, floors**2)
        )

    estimate = (octiles[4], np.diag(np.where(variances, variances, floors**2)))
    log_dets = [math.inf]
    while len(log_dets) == 1 or log_dets[-2] - log_dets[-1] > 0.01:
        ranks = mahalanobis(vectors, weights, *estimate).argsort().argsort()
        estimate = fit(np.clip(support * n_rows - ranks, 0, 1), support)
        log_dets.append(np.linalg.slogdet(estimate[1])[1])
    inliers = mahalanobis(vectors, weights, *estimate) <= chi_squared_quantile(
        0.975, n_features
    )
    return *fit(inliers, 0.975), n_rows**3 / (n_rows**3 + (2 * n_features) ** 3)


def quality_distances(rows):
    """Return Mahalanobis distances for rows of counts and document columns that haven't failed the base rules."""
    features = (
        "n_words n_symbols n_capitals n_exclamations n_dup_lines n_repeat_words".split()
    )
    lengths = np.array([[row["word_chars"]] * 4 + [row["n_words"]] * 2 for row in rows])
    vectors = np.sqrt([[row[name] for name in features] for row in rows] / lengths)
    log_means = np.log(lengths).mean(axis=0)
    weights = 2 / (1 + np.exp(log_means[-1]) / lengths[:, -1])
    floors = np.sqrt([1, 1, 1, 1, 1, 16] / np.exp(log_means) / 2)
    groups = [(row["lang"], row["source"]) for row in rows]
    distinct_indices = {
        (group, rows[i]["text"]): i for i, group in enumerate(groups)
    }.values()

    @cache
    def estimate(group):
        members = [i for i in distinct_indices if groups[i][: len(group)] == group]
        center, covariance, confidence = robust_estimate(
            vectors[members], weights[members], floors, 0.6
        )
        if not group:
            return center, covariance / confidence**2
        shift = center - estimate(group[:-1])[0]
        parent_cov = estimate(group[:-1])[1]
        return center - (1 - confidence) * shift, confidence * covariance + (
            1 - confidence
        ) * (parent_cov + confidence * np.outer(shift, shift))

    return np.sqrt(
        [
            mahalanobis(vectors[[i]], weights[i], *estimate(group))[0]
            for i, group in enumerate(groups)
        ]
    )
