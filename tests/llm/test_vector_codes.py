"""Tests for Orchard's nearest-neighbor search and product quantization, using synthetic vectors."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from followgraph.llm.orchard import OrchardIndex
from followgraph.llm.tables import SCHEMAS
from followgraph.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from followgraph.sources.tables import create_local_df
from tests.builders import collect_dict, get_physical_plan
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def embedding_table(spark, rows):
    return create_local_df(
        spark, [(id_, vector, None) for id_, vector in rows], SCHEMAS["embeddings"]
    )


@pytest.mark.parametrize(
    ("entries", "width", "spread"), [(1, 3, 9), (16, 1, 5), (16, 2, 3), (40, 8, 1000)]
)
def test_search_finds_nearest_codeword_and_breaks_ties_by_lowest_index(
    entries, width, spread
):
    codebook, points = np.split(
        np.random.default_rng(1).integers(-spread, spread, (entries + 500, width)),
        [entries],
    )
    actual = OrchardIndex(codebook).nearest(points)
    expected = [
        brute_force.nearest_codeword(point, codebook.tolist())
        for point in points.tolist()
    ]
    assert list(zip(actual.errors, actual.indexes, strict=True)) == expected


def test_search_prunes_most_distance_computations():
    codebook, points = np.split(
        np.random.default_rng(2).integers(10_000, size=(1256, 2)), [256]
    )
    assert OrchardIndex(codebook).nearest(points).measured < len(points) * 256 / 5


def test_codes_match_brute_force_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 6)).astype(np.float32).tolist()
    # The second codeword is initialized to the same vector as the first, and a third of the rows duplicate that vector.
    vectors[1::3] = [vectors[0]] * 100
    params = {"parts": 3, "entries": 5, "rounds": 3, "scale": 4}
    entries, codes = brute_force.product_quantize(vectors, **params)
    embeddings_df = embedding_table(spark, enumerate(vectors)).repartition(7)
    codebooks = fit_codebooks(embeddings_df, **params)
    assert codebooks.entries.tolist() == entries
    assert collect_dict(encode_vectors(embeddings_df, codebooks).drop("label")) == dict(
        enumerate(codes)
    )


def test_decoded_vectors_approximate_originals_and_reencode_losslessly(spark):
    rng = np.random.default_rng(4)
    vectors = np.tile(rng.normal(size=(16, 16)), (10, 1)) + rng.normal(
        scale=0.001, size=(160, 16)
    )
    embeddings_df = embedding_table(spark, enumerate(vectors.tolist()))
    codebooks = fit_codebooks(embeddings_df, rounds=1)
    codes_df = encode_vectors(embeddings_df, codebooks)
    decoded_df = decode_vectors(
        codes_df.withColumn("code", F.expr("if(vec_id > 0, code, NULL)")), codebooks
    )
    actual = collect_dict(decoded_df.select("vec_id", "embedding"))
    assert actual[0] is None
    assert np.array([actual[id_] for id_ in range(1, 160)]) == pytest.approx(
        vectors[1:], abs=0.01
    )
    expected_codes = {
        id_: (code, 0)
        for id_, code in codes_df.where("vec_id > 0").select("vec_id", "code").collect()
    }
    assert (
        collect_dict(encode_vectors(decoded_df, codebooks).drop("label"))
        == expected_codes
    )
    assert "Exchange" not in get_physical_plan(codes_df)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [-0.3, 2, 2, 5]),
        (1, [1, 1, 1]),
        (2, []),
        (3, [4, 4, 4, 4]),
        (3, [4, 4, 4, 4]),
        (None, [9]),
    ]
    invalid_rows = [
        (0, None),
        (0, [None, 1]),
        (0, [math.nan]),
        (0, [1, -math.inf]),
        (None, None),
    ]
    embeddings_df = with_conflicting_columns(
        embedding_table(spark, invalid_rows + valid_rows[::-1])
    ).withColumn("CODE", F.lit("old"))
    params = {"parts": 3, "entries": 16, "rounds": 2, "scale": 2}
    entries, codes = brute_force.product_quantize(
        [(vector + [0] * 6)[:6] for _, vector in valid_rows], **params
    )
    codebooks = fit_codebooks(embeddings_df, **params)
    actual = encode_vectors(embeddings_df, codebooks).collect()
    assert codebooks.entries.tolist() == entries
    expected = [(id_, *code) for (id_, _), code in zip(valid_rows, codes, strict=True)]
    assert Counter(
        (row.vec_id, bytes(row.code), row.error) for row in actual
    ) == Counter(expected)
    assert_conflicting_columns_preserved(actual)


def test_returns_no_codes_without_valid_vectors(spark):
    embeddings_df = embedding_table(spark, [(1, None)]).repartition(2)
    assert encode_vectors(embeddings_df, fit_codebooks(embeddings_df)).collect() == []


def test_rejects_out_of_range_values_and_excess_dimensions(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(embedding_table(spark, [(1, [1e30])]))
    codebooks = fit_codebooks(embedding_table(spark, [(1, [1.0])]), rounds=0)
    with pytest.raises(PythonException, match="at most 8 components"):
        encode_vectors(embedding_table(spark, [(1, [1.0] * 9)]), codebooks).collect()
