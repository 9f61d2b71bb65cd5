"""Tests for the corpus reports and pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from followgraph.llm import queries
from followgraph.llm.quality_rules import judge_quality
from followgraph.llm.tables import SCHEMAS, read_text_table
from followgraph.plans.snapshot import store
from followgraph.sources.tables import create_local_df, table_path
from tests.builders import collect_dict
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.builders import (
    document_table,
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in sample_rows(data_dir, "documents")
        )
    )


def sample_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_tables(spark, output_dir, **tables):
    for table_name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(table_name, []), schema).write.parquet(
            table_path(str(output_dir), table_name)
        )
    return str(output_dir)


def test_page_texts(spark, data_dir):
    expected = {}
    for page in sample_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text), 0)
    assert collect_dict(queries.page_texts(spark, data_dir)) == expected


def test_repeated_passages(spark, data_dir, texts):
    assert collect_dict(queries.repeated_passages(spark, data_dir)) == {
        id_: (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (id_, text), (spans, deduped) in zip(
            texts.items(),
            brute_force.find_duplicate_spans(texts.values(), 100),
            strict=True,
        )
    }


def test_texts_without_boilerplate(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    cleaned_df = queries.texts_without_boilerplate(spark, data_dir)
    assert_matches_sql(cleaned_df, connection, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert not cleaned_df.where("n_lines_removed > 0").isEmpty()


def test_personal_data(spark, data_dir, texts):
    for id_, (*counts, digest, spans) in collect_dict(
        queries.personal_data(spark, data_dir)
    ).items():
        expected_spans = brute_force.base_personal_data(texts[id_])
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in queries.BASE_PII_KINDS
        ]
        assert spans == ",".join(":".join(map(str, span)) for span in expected_spans)
        assert digest == hashlib.sha256(spans.encode()).hexdigest()


def test_near_duplicates(spark, data_dir, texts):
    fingerprints = {id_: brute_force.simhash(text) for id_, text in texts.items()}
    min_doc_ids = {value: id_ for id_, value in reversed(fingerprints.items())}
    cluster_ids = {
        value: min(map(min_doc_ids.get, group))
        for group in brute_force.hamming_groups(min_doc_ids, 4)
        for value in group
    }
    expected = {
        id_: (f"{value:016x}", cluster_ids[value])
        for id_, value in fingerprints.items()
    }
    assert collect_dict(queries.near_duplicates(spark, data_dir)) == expected


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, data_dir, texts, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows(data_dir, "labels")}
    holdout_ids = {id_ for id_ in texts if zlib.crc32(str(id_).encode()) % 5 == 0}
    scores = collect_dict(queries.quality_scores(spark, data_dir))
    assert {id_ for id_, row in scores.items() if row[0]} == holdout_ids
    is_correct = [scores[id_][2] == labels[id_] for id_ in holdout_ids & labels.keys()]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    flipped_labels = [
        (id_, label ^ (id_ in holdout_ids), 0) for id_, label in labels.items()
    ]
    documents = read_text_table(spark, data_dir, "documents").collect()
    flipped_dir = write_tables(
        spark, tmp_path, documents=documents, labels=flipped_labels
    )
    assert collect_dict(queries.quality_scores(spark, flipped_dir)) == scores


def test_benchmark_leaks(spark, data_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = sorted(
        (row["item_id"], normalize(row["text"]))
        for row in sample_rows(data_dir, "benchmark")
    )
    for id_, item_ids in collect_dict(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids")
    ).items():
        text = normalize(texts[id_])
        assert item_ids == ",".join(
            str(item_id) for item_id, item in items if item in text
        )


def test_source_mix(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir).join(
        read_text_table(spark, data_dir, "documents"), "doc_id"
    )
    rows_by_source = brute_force.group_by_column(mix_df.collect(), "source")
    sizes = {
        source: sum(len(brute_force.words(row.text)) for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = brute_force.source_targets(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sizes)}, 1.5, 2
    )
    for source, rows in rows_by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_quality_verdicts_match_labels(spark, data_dir, texts):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert [verdicts[id_][1:6] for id_ in texts] == list(
        map(brute_force.text_counts, texts.values())
    )
    labeled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in sample_rows(data_dir, "labels")
    ]
    is_correct = [
        verdict.kept == quality
        for verdict, quality in labeled_verdicts
        if not verdict.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_quality_distances_match_reference_estimator(spark, data_dir):
    documents = read_text_table(spark, data_dir, "documents")
    rows = (
        judge_quality(documents)
        .where("NOT base_failed")
        .join(documents, "doc_id")
        .collect()
    )
    relative_errors = abs(
        np.array([row.distance for row in rows]) / brute_force.quality_distances(rows)
        - 1
    )
    # For a small source, the estimator may converge to a different subset of rows when distances are nearly tied.
    assert np.median(relative_errors) < 0.01
    assert np.mean(relative_errors < 0.05) > 0.95


def test_document_secrets(spark, data_dir, texts):
    token_spans = [
        (id_, *match.span(1))
        for id_, text in texts.items()
        for match in re.finditer(r'(?i)token = "(\w+)"', text)
    ]
    assert (
        sorted(
            queries.document_secrets(spark, data_dir)
            .select("doc_id", "start", "end")
            .collect()
        )
        == token_spans
        != []
    )


def test_secret_scan_learns_from_findings_in_input_directory(spark, tmp_path):
    # These keys are synthetic test data.
    keys = [hashlib.sha1(bytes(i)).hexdigest() for i in range(601)]
    findings = [("fixtures", 'token = "', key, '"', 0) for key in keys[1:]]
    documents = [
        (id_, f'token = "{keys[0]}"', None, source, None)
        for id_, source in enumerate(["fixtures", "deploy"])
    ]
    secrets_df = queries.document_secrets(
        spark, write_tables(spark, tmp_path, documents=documents, findings=findings)
    )
    assert [row.doc_id for row in secrets_df.collect()] == [1]


def test_exact_duplicates(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    groups_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(groups_df, connection, queries.EXACT_DUPLICATES_SQL)
    assert not groups_df.where("NOT kept").isEmpty()


def test_run_summaries(spark, data_dir, texts):
    actual = collect_dict(
        queries.summarize_runs(read_text_table(spark, data_dir, "documents"))
    )
    assert actual == {
        id_: brute_force.run_summary(brute_force.words(text))
        for id_, text in texts.items()
    }


def test_vector_codes(spark, data_dir, tmp_path):
    rows = sorted(
        (row["vec_id"], row["embedding"], row["label"] or None)
        for row in sample_rows(data_dir, "embeddings")
    )
    codebooks, codes = brute_force.product_quantize([vector for _, vector, _ in rows])
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    )
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(rows, codes, strict=True):
        error_by_label[label] += error
    assert collect_dict(
        queries.vector_codes(spark, write_tables(spark, tmp_path, embeddings=rows))
    ) == {
        id_: (code.hex(), error, error_by_label[label], digest.hexdigest())
        for (id_, _, label), (code, error) in zip(rows, codes, strict=True)
    }


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "report",
    [
        queries.page_texts,
        queries.repeated_passages,
        queries.personal_data,
        queries.near_duplicates,
        queries.document_secrets,
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.source_mix,
        queries.quality_verdicts,
        queries.exact_duplicates,
        queries.vector_codes,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


def test_each_pipeline_stage_transforms_input_with_edge_case_rows(spark, tmp_path):
    high_quality_rows = [(id_, f"Sign up today\n{prose(id_)}") for id_ in range(40)]
    low_quality_rows = [
        (id_, "!! ".join(prose(id_).upper().split())) for id_ in range(40, 60)
    ]
    injected_rows = [
        (60, prose("big", 5000)),
        (61, replace_words(prose("big", 5000), 4000)),
        (62, f"{prose(62)} {prose('item')}"),
    ]
    labels = [(id_, int(id_ < 40), 0) for id_ in range(-6, 55)]
    input_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, prose("item"))]
    )
    docs, ids_by_stage = (
        document_table(
            spark,
            high_quality_rows + low_quality_rows + injected_rows + edge_case_rows(),
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = store(stage(spark, with_conflicting_columns(docs), input_dir)).frame
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    assert (
        ids_by_stage[0]
        == ids_by_stage[1]
        == Counter(
            row[0] for row in high_quality_rows + injected_rows + edge_case_rows()
        )
    )
    assert ids_by_stage[1] - ids_by_stage[2] == Counter([61, -1, -2, -5, None])
    assert ids_by_stage[2] - ids_by_stage[3] == Counter([62])
    assert ids_by_stage[4].keys() == ids_by_stage[3].keys() - {-3}
    assert docs.where("text LIKE 'Sign up%' OR n_chars <> length(text)").isEmpty()


def test_pipeline_keeps_one_intact_copy_of_near_duplicate_article(spark, tmp_path):
    article = "\n".join(prose(f"paragraph{i}", 80) for i in range(6))
    texts = [article, f"{article}\nUpdated.", *map(prose, range(100))]
    input_dir = write_tables(
        spark, tmp_path, documents=document_table(spark, enumerate(texts)).collect()
    )
    mixed_df = corpus_pipeline.run(spark, input_dir).where("doc_id < 2")
    assert {(row.doc_id, row.text) for row in mixed_df.collect()} == {(0, article)}
