"""Tests for secret scanning. All keys and passwords are random strings generated for the tests."""

import random
import string

import pytest

from followgraph.llm.secret_scan import (
    SECRET_WORDS,
    fit_secret_model,
    extract_findings,
    scan_secrets,
    score_findings,
)
from followgraph.llm.starter_findings import (
    generate_findings,
    generate_training_findings,
)
from followgraph.sources.tables import create_local_df
from tests.llm.builders import (
    VOCABULARY,
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

FINDING_SCHEMA = "path string, before string, candidate string, after string, label int"

# Formats that do not appear in the generated training findings.
UNSEEN_CREDENTIALS = {
    "web_token": [
        'session_token: "«eyJ{base62:33-33}.eyJ{base62:60-90}.{base62:43-43}»"'
    ],
    "forge_token": ["PRIVATE-TOKEN: «glpat-{base62:20-20}»"],
    "registry_token": ["//registry.invalid/:_authToken=«npm_{base62:36-36}»"],
    "connection_string": ["AccountName={word};AccountKey=«{base64:86-86}==»;"],
    "mail_key": ["MAIL_API_KEY='«SG.{base62:22-22}.{base62:43-43}»'"],
    "command_option": ["mysql --user={word} --password=«{base62:10-18}»"],
    "basic_header": ["Authorization: Basic «{base64:28-44}»"],
    "bare_model_token": ["«hf_{base62:34-34}»"],
}
UNSEEN_FALSE_POSITIVES = {
    "image_digest": ["image: {word}@sha256:«{hex:64-64}»"],
    "resource_integrity": ['<script integrity="«sha384-{base64:64-64}»">'],
    "trace_header": ["traceparent: «00-{hex:32-32}-{hex:16-16}-01»"],
    "variable_reference": ["password = «settings.{word}.{word}_{word}»"],
    "message_key": ['key: "«{word}.{word}.{word}»"'],
    "asset_name": ['src="«/static/{word}.{hex:8-20}.js»"'],
    "timestamp": [
        'token_expires: "«20{digits:2-2}-01-1{digits:1-1}T10:3{digits:1-1}:00Z»"'
    ],
    "inline_image": ["url(data:image/png;base64,«iVBORw0KGgo{base64:60-200}»)"],
}


def random_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def findings(seeds):
    """Yield labeled credentials and false positives that differ from them only in name, path or value."""
    for seed in seeds:
        before, after, key = prose(seed, 5), '" ' + prose(-seed, 5), random_key(seed)
        joined_words = "".join(random.Random(seed).choices(VOCABULARY, k=6))
        yield from [
            ("deploy/app.env", f'{before} {name} = "', key, after, 1)
            for name in ("token", "apiKey", "SECRET")
        ]
        yield "deploy/app.env", f'{before} checksum = "', key, after, 0
        yield "docs/example.md", f'{before} token = "', key, after, 0
        yield "deploy/app.env", f'{before} token = "', (
            joined_words if seed % 2 else "YOUR_TOKEN_HERE"
        ), after, 0


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, None, 0),
        ("a", "b", "c", "d", None),
        ("a", "b", "c", "d", 7),
    ]
    return fit_secret_model(
        create_local_df(spark, [*findings(range(200)), *invalid_rows], FINDING_SCHEMA),
        trees=15,
        depth=7,
    )


def test_each_rule_extracts_candidates(spark):
    key = random_key(1, 40)
    texts = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n-----END RSA PRIVATE KEY-----",
        "url_password": f"é postgres://user:{key}@db.invalid",
        "assigned": f"😀 value: '{key}'",
        "named": f"PASSWORD={key};",
        "long_token": f"😀 {key} Donaudampfschifffahrtsgesellschaft 4111111111111111",
    }
    actual = extract_findings(
        document_table(spark, enumerate(texts.values())), "source"
    ).collect()
    assert [
        (row.rule, row.candidate, texts[row.rule][row.start : row.end])
        for row in actual
    ] == [(rule, key, key) for rule in texts]


def test_extracts_short_unquoted_value_for_every_secret_keyword(spark):
    key = random_key(2, 16)
    texts = [
        f"{name}={key}"
        for name in (*SECRET_WORDS, "api_key", "DB_PWD", "credentials: password")
    ]
    texts += [f"auth: password: {key}", f"/?api_key={key}&access_token={key}"]
    actual = extract_findings(
        document_table(spark, enumerate([*texts, f"colour={key}"])), "source"
    ).collect()
    expected = [
        (id_, key) for id_, text in enumerate(texts) for _ in range(text.count(key))
    ]
    assert sorted((row.doc_id, row.candidate) for row in actual) == expected


def test_generic_keyword_does_not_mask_or_truncate_other_candidates(spark):
    key = random_key(3)
    texts = [f"key=https://host.invalid/?x={key}", f"password=monkey={key}"]
    actual = extract_findings(
        document_table(spark, enumerate(texts)), "source"
    ).collect()
    assert sorted((row.doc_id, row.candidate) for row in actual) == [
        (0, key),
        (1, f"monkey={key}"),
    ]


def test_random_forest_is_accurate_on_held_out_findings(spark, model):
    held_out_df = with_conflicting_columns(
        create_local_df(
            spark, findings(range(1000, 1100)), FINDING_SCHEMA.replace("label", "truth")
        )
    )
    scored = score_findings(held_out_df, model).collect()
    assert sum((row.score >= 0.5) == row.truth for row in scored) >= 0.98 * len(scored)
    assert_conflicting_columns_preserved(scored)


def test_random_forest_filters_false_positives_in_unseen_formats(spark):
    unseen = [
        *generate_findings(UNSEEN_CREDENTIALS, 1, 50),
        *generate_findings(UNSEEN_FALSE_POSITIVES, 0, 50),
    ]
    documents_df = document_table(
        spark, [(id_, "".join(row[1:4]), row[0]) for id_, row in enumerate(unseen)]
    )
    credential_ids = {id_ for id_, row in enumerate(unseen) if row[4]}

    def compute_precision_recall(findings_df):
        ids = {row.doc_id for row in findings_df.collect()}
        return len(ids & credential_ids) / len(ids), len(ids & credential_ids) / len(
            credential_ids
        )

    pattern_metrics = compute_precision_recall(extract_findings(documents_df, "source"))
    model_metrics = compute_precision_recall(
        scan_secrets(
            documents_df, fit_secret_model(generate_training_findings(spark)), "source"
        )
    )
    print(
        f"precision and recall: {pattern_metrics} of the patterns, {model_metrics} with the forest"
    )
    assert model_metrics[0] > pattern_metrics[0] + 0.2
    assert model_metrics[1] > 0.9


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="false alarms"):
        fit_secret_model(
            create_local_df(spark, findings([1]), FINDING_SCHEMA).where("label = 1")
        )


def test_handles_edge_case_rows(spark, model):
    text = f'{prose(1, 50_000)} checksum = "{random_key(7000)}" {prose(2)} token = "{random_key(7001)}"'
    rows = [
        *edge_case_rows(),
        *[(None, text, "deploy/app.env")] * 2,
        (1, text, "docs/example.md"),
    ]
    actual = scan_secrets(
        with_conflicting_columns(document_table(spark, rows)), model, path="source"
    ).collect()
    assert [(row.doc_id, text[row.start : row.end]) for row in actual] == [
        (None, random_key(7001))
    ] * 2
    assert scan_secrets(document_table(spark, []), model, path="source").collect() == []
