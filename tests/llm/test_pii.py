"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published sample values."""

import random

from followgraph.llm.pii import find_personal_data
from followgraph.llm.queries import BASE_PII_KINDS
from tests.builders import collect_dict
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    with_conflicting_columns,
)

# Maps input text to its expected redacted form; None means the text is unchanged.
REDACTIONS = {
    "😀 to jo.doe+x@mail.example.org.": "😀 to <EMAIL>.",
    "a@b.test_c@d.test": "<EMAIL><EMAIL>",
    "from 192.0.2.255, not 192.0.2.256": "from <IP>, not 192.0.2.256",
    "order 4111 1111 1111 1111": "order <CARD>",
    "card 4111 1111 1111 1112": None,
    "+1 (202) 555-0100 or +1 555": "<PHONE> or +1 555",
    "GB82 WEST 1234 5698 7654 32 and DE89370400440532013000": "<IBAN> and <IBAN>",
    "account GB83 WEST 1234 5698 7654 32": None,
    "at 2001:db8::1 by 10:30:15": "at <IPV6> by 10:30:15",
    "ip fdab::beef": "ip <IPV6>",
    "IBAN BE68 5390 0754 7034 EURO, BE68 5390 0754 7034 250": "IBAN <IBAN> EURO, <IBAN> 250",
    "SSN: 078-05-1120": "SSN: <SSN>",
    "part 078-05-1120": None,
    "call (202) 555-0100": "call <LOCAL_PHONE>",
    "call about order 202-555-0100": None,
    "4111111111111111@example.org": "<EMAIL>",
}


def test_redaction_respects_validators_and_context(spark):
    result_df = find_personal_data(document_table(spark, enumerate(REDACTIONS))).select(
        "text", "redacted_text"
    )
    assert collect_dict(result_df) == {
        text: redacted or text for text, redacted in REDACTIONS.items()
    }


def test_base_pii_kinds_match_brute_force_in_any_context(spark):
    rng = random.Random(1)
    fragments = "a|é|😀|@|.|.|-|_| |+|(|)|0|1|25|256|1.2.3|x@y.z|4111111111111111|202555| version ".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    actual = collect_dict(
        find_personal_data(document_table(spark, enumerate(texts))).select(
            "doc_id", "personal_data"
        )
    )
    base_spans = [
        [span[:3] for span in actual[id_] if span.kind in BASE_PII_KINDS]
        for id_ in range(len(texts))
    ]
    assert base_spans == list(map(brute_force.base_personal_data, texts))
    assert {kind for spans in base_spans for kind, *_ in spans} == set(BASE_PII_KINDS)


def test_handles_edge_case_rows(spark):
    long_runs = " ".join(
        [
            "a" * 300_000,
            "1" * 300_000,
            "a@" * 100_000,
            "0" * 5000 + "1.2.3.4",
            "z@example.org",
        ]
    )
    actual = find_personal_data(
        with_conflicting_columns(
            document_table(spark, [*edge_case_rows(), (1, long_runs)])
        )
    ).collect()
    assert [[span.kind for span in row.personal_data] for row in actual] == [[]] * len(
        edge_case_rows()
    ) + [["ip", "email"]]
    assert all(row.redacted_text == row.text for row in actual[:-1])
    assert_conflicting_columns_preserved(actual)
