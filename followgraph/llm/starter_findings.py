"""Synthetic labelled findings for training the secret scanner until you have labelled data of your own.

A library cannot ship real credentials, so every example is generated: random strings in well-known formats,
surrounded by ordinary words. Paths are sampled independently of the label, so path features only become predictive
once you add your own findings.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from followgraph.llm.secret_scan import CONTEXT_CHARS
from followgraph.llm.tables import SCHEMAS
from followgraph.sources.tables import create_local_df

# Template syntax: « and » delimit the candidate. {hex:8-24} expands to 8 to 24 characters from the named alphabet,
# {secret} to a random entry from FIELD_CHOICES, and {quote} to the same quote character throughout the template.
CREDENTIAL_TEMPLATES = {
    "assigned_key": ["{secret}{is}{quote}«{random}»{quote}"],
    "assigned_password": ["{secret}{is}{quote}«{password}»{quote}"],
    "assigned_branded_key": ["{secret}{is}{quote}«{branded}»{quote}"],
    "bare_branded_key": ["«{branded}»"],
    "bearer_token": ["Authorization: Bearer «{random}»"],
    "url_password": ["postgres://{word}:«{password}»@db.invalid/main"],
    "private_key": [
        "-----BEGIN PRIVATE KEY-----\n«{base64:64-64}\n{base64:64-400}»\n-----END PRIVATE KEY-----"
    ],
}
FALSE_POSITIVE_TEMPLATES = {
    "assigned_hash": ["{harmless}{is}{quote}«{random}»{quote}"],
    "stand_in": [
        "{secret}{is}{quote}«{stand_in}»{quote}",
        "postgres://{word}:«{stand_in}»@db.invalid/main",
    ],
    "assigned_name": [
        "{secret}{is}{quote}«{name}»{quote}",
        "{harmless}{is}{quote}«{name}»{quote}",
    ],
    "bare_hash": ["«{hex:32-32}»", "«{hex:40-40}»", "«{hex:64-64}»"],
    "uuid": ["«{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}»"],
    "bare_name": ["«{name}{digits:1-2}»"],
    "account_number": ["«{capitals:2-2}{digits:20-25}»"],
}

ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "capitals": string.ascii_uppercase,
    "base36": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits + "!#$%",
}
WORDS = """about account after again before change config default every factory first from handler index manager more
    other request server service session should table that their then this user value when which with""".split()
FIELD_CHOICES = {
    "word": WORDS,
    "Word": [word.title() for word in WORDS],
    "is": [" = ", "=", ": ", " "],
    "secret": "token api_key apiKey secret password access_token client_secret auth_token secret_access_key".split(),
    "harmless": "commit sha1 sha256 md5 checksum etag request_id uuid digest revision integrity name title".split(),
    "random": ["{hex:24-64}", "{hex:32-40}", "{base62:24-64}", "{base64:24-64}"],
    "password": ["{hex:8-23}", "{base62:8-23}", "{typed:8-23}"],
    "branded": """AKIA{base36:16-16} AKIA{capitals:16-16} ghp_{base62:36-36} sk_live_{base62:24-48} sk-{base62:48-48}
        AIza{base62:35-35} xoxb-{base62:24-48}""".split(),
    "name": ["{Word}" * 4, *(sep.join(["{word}"] * 4) for sep in "_/-")],
    "stand_in": [
        *"YOUR_API_KEY_HERE <insert-token> changeme123 ${SECRET_TOKEN} example-key-12345 dummy_password".split(),
        *("x" * 32, "0" * 40, "0123456789abcdef" * 2, "AKIA" + "X" * 16),
    ],
    "path": ".env README.md config/production.yaml docs/{word}.md src/{word}.js tests/{word}.py {word}".split(),
}

_FIELD_PATTERN = re.compile(
    rf"\{{(?:({'|'.join(FIELD_CHOICES)})|({'|'.join(ALPHABETS)}):(\d+)-(\d+))\}}"
)


def _render_template(template: str, rng: random.Random) -> str:
    def render_field(match: re.Match) -> str:
        field_name, alphabet, min_length, max_length = match.groups()
        if field_name:
            return _render_template(rng.choice(FIELD_CHOICES[field_name]), rng)
        return "".join(
            rng.choices(
                ALPHABETS[alphabet], k=rng.randint(int(min_length), int(max_length))
            )
        )

    return _FIELD_PATTERN.sub(render_field, template)


def generate_findings(
    templates_by_kind: Mapping[str, Sequence[str]], label: int, per_kind: int
) -> Iterator[tuple]:
    """Yield reproducible ``(path, before, candidate, after, label, kind)`` rows from each kind's templates."""
    for kind, templates in templates_by_kind.items():
        rng = random.Random(kind)
        for template in rng.choices(templates, k=per_kind):
            quoted = template.replace("{quote}", rng.choice(['"', '"', "'", ""]))
            text = _render_template(
                "{word} " * rng.randrange(9) + quoted + " {word}" * rng.randrange(9),
                rng,
            )
            before, candidate, after = re.split(
                "[«»]", text.upper() if rng.random() < 0.1 else text
            )
            yield _render_template("{path}", rng), before[
                -CONTEXT_CHARS:
            ], candidate, after[:CONTEXT_CHARS], label, kind


def generate_training_findings(spark: SparkSession, per_kind: int = 400) -> DataFrame:
    """Generate ``per_kind`` findings for each ``kind`` in ``CREDENTIAL_TEMPLATES`` and ``FALSE_POSITIVE_TEMPLATES``."""
    rows = [
        *generate_findings(CREDENTIAL_TEMPLATES, 1, per_kind),
        *generate_findings(FALSE_POSITIVE_TEMPLATES, 0, per_kind),
    ]
    return create_local_df(spark, rows, f"{SCHEMAS['findings']}, kind string")
