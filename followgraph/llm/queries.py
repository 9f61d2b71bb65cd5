"""Report queries over the text tables in a data directory. Each query takes ``(spark, data_dir)``.

Queries that can be expressed in SQL have a DuckDB reference query alongside them, and the tests compare the results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.boilerplate import remove_boilerplate
from followgraph.llm.curriculum import assign_round_robin, schedule_documents
from followgraph.llm.decontamination import mark_leaks
from followgraph.llm.exact_dedup import exact_duplicate_groups
from followgraph.llm.expressions import collapse_whitespace, text_or_empty
from followgraph.llm.nbsvm import QualityModel, fit_quality_model, score_quality
from followgraph.llm.page_differencing import extract_main_text
from followgraph.llm.periodic_runs import collapse_runs
from followgraph.llm.pii import find_personal_data
from followgraph.llm.quality_rules import judge_quality
from followgraph.llm.repeats import remove_duplicate_substrings
from followgraph.llm.secret_scan import fit_secret_model, scan_secrets
from followgraph.llm.simhash import near_duplicate_groups
from followgraph.llm.starter_findings import generate_training_findings
from followgraph.llm.tables import read_text_table
from followgraph.llm.vector_codes import encode_vectors, fit_codebooks
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import store
from followgraph.sources import files
from followgraph.sources.tables import table_path

MIN_QUALITY_SCORE = 0.3
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
# Source weights average 3, 1 and 2: the first schedule ramps down, the second ramps up, and the third is constant.
DATA_MIX_PARAMS = {
    "schedule": assign_round_robin((4, 2), (0.5, 1.5), (2, 2)),
    "budget": 1.5,
    "max_epochs": 2,
}
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    extracted = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_lines_deleted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 100-byte substrings seen earlier in the corpus, and hash the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear on more than 1% of its source's pages."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir), site="source")
    return cleaned.select("doc_id", "source", "text", "n_lines_removed")


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS (
    SELECT *, md5(text) AS page, count(*) OVER (PARTITION BY source) AS site_pages
    FROM (SELECT DISTINCT source, text FROM documents)
),
listed AS (
    SELECT DISTINCT source, page, site_pages,
        trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line
    FROM pages
),
held AS (
    SELECT *, min(page) OVER holders AS lead, count(*) OVER holders AS pages
    FROM listed WHERE line <> ''
    WINDOW holders AS (PARTITION BY source, line)
),
shingled AS (
    SELECT page, list_distinct([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS own
    FROM (SELECT DISTINCT page, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM pages)
),
near_copies AS (
    SELECT pairs.source, pairs.page
    FROM (SELECT DISTINCT source, page, lead FROM held WHERE pages < site_pages OR strlen(line) >= 24) AS pairs
    JOIN shingled AS ours ON ours.page = pairs.page AND pairs.page <> lead
    JOIN shingled AS theirs ON theirs.page = lead
    WHERE len(list_intersect(ours.own, theirs.own)) / greatest(1, len(list_distinct(ours.own || theirs.own))) >= 0.8
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS site_pages
    FROM (SELECT source, page FROM pages EXCEPT SELECT * FROM near_copies)
),
common AS (
    SELECT held.source, line
    FROM held JOIN counted ON held.source IS NOT DISTINCT FROM counted.source AND held.page = counted.page
    GROUP BY held.source, line
    HAVING count(*) >= 2 AND count(*) / min(counted.site_pages) > 0.01
),
boilerplate AS (SELECT source, list(line) AS lines FROM common GROUP BY source),
split AS (
    SELECT doc_id, documents.source, string_split(text, chr(10)) AS every_line,
        list_filter(
            every_line, lambda line: NOT list_contains(coalesce(lines, []), trim(line, ' ' || chr(9) || chr(13)))
        ) AS kept
    FROM documents LEFT JOIN boilerplate ON documents.source IS NOT DISTINCT FROM boilerplate.source
)
SELECT doc_id, source, if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text,
    coalesce(len(every_line) - len(kept), 0) AS n_lines_removed
FROM split
"""


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email and IP addresses, card numbers, phone numbers and other PII in each document."""
    spans = F.col("personal_data")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are exact duplicates or near-duplicates."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), **NEAR_DEDUP_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in the documents, reporting each as a hash rather than in plaintext.

    The forest is trained on the library's generated findings, plus the ``findings`` table in ``data_dir`` if it exists.
    """
    findings = generate_training_findings(spark).drop("kind")
    if files.exists(spark, table_path(data_dir, "findings")):
        findings = findings.unionByName(read_text_table(spark, data_dir, "findings"))
    secrets = scan_secrets(
        _read_documents(spark, data_dir), fit_secret_model(findings), path="source"
    )
    return secrets.select(
        "doc_id",
        "rule",
        "start",
        "end",
        F.sha2("candidate", 256).alias("secret_sha256"),
        "score",
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out 20% of the documents."""
    labels = read_text_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(documents, labels.withColumnRenamed("quality", "label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be labeled high quality."""
    documents = _read_documents(spark, data_dir)
    scored = score_quality(documents, train_quality_model(spark, data_dir, documents))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and the highest similarity."""
    marked = mark_leaks(
        _read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )
    return marked.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS item_ids",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "bigint(size(template_matches)) AS n_templates",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, and its first position in the schedule."""
    scheduled = schedule_documents(_read_documents(spark, data_dir), **DATA_MIX_PARAMS)
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
    ]
    first_positions = scheduled.selectExpr(*columns, "get(positions, 0) AS position")
    return first_positions.orderBy(F.asc_nulls_last("position"), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and mark the one to keep in each group."""
    hashed = _read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(collapse_whitespace(text_or_empty()), 256)
    )
    groups = exact_duplicate_groups(hashed.select("doc_id", "text", "text_sha256"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM spaced
WINDOW equal AS (PARTITION BY text)
"""


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Count each document's periodic runs of 12 or more words, report the longest, and hash the collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period.
    """
    longest_sql = "array_min(transform(runs, it -> struct(-it.length AS shortness, it.start, it.period, it.length)))"
    runs_csv_sql = r"array_join(transform(runs, it -> concat(it.start, ',', it.length, ',', it.period, '\n')), '')"
    return (
        collapse_runs(documents.select("doc_id", "text"), min_words=12)
        .withColumn("longest", F.expr(longest_sql))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.start",
            "longest.length",
            "longest.period",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2({runs_csv_sql}, 256) AS runs_sha256",
            "sha2(collapsed_text, 256) AS collapsed_sha256",
        )
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an 8-byte code, and report the quantization error per vector and per label."""
    embeddings = read_text_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings, parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join key null-safe.
    codes = store(
        encode_vectors(embeddings, codebooks).withColumn("label", F.struct("label"))
    ).frame
    label_errors = store(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup_join(codes, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
