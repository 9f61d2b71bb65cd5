"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage is a function of ``(spark, docs, sf_dir)``. It receives the previous stage's output and reads any labels or
benchmark items from the data directory ``sf_dir``. Intermediate results are checkpointed to Parquet, so losing an
executor only recomputes part of one stage. Columns outside ``COLUMNS`` are dropped, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.boilerplate import remove_boilerplate
from followgraph.llm.curriculum import schedule_documents, training_order
from followgraph.llm.decontamination import drop_contaminated
from followgraph.llm.nbsvm import drop_low_quality
from followgraph.llm.queries import (
    MIN_QUALITY_SCORE,
    DATA_MIX_PARAMS,
    NEAR_DEDUP_PARAMS,
    train_quality_model,
)
from followgraph.llm.simhash import drop_near_duplicates
from followgraph.llm.tables import read_text_table
from followgraph.plans.scratch import scratch_scope
from followgraph.plans.snapshot import replace_snapshot
from followgraph.session import get_session
from followgraph.sources.files import require_absent

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no usable labels, all rows are kept.

    Text is scored without truncation, and null text is treated as empty. Scores equal to the threshold pass, and
    duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs.select(COLUMNS),
        train_quality_model(spark, sf_dir, docs),
        MIN_QUALITY_SCORE,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute ``n_chars`` for modified documents. No rows are dropped.

    Exact duplicates, near-duplicates and repeated rows don't inflate line frequencies, so their content reaches the
    next stage intact. Lines whose frequency equals the threshold are kept. Text is processed without truncation, and
    null or empty text is unchanged.
    """
    cleaned = remove_boilerplate(docs.select(COLUMNS), site="source")
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster.

    Text is processed without truncation, and null and empty texts form one cluster. Null ids sort last, ties on id are
    broken by the lowest text hash, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS), **NEAR_DEDUP_PARAMS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text never matches.

    Text is searched without truncation. A match exactly at a threshold counts as contamination, and duplicate rows are
    dropped together.
    """
    return drop_contaminated(
        docs.select(COLUMNS), read_text_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per scheduled use of a document, with its ``epoch``, sorted by ``position``.

    Documents with no words are dropped, and text is never truncated. Duplicate rows are scheduled together, and a null
    source is treated as a separate source. Ties on position are broken by source and id.
    """
    return training_order(
        schedule_documents(docs.select(COLUMNS), **DATA_MIX_PARAMS)
    ).select(*COLUMNS, "epoch", "position")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the data mix in training order."""
    docs = read_text_table(spark, sf_dir, "documents")
    snapshot = None
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        snapshot = replace_snapshot(snapshot, stage(spark, docs, sf_dir))
        docs = snapshot.frame
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and mix documents for training."
    )
    parser.add_argument(
        "data_dir", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="new folder for the mix, whose files are in training order"
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    require_absent(spark, args.output_dir)
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
