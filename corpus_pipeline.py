"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact, and tokenize.

Each stage takes the session, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input schema. Null text is treated as empty, long text
is never truncated, identical rows are deduplicated, and empty input produces empty output. Extra columns pass
through unchanged, even if their names collide with those the operators use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.llm.byte_bpe import round_trip
from tidebook.llm.decontamination import drop_contaminated
from tidebook.llm.jaccard_join import drop_near_duplicates
from tidebook.llm.personal_data import redact_personal_data
from tidebook.llm.pieces import get_vocabulary_path
from tidebook.llm.quality_classifier import drop_low_quality, train_quality_model
from tidebook.llm.queries import (
    MIN_QUALITY_SCORE,
    BPE_RANKS_FILE,
    read_corpus_table,
    round_trip_digest_columns,
    read_training_labels,
)
from tidebook.session import ScratchSpace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs,
        train_quality_model(docs, read_training_labels(spark, sf_dir)),
        MIN_QUALITY_SCORE,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and update ``n_chars`` if present."""
    return redact_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and digests of the ids and the decoded text."""
    return round_trip(docs, get_vocabulary_path(BPE_RANKS_FILE)).select(
        "doc_id", *round_trip_digest_columns(), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for _, stage in STAGES:
            docs = scratch.advance(docs, stage(spark, docs, sf_dir))
        return scratch.keep(docs)
