"""Queries that run each operator on a full corpus table and summarize the result as counts and digests.

The corpus directory contains ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
Files are written to the shared scratch space, and vocabularies are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tidebook.llm.byte_bpe import round_trip
from tidebook.llm.chat_templates import DEFAULT_TEMPLATE, ChatTemplate
from tidebook.llm.decontamination import find_contamination
from tidebook.llm.jaccard_join import cluster_near_duplicates
from tidebook.llm.lexical_search import search, write_search_index
from tidebook.llm.main_text import extract_main_text
from tidebook.llm.mentions import PII_KINDS
from tidebook.llm.merkle_manifest import verify_documents, write_manifest
from tidebook.llm.personal_data import find_personal_data
from tidebook.llm.pieces import get_vocabulary_path
from tidebook.llm.quality_classifier import score_quality, train_quality_model
from tidebook.llm.quality_rules import BASE_RULES, apply_quality_rules
from tidebook.llm.reply_trees import format_conversations
from tidebook.llm.token_shards import read_token_shards, write_token_shards
from tidebook.llm.toxicity import score_toxicity, train_toxicity_model
from tidebook.llm.training import is_held_out
from tidebook.llm.warc import read_index, read_records, write_archive
from tidebook.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
MIN_QUALITY_SCORE = 0.3
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout split."""
    return read_corpus_table(spark, corpus_dir, "labels").where(~is_held_out())


def token_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each one's offset, length and token ID checksum."""
    shards_path = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, corpus_dir, "documents"),
        shards_path,
        get_vocabulary_path(TOKENIZER_FILE),
    )
    return read_token_shards(spark, shards_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def near_copy_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark passages, and summarize the matched items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, corpus_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    model = train_toxicity_model(documents, read_training_labels(spark, corpus_dir))
    return _select_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated_blocks"
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token IDs and decoded bytes."""
    encoded = round_trip(
        read_corpus_table(spark, corpus_dir, "documents"),
        get_vocabulary_path(BPE_RANKS_FILE),
    )
    return encoded.select("doc_id", *round_trip_digest_columns())


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, with duplicates as revisit records, and read every record back through the index."""
    archive_path = new_scratch_path(spark, "warc")
    write_archive(read_corpus_table(spark, corpus_dir, "pages"), archive_path)
    records = read_records(read_index(spark, archive_path), archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the high-confidence spans, plus a list of all spans."""

    def serialize_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    detections = find_personal_data(read_corpus_table(spark, corpus_dir, "documents"))
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span["is_certain"])
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ),
        sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and the rules it fails."""
    evaluated = apply_quality_rules(read_corpus_table(spark, corpus_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *metric_cols, base_failed, "kept", failed_rules)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    model = train_quality_model(documents, read_training_labels(spark, corpus_dir))
    return _select_predictions(score_quality(documents, model), MIN_QUALITY_SCORE)


def benchmark_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Index all documents and return the top 20 matches for each benchmark item."""
    documents, items = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return search(
        write_search_index(
            documents, new_scratch_path(spark, "search-index"), vocabulary=items
        ),
        items,
    )


def summarize_formatted_chats(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations, and return counts and digests of the turns and loss-span text parsed from the output."""
    parsed = format_conversations(turns, template).select(
        "conv_id",
        template.parse("text").alias("turns"),
        array_join(template.trained_texts("text", "loss_spans"), "").alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def run_manifest_check(
    original_docs: DataFrame, docs_to_verify: DataFrame
) -> DataFrame:
    """Write a manifest for ``original_docs`` and verify ``docs_to_verify`` against it."""
    manifest = write_manifest(
        original_docs, new_scratch_path(original_docs.sparkSession, "manifest")
    )
    return verify_documents(docs_to_verify, manifest).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "sha2(proof, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def round_trip_digest_columns() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for an encode/decode round trip."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
