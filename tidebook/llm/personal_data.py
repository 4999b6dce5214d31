"""PII detection by bootstrapping from pattern matches (based on Agichtein and Gravano, 2000). Uses no Python UDFs.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the *seeds*. Their surrounding
words are context *patterns*, such as ``call _``. Patterns and the values they match, the *instances*, form a
bipartite graph over the corpus. A pattern is trusted if most of its instances are of one kind. That label is then
propagated to its other instances with the same format: local phone numbers, obfuscated addresses, mistyped card
numbers. In the next iteration, these contribute their confidence to the other patterns they occur in.
"""

from __future__ import annotations

from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    struct,
    transform,
    upper,
    when,
)

from tidebook.llm.columns import sha256_digest, coalesce_empty
from tidebook.llm.mentions import (
    classify_format,
    hash_normalized_value,
    extract_mentions,
)
from tidebook.llm.spans import replace_spans
from tidebook.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    union_all,
    unique_column_name,
)
from tidebook.session import ScratchSpace, write_scratch

_INSTANCE_KEY = ["instance", "form"]
# Inferred labels get less confidence than their source, so confidence decays with each propagation step.
_DAMPING = 0.9
# Decimal sums are order-independent, which keeps results deterministic for patterns right at the threshold.
_TOTAL_CONFIDENCE_SQL = "sum(CAST(confidence AS decimal(7, 6)))"


def find_personal_data(
    documents: DataFrame,
    *,
    seeds: DataFrame | None = None,
    iterations: int | None = None,
    min_support: int = 4,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``text_digest`` and the PII ``spans`` found in the full text of each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``, and ``is_certain``,
    which is true if it was detected by its format alone. Spans are sorted by start. Certain spans of different
    kinds may overlap, in which case they follow the order of ``PII_KINDS``; inferred spans never overlap another.

    ``seeds`` supplies additional known values (``kind``, ``value``), including custom kinds. A pattern is trusted if
    it matches at least ``min_support`` labelled instances of a kind, and these make up at least ``min_confidence``
    of its instances. Instances are deduplicated, so duplicate rows add no support. Propagation runs until the
    labels converge, or for at most ``iterations`` steps if given.
    Ties between kinds go to the name that sorts last. Null and empty texts have no spans.
    """
    text_digest = sha256_digest("text").alias("text_digest")
    mentions = extract_mentions(coalesce_empty("text")).alias("mentions")
    scanned_df = write_scratch(documents.select("doc_id", text_digest, mentions))
    with_mentions_df = scanned_df.where("size(mentions) > 0").select(
        "text_digest", "mentions"
    )
    mentions_df = write_scratch(
        with_mentions_df.selectExpr("text_digest", "inline(mentions)").distinct()
    )

    seeds_df = mentions_df.where("kind IS NOT NULL").select(*_INSTANCE_KEY, "kind")
    if seeds is not None:
        user_seeds_df = seeds.dropna(subset=["kind", "value"])
        seeds_df = seeds_df.union(
            user_seeds_df.select(
                hash_normalized_value(col("value")),
                classify_format(col("value")),
                "kind",
            )
        )
    edges_df = mentions_df.select(
        *_INSTANCE_KEY, explode("patterns").alias("pattern")
    ).distinct()
    with ScratchSpace() as scratch:
        labels_df = scratch.keep(
            _bootstrap_labels(
                edges_df, seeds_df, iterations, min_support, min_confidence, scratch
            )
        )

    span_sql = "struct(start, rank, end, coalesce(kind, believed) AS kind, kind IS NOT NULL AS is_certain, confidence)"
    spans_df = (
        lookup_join(
            mentions_df, labels_df.withColumnRenamed("kind", "believed"), _INSTANCE_KEY
        )
        .groupBy("text_digest")
        .agg(expr(f"sort_array(collect_list({span_sql})) AS spans"))
    )
    output_spans = transform(
        coalesce("spans", array()), lambda span: span.dropFields("rank")
    ).alias("spans")
    return lookup_join(
        scanned_df.drop("mentions"), spans_df, ["text_digest"], "left"
    ).select("doc_id", "text_digest", output_spans)


def redact_personal_data(
    documents: DataFrame, length_column: str | None = None, **options: Any
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    In redacted rows, ``length_column`` is set to the new length in code points. Everything else, including nulls,
    is left unchanged.
    """
    join_key = unique_column_name(documents, "_digest")
    spans_column = unique_column_name(documents, "_spans")
    detected_df = find_personal_data(documents, **options).where("size(spans) > 0")
    spans_df = write_scratch(
        detected_df.select(
            col("text_digest").alias(join_key), col("spans").alias(spans_column)
        ).distinct()
    )
    redacted_text = replace_spans(
        col("text"),
        col(spans_column),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    joined_df = size_aware_lookup_join(
        documents.withColumn(join_key, sha256_digest("text")),
        spans_df,
        [join_key],
        "left",
    )
    redacted_df = joined_df.withColumn("text", redacted_text)
    if length_column:
        length = when(isnotnull(spans_column), F.length("text")).otherwise(
            col(length_column)
        )
        redacted_df = redacted_df.withColumn(length_column, length)
    return redacted_df.drop(join_key, spans_column)


def _bootstrap_labels(
    edges_df: DataFrame,
    seeds: DataFrame,
    iterations: int | None,
    min_support: int,
    min_confidence: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Propagate the seed labels and return the ``kind`` and ``confidence`` of every seed or inferred instance."""
    pattern_counts_df = (
        edges_df.groupBy("pattern")
        .agg(F.count("*").alias("n_instances"))
        .where(col("n_instances") >= min_support)
    )
    edges_df = scratch.write(lookup_join(edges_df, pattern_counts_df, ["pattern"]))
    labels_df = scratch.write(
        _select_most_confident(seeds.withColumn("confidence", lit(1.0)))
    )
    summary = _summarize_labels(labels_df)
    trust_score = expr(f"{_TOTAL_CONFIDENCE_SQL} / (n_instances + 1D) AS trust")
    for _ in count() if iterations is None else range(iterations):
        trusted_patterns_df = (
            lookup_join(edges_df, labels_df, _INSTANCE_KEY)
            .groupBy("pattern", "form", "kind", "n_instances")
            .agg(F.count("*").alias("support"), trust_score)
            .where((col("support") >= min_support) & (col("trust") >= min_confidence))
        )
        matched_df = lookup_join(
            edges_df,
            trusted_patterns_df.select("pattern", "form", "kind", "trust"),
            ["pattern", "form"],
        )
        inferred_df = matched_df.select(
            *_INSTANCE_KEY, "kind", (_DAMPING * col("trust")).alias("confidence")
        )
        labels_df = scratch.advance(
            labels_df, _select_most_confident(union_all(labels_df, inferred_df))
        )
        # An iteration that only raises confidences can still push a pattern over the threshold.
        # Confidences never decrease and are compared to six decimal places, so the loop terminates.
        previous_summary = summary
        summary = _summarize_labels(labels_df)
        if summary == previous_summary:
            break
    return labels_df


def _summarize_labels(labels_df: DataFrame) -> set[tuple]:
    """Return the instance count and total confidence for each kind."""
    return set(
        labels_df.groupBy("kind")
        .agg(F.count("*"), expr(_TOTAL_CONFIDENCE_SQL))
        .collect()
    )


def _select_most_confident(candidates_df: DataFrame) -> DataFrame:
    best_df = candidates_df.groupBy(*_INSTANCE_KEY).agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_df.select(*_INSTANCE_KEY, "best.kind", "best.confidence")
