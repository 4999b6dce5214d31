"""Training data for text classifiers: a holdout split and size-limited sampling of labelled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, octet_length, xxhash64

from tidebook.llm.columns import coalesce_empty
from tidebook.operators.joins import union_all
from tidebook.session import write_scratch

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 24 * 2**20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the 20% of IDs held out for evaluation. Null IDs are never held out."""
    return (crc32(col(id_col).cast("string").cast("binary")) % 5).eqNullSafe(0)


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a stratified sample of deduplicated, untruncated texts with their 0/1 labels and sample weights.

    Each class gets half of ``max_rows`` and of ``max_bytes``, so their sampling rates may differ. The weights
    restore the class proportions of the full labelled dataset and are normalized to a minimum of 1.

    Rows are sampled in order of ID hash, so the result does not depend on partitioning. Null IDs and IDs with
    only null labels or conflicting labels are dropped. An ID with several texts uses the one that sorts first.
    """
    valid_labels = write_scratch(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .groupBy("doc_id")
        .agg(expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled_ids = union_all(
        *(
            valid_labels.where(f"label = {label}").orderBy("draw").limit(max_rows // 2)
            for label in (0, 1)
        )
    )
    sample = write_scratch(
        documents.select("doc_id", coalesce_empty("text").alias("text"))
        .join(broadcast(write_scratch(sampled_ids)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )

    remaining_bytes = [max_bytes // 2] * 2
    sample_counts = [0, 0]
    excluded_hashes = []
    for id_hash, label, text_bytes in sorted(
        sample.select("draw", "label", octet_length("text")).collect()
    ):
        if text_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= text_bytes
            sample_counts[label] += 1
        else:
            excluded_hashes.append(id_hash)
    rows = sample.where(~col("draw").isin(excluded_hashes)).toArrow()
    # Deduplicate: repeated texts would count as independent examples and leak across calibration folds.
    rows = (
        rows.group_by(["text", "label"], use_threads=False)
        .aggregate([("draw", "min")])
        .sort_by("draw_min")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    weights = np.array(
        [
            class_counts[label] / sample_counts[label]
            for label in rows["label"].to_pylist()
        ]
    )
    return (
        rows["text"].combine_chunks(),
        rows["label"].to_numpy(),
        weights / weights.min(initial=np.inf),
    )
