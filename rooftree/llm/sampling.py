"""Bounded samples of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.workspace import materialize


def sample_balanced_by_label(
    labels: DataFrame, texts: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows of `label` and `text`, as balanced across labels as possible.

    `labels` has `id` and `label`, and `texts` has `id` and `text`. Rows with nulls are dropped, and
    repeated ids are deduplicated by keeping the minimum text. `label_rows` is the label's row count
    before sampling. The sample depends only on the ids, not on row order or partitioning.
    """
    labels = labels.dropna()
    label_counts = labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    # Scale hashes to [0, n) for a label with n rows, so a cutoff selects about equally from each.
    sort_key = (F.xxhash64("id") / 2.0**64 + 0.5) * F.col("label_rows")
    candidates = labels.join(materialize(label_counts), "label").withColumn(
        "ticket", sort_key
    )
    candidates = candidates.where(F.col("ticket") <= max_rows).distinct()
    selected = F.broadcast(candidates.orderBy("ticket", "id", "label").limit(max_rows))
    sample = texts.dropna().join(selected, "id").groupBy("id", "label", "label_rows")
    return sample.agg(F.min("text").alias("text"))
