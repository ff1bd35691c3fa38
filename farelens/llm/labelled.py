"""Labelled documents for training the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import clean_text

# Bound on the labelled rows a classifier is fitted on. The rows are those with the
# smallest hash of their id, so reruns fit the same model.
TRAINING_DOCUMENTS = 8_000
# Bound on the bytes of text they bring to the driver; later documents in that order are left out.
TRAINING_BYTES = 64_000_000


def training_labels(labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id`` and ``_label`` of at most ``limit`` labelled documents outside the held-out third."""
    return (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~common.held_out())
            .select("doc_id", F.col(label).cast("int").alias("_label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(limit))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS) -> tuple[list[str], list[int]]:
    """Texts and labels of the training documents, in ``doc_id`` order."""
    chosen = training_labels(labels, label, limit)
    rows = docs.select("doc_id", clean_text().alias("_text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "_text", "_label")
    held = common.staged(rows.withColumn("_bytes", F.octet_length("_text")), "training-texts")
    # One window over at most ``limit`` short rows.
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = held.drop("_text").withColumn("_sum", F.sum("_bytes").over(order)).filter(F.col("_sum") > TRAINING_BYTES).agg(F.min(F.xxhash64("doc_id"))).first()[0]
    found = sorted((held if last is None else held.filter(F.xxhash64("doc_id") < last)).drop("_bytes").collect())
    return [row["_text"] for row in found], [row["_label"] for row in found]
