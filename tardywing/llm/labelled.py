"""Bounded samples of labelled texts, for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.llm.frames import stored
from tardywing.llm.texts import text_bytes


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping other values, null ids and conflicting labels."""
    binary_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where(F.col("label") == F.col("highest")).drop("highest")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct (``text``, ``label``) pairs, each with a pseudo-random hash ``ticket``.

    Ids are sampled by hash before any text is read, so the corpus is scanned but not shuffled,
    and the sample does not depend on partitioning. Duplicate texts count once.
    """
    matched_labels = get_valid_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # If several texts share an id, keep the first in sort order so the sample stays within max_examples.
    examples = (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
    return stored(examples.withColumn("ticket", F.xxhash64("text", "label")))
