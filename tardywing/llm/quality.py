"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding matrix. A document is
represented by its mean embedding, which a softmax layer maps to class probabilities. Both matrices
are trained jointly with stochastic gradient descent.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.llm.arrays import mix64, sigmoid, segment_sums
from tardywing.llm.labelled import sample_labelled_texts
from tardywing.llm.texts import WHITESPACE_TRANSLATION, TextBlock, map_texts
from tardywing.session import create_small_df
from tardywing.sources.files import read_marker, write_marker

# Character n-grams use UTF-8 bytes and preserve case and punctuation, which help identify low-quality text.
_CHARACTER_NGRAMS = (2, 3, 4)
# Weight words and bigrams 5x relative to character n-grams so each feature kind contributes similarly to the mean.
_KIND_WEIGHTS = np.array([1] * len(_CHARACTER_NGRAMS) + [5, 5])
_FEATURE_KINDS = len(_KIND_WEIGHTS)
_BUCKET_BITS = 17
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_MIN_STEPS = 2_000


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: embeddings (buckets x dimensions), softmax weights (classes x dimensions) and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    max_examples: int = 4_000,
    max_bytes: int = 12 << 20,
) -> SubwordClassifier:
    """Train a binary classifier using only the document text.

    Training uses a deterministic random sample of untruncated labelled texts, limited to ``max_examples``
    rows and ``max_bytes`` in total. Rows without a valid label are ignored, and duplicates count once.
    With no training examples, every score is 0.5.
    """
    return train_sgd(
        _collect_within_byte_limit(
            sample_labelled_texts(docs, labels_df, label_column, max_examples),
            max_bytes,
        )
    )


def train_sgd(
    examples: Sequence[tuple[bytes, int]],
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.1,
    seed: int = 42,
) -> SubwordClassifier:
    """Train with per-example SGD and linear learning rate decay. Small datasets get more than ``epochs`` passes."""
    feature_bags = [(*_bag_of_features(text), label) for text, label in examples]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_FEATURE_KINDS << _BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(scale=dimensions**-0.5, size=(2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)

    num_passes = (
        max(epochs, math.ceil(_MIN_STEPS / len(feature_bags))) if feature_bags else 0
    )
    schedule = [
        feature_bags[i]
        for _ in range(num_passes)
        for i in rng.permutation(len(feature_bags))
    ]
    for step, (rows, weights, label) in enumerate(schedule):
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[label] -= 1
        error *= learning_rate * (1 - step / len(schedule))
        # Averaging thousands of rows gives each a tiny gradient. Dividing by the squared norm of the
        # weights makes the update to the mean independent of document length and feature diversity.
        embeddings[rows] = vectors - np.outer(
            weights / (weights @ weights), error @ output
        )
        output -= np.outer(error, hidden)
        bias -= error
    return SubwordClassifier(embeddings, output, bias)


def save_quality_classifier(
    spark: SparkSession, model: SubwordClassifier, model_dir: str
) -> None:
    """Save a model to a new directory: the embeddings as Parquet, then the softmax layer as the completion marker."""
    bytes_by_kind = [
        part.astype("<f4").tobytes()
        for part in np.split(model.embeddings, _FEATURE_KINDS)
    ]
    create_small_df(
        spark, enumerate(bytes_by_kind), "kind int, vectors binary"
    ).write.parquet(f"{model_dir}/embeddings")
    write_marker(
        spark,
        f"{model_dir}/softmax.json",
        {"output": model.output.tolist(), "bias": model.bias.tolist()},
    )


def load_quality_classifier(spark: SparkSession, model_dir: str) -> SubwordClassifier:
    """Load the model saved in ``model_dir``."""
    layer = read_marker(spark, f"{model_dir}/softmax.json")
    if not layer:
        raise FileNotFoundError(f"no finished quality classifier in {model_dir}")
    output = np.array(layer["output"], np.float32)
    bias = np.array(layer["bias"], np.float32)
    packed = b"".join(
        vectors
        for _, vectors in sorted(
            spark.read.parquet(f"{model_dir}/embeddings").collect()
        )
    )
    return SubwordClassifier(
        np.frombuffer(packed, "<f4").reshape(-1, output.shape[1]), output, bias
    )


def score_quality(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its full text.

    Null text is scored as an empty string, which has only padding n-grams. Duplicate rows and
    null ids are scored like any other row.
    """
    return map_texts(docs, _make_scorer(docs.sparkSession, model), "score double")


def filter_by_quality_score(
    docs: DataFrame, model: SubwordClassifier, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged and without a shuffle."""
    scored_df = map_texts(
        docs,
        _make_scorer(docs.sparkSession, model),
        "score double",
        [F.struct("*").alias("row")],
    )
    return scored_df.where(F.col("score") >= threshold).select("row.*")


def _make_scorer(
    spark: SparkSession, model: SubwordClassifier
) -> Callable[[Sequence[bytes]], list[np.ndarray]]:
    """Build a batch scoring function to run on the executors.

    Averaging and the output layer are both linear, so each embedding's log-odds contribution can be
    precomputed. The broadcast then holds one value per bucket, regardless of corpus size.
    """
    bucket_log_odds = model.embeddings @ (model.output[1] - model.output[0])
    log_odds_bc = spark.sparkContext.broadcast(
        bucket_log_odds.reshape(_FEATURE_KINDS, -1)
    )
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: Sequence[bytes]) -> list[np.ndarray]:
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for weight, log_odds, (buckets, bounds) in zip(
            _KIND_WEIGHTS, log_odds_bc.value, _extract_features(texts)
        ):
            sums += weight * segment_sums(log_odds.take(buckets), bounds)
            counts += weight * np.diff(bounds)
        return [sigmoid(sums / counts + bias)]

    return score_batch


def _extract_features(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature kind, yield the hash bucket of every occurrence and the text boundary offsets."""
    block = TextBlock(texts, WHITESPACE_TRANSLATION)
    four_grams = block.four_grams()
    for size in _CHARACTER_NGRAMS:
        yield (four_grams & ((1 << 8 * size) - 1)) * _GOLDEN_RATIO >> (
            32 - _BUCKET_BITS
        ), block.byte_bounds
    word_hashes = block.word_hashes()
    previous_hashes = np.append(np.uint64(0), word_hashes)
    previous_hashes[block.word_bounds] = 0
    # Hashing bigrams by difference puts all doubled words in one bucket, so repetition is learned as one feature.
    for hashes in (word_hashes, mix64(word_hashes - previous_hashes[:-1])):
        yield (hashes >> (64 - _BUCKET_BITS)).astype(np.uint32), block.word_bounds


def _bag_of_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding row indices and their normalised weights."""
    rows = [
        buckets + (kind << _BUCKET_BITS)
        for kind, (buckets, _) in enumerate(_extract_features([text]))
    ]
    unique_rows, counts = np.unique(np.concatenate(rows), return_counts=True)
    counts *= _KIND_WEIGHTS[unique_rows >> _BUCKET_BITS]
    return unique_rows, (counts / counts.sum()).astype(np.float32)


def _collect_within_byte_limit(
    sample_df: DataFrame, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Collect examples in ``ticket`` order, up to ``max_bytes`` in total. Sizes are fetched first to find the cutoff."""
    sample_df = sample_df.where(F.octet_length("text") <= max_bytes)
    sizes = sorted(sample_df.select("ticket", F.octet_length("text")).collect())
    num_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, "right"
    )
    if not num_selected:
        return []
    selected_df = sample_df.where(F.col("ticket") <= sizes[num_selected - 1][0]).select(
        "ticket", "text", "label"
    )
    return [(bytes(text), label) for _, text, label in sorted(selected_df.collect())]
