"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. The counts are written to shared
storage as sorted hash arrays, which the scoring tasks memory-map, so scoring needs no shuffle and
workers on the same machine share one copy of the model in the page cache.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.llm.arrays import HASH_SEED, hash_columns, mix64, segment_sums
from tardywing.llm.frames import num_partitions_for
from tardywing.llm.hash_table import SortedHashTable
from tardywing.llm.ngram_counts import (
    START_TOKEN_ID,
    TEXT_BYTES_PER_STEP,
    count_ngrams,
    count_words,
    id_windows,
    tokenise,
)
from tardywing.llm.texts import map_texts, text_bytes
from tardywing.session import create_scratch_folder
from tardywing.sources.files import read_marker, write_marker

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_TEXT_BYTES_PER_VOCABULARY_ENTRY = 32
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: the location of its count tables and their summary statistics."""

    folder: str
    vocabulary_shards: int
    ngram_shards: int
    train_tokens: int
    vocabulary_size: int
    # Discounts for counts of 1, 2 and 3+, per n-gram order.
    discounts: list[list[float]]
    # Empty-context statistics: the total unigram count, then the number of unigrams with counts of 1, 2 and 3+.
    unigram_followers: list[int]

    @cached_property
    def _tables(self) -> tuple[SortedHashTable, list[SortedHashTable]]:
        order = len(self.discounts)
        return _vocabulary_table(self.folder, self.vocabulary_shards), _ngram_tables(
            self.folder, self.ngram_shards, order
        )

    def score_texts(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's token count, in-vocabulary count, and add-one unigram and model log10 probabilities."""
        hashes, bounds = tokenise(texts)
        counts, ids = self._tables[0].lookup_repeated(hash_columns([hashes])).T
        baseline_probs = (counts + 1) / (self.train_tokens + self.vocabulary_size + 1)
        windows = id_windows(ids, bounds, len(self.discounts))
        model_probs = np.concatenate(
            [self._probabilities(window) for window in windows]
        )
        num_known = segment_sums(counts > 0, bounds).astype(np.int64)
        return [
            np.diff(bounds),
            num_known,
            *(segment_sums(np.log10(p), bounds) for p in (baseline_probs, model_probs)),
        ]

    def _probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, interpolating up from the uniform distribution."""
        probs = 1 / (self.vocabulary_size + 1)
        keys, context_stats = np.full(len(ids) + 1, HASH_SEED), np.array(
            self.unigram_followers
        )
        for n, (table, discounts) in enumerate(
            zip(self._tables[1], self.discounts), start=1
        ):
            keys = mix64(keys[:-1] ^ ids[n - 1 :])
            entries = (table.lookup_repeated if n == 1 else table.lookup)(keys).T
            count, total = entries[0], context_stats[0]
            discounted_count = count - np.take([0.0, *discounts], count, mode="clip")
            backoff_mass = sum(
                discount * num_types
                for discount, num_types in zip(discounts, context_stats[1:])
            )
            probs = np.where(
                total > 0,
                (discounted_count + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
            if n < len(self.discounts):
                probs, context_stats = probs[1:], entries[1:, :-1]
        return probs[ids[len(self.discounts) - 1 :] != START_TOKEN_ID]


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    entries_per_shard: int = 1 << 20,
) -> KneserNeyModel:
    """Fit a Kneser-Ney model on the n-grams of all texts, up to ``order`` tokens long.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token added per text.
    A null or empty text contributes only its end token, and duplicate rows are all counted. With an
    empty corpus, every token is out of vocabulary and has probability 1.

    Pass a ``folder`` accessible to all executors to persist the model for :func:`load_language_model`;
    by default it lasts as long as the application. ``entries_per_shard`` bounds per-task memory and
    does not change the model.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark)
    texts = docs.select(text_bytes().alias("text"))
    # Invalidate any existing model so that it does not appear complete while its tables are overwritten.
    write_marker(spark, f"{folder}/model.json", {})

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    vocabulary = _vocabulary_table(
        folder,
        num_partitions_for(
            total_bytes, _TEXT_BYTES_PER_VOCABULARY_ENTRY * entries_per_shard
        ),
    )
    count_words(texts, vocabulary)
    [(num_tokens, *words_by_count)] = _count_histograms(spark, [vocabulary])

    tables = _ngram_tables(
        folder, num_partitions_for(num_tokens, entries_per_shard), order
    )
    count_ngrams(texts, vocabulary, tables)
    histograms = _count_histograms(spark, tables)
    total, num_singletons, num_doubletons, *higher_bins = histograms[0]
    model = KneserNeyModel(
        folder=folder,
        vocabulary_shards=vocabulary.shards,
        ngram_shards=tables[0].shards,
        train_tokens=num_tokens,
        vocabulary_size=sum(words_by_count),
        discounts=[estimate_discounts(histogram[1:5]) for histogram in histograms],
        unigram_followers=[total, num_singletons, num_doubletons, sum(higher_bins)],
    )
    write_marker(spark, f"{folder}/model.json", asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load the model from ``folder``, which may differ from the folder it was fitted in."""
    metadata = read_marker(spark, f"{folder}/model.json")
    if not metadata:
        raise FileNotFoundError(f"no finished language model in {folder}")
    return KneserNeyModel(**{**metadata, "folder": folder})


def score_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an add-one
    unigram baseline. All out-of-vocabulary words share one extra vocabulary entry. A null or empty text
    consists of only its end token. Duplicate rows and rows with null ids are scored like any other row.
    """
    scores = map_texts(
        docs, model.score_texts, _SCORE_SCHEMA, chunk_bytes=TEXT_BYTES_PER_STEP // 2
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts for an n-gram order from the number of n-grams with counts of 1, 2, 3 and 4."""
    if min(counts_of_counts) == 0:
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _vocabulary_table(folder: str, shards: int) -> SortedHashTable:
    return SortedHashTable(f"{folder}/vocabulary", shards, columns=2, tail_bits=64)


def _ngram_tables(folder: str, shards: int, order: int) -> list[SortedHashTable]:
    orders = range(1, order + 1)
    return [
        SortedHashTable(f"{folder}/{n}-grams", shards, columns=1 if n == order else 5)
        for n in orders
    ]


def _count_histograms(
    spark: SparkSession, tables: Sequence[SortedHashTable]
) -> list[tuple[int, ...]]:
    """Return each table's total count, followed by its number of entries with counts of 1, 2, 3, 4 and 5+."""

    def summarise_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                columns = (table.column(shard, 0) for table in tables)
                stats = [
                    [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
                    for counts in columns
                ]
                yield pa.record_batch(
                    {"number": np.arange(len(tables)), "figures": stats}
                )

    num_shards = tables[0].shards
    shard_ids = spark.range(
        num_shards, numPartitions=min(num_shards, spark.sparkContext.defaultParallelism)
    )
    shard_stats = shard_ids.mapInArrow(
        summarise_shards, "number long, figures array<long>"
    )
    totals = shard_stats.groupBy("number").agg(
        *(F.sum(F.col("figures")[i]) for i in range(6))
    )
    return [tuple(row[1:]) for row in sorted(totals.collect())]
