"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tardywing.llm import ngram_counts
from tardywing.llm.hash_table import SortedHashTable
from tardywing.llm.kneser_ney import (
    estimate_discounts,
    fit_language_model,
    load_language_model,
    score_perplexity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.tokens = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(list)
        self.discounts = {}
        for n, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(
                    [counts_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
        self.contexts = {
            context: (
                sum(counts),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)] for count in counts
                ),
            )
            for context, counts in self.followers.items()
        }

    def grams(self, text):
        tokens = (
            ["start"] * (self.order - 1) + encode_utf8(text).lower().split() + ["end"]
        )
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        if ngram[:-1] not in self.contexts:
            return self.probability(ngram[1:])
        (total, discount_mass), count = (
            self.contexts[ngram[:-1]],
            self.counts[len(ngram)][ngram],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


TRAINING_ROWS = (
    [(seed, generate_prose(seed % 25, 10 * seed)) for seed in range(30)]
    + EDGE_CASE_DOCUMENTS
    + [(99, generate_prose(99, 3_000))]
)
UNSEEN_ROWS = [(100, generate_prose(100, 300)), (101, "wholly unknown words")]


def assert_scores_match_reference(spark, model, order):
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], order)
    actual = score_perplexity(
        create_documents_df(spark, TRAINING_ROWS + UNSEEN_ROWS), model
    ).collect()
    expected = sorted(
        (doc_id or 0, *reference.scores(text))
        for doc_id, text in TRAINING_ROWS + UNSEEN_ROWS
    )
    np.testing.assert_allclose(
        sorted((row.doc_id or 0, *row[1:5]) for row in actual), expected, rtol=1e-9
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_model(spark, order):
    assert_scores_match_reference(
        spark,
        fit_language_model(create_documents_df(spark, TRAINING_ROWS), order),
        order,
    )


def test_saved_model_is_independent_of_sharding_fan_out_and_window_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "_FAN_OUT", 3)
    monkeypatch.setattr(ngram_counts, "TOKENS_PER_STEP", 500)
    model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS),
        folder=str(tmp_path),
        entries_per_shard=700,
    )
    assert model.ngram_shards > 9 and model.vocabulary_shards > 1
    assert_scores_match_reference(
        spark, load_language_model(spark, str(tmp_path)), order=3
    )


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceModel([text for _, text in TRAINING_ROWS], 3)
    for context in [
        ("start", "start"),
        (b"ba", b"ko"),
        (b"never", b"ba"),
        (b"never", b"seen"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, "unknown"]
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 25, 10]) == pytest.approx([0.5, 1.25, 2.2])
    assert (
        estimate_discounts([100, 50, 0, 0])
        == estimate_discounts([100, 1, 90, 5])
        == [0.5, 1.0, 1.5]
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert score_perplexity(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert score_perplexity(create_documents_df(spark, []), model).collect() == []


def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(tmp_path):
    rng = np.random.default_rng(1)
    keys = np.unique(
        np.append(
            rng.integers(0, 2**64, 5_000, np.uint64),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    columns = rng.integers(1, 2**40, (2, len(keys)), np.uint64)
    table = SortedHashTable(str(tmp_path), shards=3, columns=2)
    for shard in range(3):
        shard_mask = table.shard_of(keys) == shard
        table.write(shard, keys[shard_mask], columns[:, shard_mask])
    assert np.array_equal(table.lookup(keys[::-1]), columns.T[::-1])
    assert not table.lookup(rng.integers(0, 2**64, 5_000, np.uint64)).any()
