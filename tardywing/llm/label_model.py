"""A generative model of noisy votes, for weak supervision (Ratner et al., 2016).

Every vote is conditioned on the latent class. Voters (labelling functions) that share words make
correlated errors, so each vote also depends on one other voter's; the dependencies form the tree with
maximum mutual information (Chow and Liu, 1968). Expectation maximisation (EM) estimates the tree, the
accuracies and the class balance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.llm.arrays import as_matrix, sigmoid
from tardywing.llm.frames import stored
from tardywing.operators.tally import COPIES_COLUMN, count_by_row

NEGATIVE, POSITIVE, ABSTAIN = 0, 1, 2
UNLABELLED = -1

_NUM_OUTCOMES = 3
_PSEUDO_COUNT = 1.0
# Each vote collected to the driver takes about 50 bytes during fitting.
_MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class LabelModel:
    """Class priors, each voter's parent in the dependency tree, and pairwise joint vote probabilities.

    ``pairs`` is indexed by class, voter, vote, other voter and other vote. The root is its own parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    pairs: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of ``votes``."""
        marginals = _vote_marginals(self.pairs)
        log_joint = np.log(self.prior)[:, None] + np.zeros(len(votes))
        for voter, parent in enumerate(self.parents):
            vote = votes[:, voter]
            parent_vote = votes[:, parent]
            if voter == parent:
                log_joint += np.log(marginals[:, voter, vote])
            else:
                log_joint += np.log(
                    self.pairs[:, voter, vote, parent, parent_vote]
                    / marginals[:, parent, parent_vote]
                )
        return sigmoid(log_joint[POSITIVE] - log_joint[NEGATIVE])

    def accuracies(self) -> np.ndarray:
        """Return each voter's probability of matching the latent class, given that it does not abstain."""
        joint = self.prior[:, None, None] * _vote_marginals(self.pairs)[:, :, :ABSTAIN]
        return (
            joint[NEGATIVE, :, NEGATIVE] + joint[POSITIVE, :, POSITIVE]
        ) / joint.sum(axis=(0, 2))

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix of the voters' positive votes, controlling for the class."""
        positive_probs = _vote_marginals(self.pairs)[:, :, POSITIVE]
        class_cov = (
            self.pairs[:, :, POSITIVE, :, POSITIVE]
            - positive_probs[:, :, None] * positive_probs[:, None, :]
        )
        covariance = np.tensordot(self.prior, class_cov, 1)
        np.fill_diagonal(
            covariance, self.prior @ (positive_probs * (1 - positive_probs))
        )
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, iterations: int = 25
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, weighted by their ``counts``.

    ``labels`` holds each row's true class or ``UNLABELLED``. Labelled rows anchor the latent class; the
    rest are initialised from their number of positive votes. Without anchors, the tree alone could explain
    the voters' agreement, so if a class has no labelled row, rows with unambiguous votes are pseudo-labelled.
    """
    model = None
    has_both_classes = {NEGATIVE, POSITIVE} <= set(labels.tolist())
    for _ in range(iterations):
        model = _maximisation_step(
            _expected_pair_counts(model, has_both_classes, votes, counts, labels)
        )
    return model


def fit_label_model_distributed(
    votes_df: DataFrame,
    num_voters: int,
    iterations: int = 25,
    max_cells: int = _MAX_CELLS,
) -> LabelModel:
    """Fit the model of :func:`fit_label_model` on a DataFrame of ``votes`` and ``label`` (null if unlabelled).

    All rows are used, with duplicates first aggregated into counts. If at most ``max_cells`` votes remain,
    they are collected to the driver once. Otherwise each iteration aggregates on the executors, which
    gives the same model.
    """
    distinct_df = stored(
        count_by_row(
            votes_df.select(
                "votes", F.coalesce("label", F.lit(UNLABELLED)).alias("label")
            )
        )
    )
    num_rows, labels = distinct_df.agg(F.count("*"), F.collect_set("label")).first()
    if num_rows * num_voters <= max_cells:
        return fit_label_model(
            *_to_vote_arrays(distinct_df.toArrow(), num_voters), iterations
        )
    model = None
    has_both_classes = {NEGATIVE, POSITIVE} <= set(labels)
    for _ in range(iterations):
        model = _maximisation_step(
            _aggregate_pair_counts(model, has_both_classes, distinct_df, num_voters)
        )
    return model


def _to_vote_arrays(
    table: pa.Table, num_voters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        as_matrix(table["votes"], num_voters),
        table[COPIES_COLUMN].to_numpy(),
        table["label"].to_numpy(),
    )


def _aggregate_pair_counts(
    model: LabelModel | None,
    has_both_classes: bool,
    distinct_df: DataFrame,
    num_voters: int,
) -> np.ndarray:
    """Sum the expected pair counts over a DataFrame. Each task emits one value per cell, whatever its row count."""
    shape = (2, num_voters * _NUM_OUTCOMES, num_voters * _NUM_OUTCOMES)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros(shape)
        for batch in batches:
            pair_counts += _expected_pair_counts(
                model, has_both_classes, *_to_vote_arrays(pa.table(batch), num_voters)
            )
        yield pa.record_batch(
            {"cell": np.arange(pair_counts.size), "seen": pair_counts.ravel()}
        )

    cells = (
        distinct_df.mapInArrow(sum_partition, "cell long, seen double")
        .groupBy("cell")
        .agg(F.sum("seen").alias("seen"))
    )
    return cells.toArrow().sort_by("cell")["seen"].to_numpy().reshape(shape)


def _expected_pair_counts(
    model: LabelModel | None,
    has_both_classes: bool,
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Count vote co-occurrences per class, weighting each row by its class posterior (the E-step)."""
    positive_votes = (votes == POSITIVE).sum(axis=1)
    if not has_both_classes:
        conditions = [
            labels != UNLABELLED,
            positive_votes > 1,
            (votes == NEGATIVE).all(axis=1),
        ]
        labels = np.select(conditions, [labels, POSITIVE, NEGATIVE], UNLABELLED)
    predicted_probs = (
        model.posterior(votes) if model else sigmoid(3.0 * (positive_votes - 1.5))
    )
    posterior = np.where(labels == UNLABELLED, predicted_probs, labels)
    indicators = np.eye(_NUM_OUTCOMES)[votes].reshape(
        len(votes), votes.shape[1] * _NUM_OUTCOMES
    )
    return np.stack(
        [
            (indicators.T * (counts * weights)) @ indicators
            for weights in (1 - posterior, posterior)
        ]
    )


def _maximisation_step(pair_counts: np.ndarray) -> LabelModel:
    """Estimate the model from expected pair counts, whose diagonal holds the individual vote counts.

    Both classes are smoothed towards the overall vote frequencies, so an unseen vote favours neither.
    """
    num_voters = pair_counts.shape[1] // _NUM_OUTCOMES
    vote_counts = pair_counts.diagonal(axis1=1, axis2=2)
    class_counts = vote_counts[:, :_NUM_OUTCOMES].sum(axis=1)
    vote_rates = (vote_counts.sum(axis=0) + 1) / (class_counts.sum() + _NUM_OUTCOMES)
    totals = class_counts + _PSEUDO_COUNT
    pairs = (pair_counts + _PSEUDO_COUNT * np.outer(vote_rates, vote_rates)) / totals[
        :, None, None
    ]
    prior = totals / totals.sum()
    pairs = pairs.reshape(2, num_voters, _NUM_OUTCOMES, num_voters, _NUM_OUTCOMES)

    marginals = _vote_marginals(pairs)
    marginal_products = marginals[:, :, :, None, None] * marginals[:, None, None, :, :]
    mutual_information = np.einsum(
        "c,civjw->ij", prior, pairs * np.log(pairs / marginal_products)
    )
    return LabelModel(prior, _maximum_spanning_tree(mutual_information), pairs)


def _vote_marginals(pairs: np.ndarray) -> np.ndarray:
    """Return the marginal vote probabilities, indexed by class, voter and vote."""
    return pairs[:, :, :, 0, :].sum(axis=-1)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
