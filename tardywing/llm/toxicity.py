"""Toxicity scoring with weak supervision.

Labelling functions (LFs), based on lexicons and regex patterns, vote on every document. A generative
label model estimates their accuracies and correlations from the votes across the whole corpus. Its
posterior probabilities are the soft labels for a logistic regression, which uses match density to
score cases where the votes are inconclusive. Only the labelling functions read the raw text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.llm.arrays import as_matrix, sigmoid
from tardywing.llm.frames import stored
from tardywing.llm.label_model import (
    ABSTAIN,
    NEGATIVE,
    POSITIVE,
    LabelModel,
    fit_label_model_distributed,
)
from tardywing.llm.labelled import get_valid_labels, sample_labelled_texts
from tardywing.llm.texts import map_texts
from tardywing.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    WINDOW_WORDS,
    LabellingFunctions,
    induce_lexicons,
)
from tardywing.sources.files import read_marker, write_marker

# An LF votes toxic if a text has at least two matches and at least one match per this many words.
_WORDS_PER_MATCH = 500
# It also votes toxic if one window has this many matches, regardless of text length. Two may co-occur by chance.
_PASSAGE_MATCHES = 3
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """The labelling functions, the fitted label model and the classifier weights."""

    voters: LabellingFunctions
    label_model: LabelModel
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_lexicon_examples: int = 8_000,
    max_terms: int = 10_000,
    max_classifier_examples: int = 50_000,
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on ``docs`` and return it with the document scores, as computed by :func:`score_toxicity`.

    Manual labels may cover few documents or none. They supervise the label model, and up to ``max_terms``
    terms are induced from a sample of ``max_lexicon_examples`` labelled texts. The label model is fitted on
    the votes of all rows, including duplicates, and the classifier is fitted on a sample of
    ``max_classifier_examples`` rows with their posterior labels. Null or conflicting labels are ignored.
    """
    induced = induce_lexicons(
        sample_labelled_texts(docs, labels, label_column, max_lexicon_examples),
        max_terms,
    )
    lfs = LabellingFunctions(lexicons, patterns, induced)
    matches_df = stored(_matches(docs, lfs))
    num_lfs = len(lfs.names)

    labelled_df = matches_df.join(
        get_valid_labels(labels, label_column), "doc_id", "left"
    )
    label_model = fit_label_model_distributed(
        labelled_df.select(_compute_votes(num_lfs), "label"), num_lfs
    )

    features = _build_features(num_lfs)
    sample_df = _deterministic_sample(
        matches_df, matches_df.count(), max_classifier_examples
    )
    sample = sample_df.select(
        _compute_votes(num_lfs), F.array(*features).alias("features")
    ).toArrow()
    posterior = label_model.posterior(as_matrix(sample["votes"], num_lfs))
    model = ToxicityModel(
        lfs,
        label_model,
        _fit_logistic(as_matrix(sample["features"], len(features)), posterior),
    )
    return model, _score_matches(matches_df, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text or a passage in it is toxic.

    Null and empty texts are scored as texts with no matches. Duplicate rows and rows with null IDs are
    scored like any other row.
    """
    return _score_matches(_matches(docs, model.voters), model)


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, model_dir: str
) -> None:
    """Save the model and its labelling functions to ``model_dir`` so later batches are scored consistently."""
    label_model = {
        name: array.tolist() for name, array in vars(model.label_model).items()
    }
    payload = {
        "voters": model.voters.definition,
        "label_model": label_model,
        "weights": model.weights.tolist(),
    }
    write_marker(spark, f"{model_dir}/toxicity.json", payload)


def load_toxicity_model(spark: SparkSession, model_dir: str) -> ToxicityModel:
    """Load the model saved in ``model_dir``."""
    payload = read_marker(spark, f"{model_dir}/toxicity.json")
    if not payload:
        raise FileNotFoundError(f"no finished toxicity model in {model_dir}")
    label_model = LabelModel(
        **{name: np.array(values) for name, values in payload["label_model"].items()}
    )
    return ToxicityModel(
        LabellingFunctions(**payload["voters"]),
        label_model,
        np.array(payload["weights"]),
    )


def _matches(docs: DataFrame, lfs: LabellingFunctions) -> DataFrame:
    return map_texts(
        docs,
        lfs.count_hits_and_peaks,
        "words long, hits array<long>, peaks array<long>",
    )


def _score_matches(matches_df: DataFrame, model: ToxicityModel) -> DataFrame:
    features = F.array(*_build_features(len(model.voters.names)))
    products = F.zip_with(
        features,
        F.lit(model.weights.tolist()),
        lambda feature, weight: feature * weight,
    )
    log_odds = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return matches_df.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def _deterministic_sample(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Return a deterministic sample. Pre-filtering by hash avoids fetching ``sample_size`` rows per partition."""
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(max(row_count, 1)))
    return (
        df.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, *df.columns)
        .limit(sample_size)
    )


def _has_passage(lf_idx: int) -> str:
    return f"peaks[{lf_idx}] >= {_PASSAGE_MATCHES}"


def _is_dense(lf_idx: int) -> str:
    return f"(hits[{lf_idx}] > 1 AND hits[{lf_idx}] * {_WORDS_PER_MATCH} >= words) OR {_has_passage(lf_idx)}"


def _compute_votes(num_lfs: int) -> Column:
    """Return each LF's vote: negative with no matches, positive if dense in the text or a window, else abstain."""
    votes = (
        f"CASE WHEN hits[{lf_idx}] = 0 THEN {NEGATIVE} WHEN {_is_dense(lf_idx)} THEN {POSITIVE} ELSE {ABSTAIN} END"
        for lf_idx in range(num_lfs)
    )
    return F.array(*map(F.expr, votes)).alias("votes")


def _build_features(num_lfs: int) -> list[Column]:
    """Build an intercept and, per LF, a match flag, a density flag and the log density excluding the first match.

    Density is the maximum over the whole text and its densest passage, so clean text cannot dilute a toxic passage.
    """
    features = ["1D"]
    for lf_idx in range(num_lfs):
        text_density = (
            f"greatest(hits[{lf_idx}] - 1, 0) * {_WORDS_PER_MATCH} / (words + 1)"
        )
        peak_density = f"if({_has_passage(lf_idx)}, (peaks[{lf_idx}] - 1) * {_WORDS_PER_MATCH} / {WINDOW_WORDS + 1}, 0)"
        log_density = f"log1p(greatest({text_density}, {peak_density}))"
        features += [
            f"double(hits[{lf_idx}] > 0)",
            f"double({_is_dense(lf_idx)})",
            log_density,
        ]
    return [F.expr(feature) for feature in features]


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + _L2_PENALTY * weights
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
