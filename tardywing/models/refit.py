"""Warm-start refitting of a linear model, since MLlib accepts neither initial weights nor priors.

The model has only twelve weights, so Newton's method is practical: one distributed pass per iteration
computes the loss, gradient and Hessian, and it converges in about ten iterations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tardywing.functions.delays import CATEGORIES
from tardywing.models.features import FEATURES
from tardywing.models.linear import LinearModel
from tardywing.models.logistic import MAX_ITERATIONS
from tardywing.operators.tally import COPIES_COLUMN

WEIGHTS_SHAPE = (len(CATEGORIES), len(FEATURES) + 1)


@dataclass(frozen=True, eq=False)
class Penalty:
    """Quadratic penalty ``(w - centre) @ curvature @ (w - centre) / 2`` on the flattened weights ``w``."""

    centre: np.ndarray
    curvature: np.ndarray

    @classmethod
    def ridge(
        cls, on_coefficients: float = 1.0, on_intercepts: float = 0.0
    ) -> "Penalty":
        """Create an L2 penalty: half the sum of the squared weights, scaled by the given strengths."""
        strengths = np.full(WEIGHTS_SHAPE, on_coefficients)
        strengths[:, -1] = on_intercepts
        return cls(np.zeros(strengths.size), np.diag(strengths.ravel()))


@dataclass(frozen=True, eq=False)
class Evaluation:
    """A model with its objective value (summed cross-entropy plus penalty), gradient and Hessian."""

    model: LinearModel
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray


def refit(
    examples: DataFrame,
    model: LinearModel,
    penalty: Penalty | None = None,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 1e-6,
) -> tuple[Evaluation, Evaluation]:
    """Minimise the objective over ``distinct_examples``, starting from ``model`` and reusing its scaler.

    Returns the initial and final evaluations. Stops once the predicted relative improvement is within
    ``tolerance``. A step that does not reduce the objective is retried with more damping.
    """
    penalty = penalty or Penalty.ridge()
    initial = best = evaluate(examples, model, penalty)
    damping = 0.0
    for _ in range(max_iterations):
        if best.gradient @ _newton_step(best, 0.0) / 2 <= tolerance * max(
            best.objective, 1.0
        ):
            break
        step = _newton_step(best, damping)
        updated_model = LinearModel(
            model.scaler, best.model.weights - step.reshape(WEIGHTS_SHAPE)
        )
        candidate = evaluate(examples, updated_model, penalty)
        if candidate.objective < best.objective:
            best, damping = candidate, damping / 10
        else:
            damping = max(
                10 * damping, 4 * np.linalg.norm(best.gradient) / np.linalg.norm(step)
            )
    return initial, best


def evaluate(examples: DataFrame, model: LinearModel, penalty: Penalty) -> Evaluation:
    """Compute the objective of ``model`` and its derivatives in one pass over the examples."""
    size = model.weights.size
    (loss,), gradient, hessian = np.split(
        _aggregate_derivatives(examples, model), [1, 1 + size]
    )
    offset = model.weights.ravel() - penalty.centre
    penalty_gradient = penalty.curvature @ offset
    objective = float(loss + offset @ penalty_gradient / 2)
    return Evaluation(
        model,
        objective,
        gradient + penalty_gradient,
        hessian.reshape(size, size) + penalty.curvature,
    )


def _aggregate_derivatives(examples: DataFrame, model: LinearModel) -> np.ndarray:
    """Return the cross-entropy, gradient and Hessian as one flat array, summed from one array per partition."""
    weights = model.weights
    length = 1 + weights.size + weights.size**2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length)
        identity = np.eye(len(weights))
        for batch in batches:
            *features, target, counts = (column.to_numpy() for column in batch.columns)
            inputs = np.column_stack([*features, np.ones(len(batch))])
            logits = inputs @ weights.T
            log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            p = np.exp(log_p)
            one_hot = identity[target]
            weighted = inputs * counts[:, None]

            loss = -counts @ (one_hot * log_p).sum(axis=1)
            gradient = (p - one_hot).T @ weighted
            jacobian = p[:, :, None] * (identity - p[:, None, :])
            hessian = np.einsum(
                "nab,nij->aibj",
                jacobian,
                weighted[:, :, None] * inputs[:, None, :],
                optimize=True,
            )
            sums += np.concatenate([[loss], gradient.ravel(), hessian.ravel()])
        yield pa.RecordBatch.from_pydict({"sums": [sums]})

    standardised = examples.select(
        *model.scaler.standardised(), "target", COPIES_COLUMN
    ).toDF(*FEATURES, "target", COPIES_COLUMN)
    partials = standardised.mapInArrow(
        aggregate_partition, "sums array<double>"
    ).collect()
    return sum((np.array(row.sums) for row in partials), np.zeros(length))


def _newton_step(current: Evaluation, damping: float) -> np.ndarray:
    # The loss is invariant to shifting all intercepts equally, so the Hessian needs slight damping to be invertible.
    min_damping = 1e-12 * np.trace(current.hessian)
    return np.linalg.solve(
        current.hessian + (damping + min_damping) * np.eye(current.gradient.size),
        current.gradient,
    )
