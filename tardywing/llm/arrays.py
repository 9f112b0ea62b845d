"""Executor-side NumPy helpers shared by several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

HASH_SEED = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across one or more unsigned integer ``columns``."""
    hashes = HASH_SEED
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices, both in ascending order. Values must be non-negative."""
    if not len(values):
        return
    # Downcast because NumPy uses a linear-time radix sort for small integer types.
    values = values.astype(np.min_scalar_type(values.max()))
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    for positions in np.split(
        order, np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    ):
        yield int(values[positions[0]]), positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a NumPy matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * log_odds))
