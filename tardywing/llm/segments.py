"""Split texts into segments such that equal windows get the same anchor, regardless of position.

A window's anchor is its minimizer: the minimum hash of its substrings of a fixed, shorter length (Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's bytes, and adjacent windows usually
share it. A segment is the text covered by consecutive windows with the same anchor.
"""

import hashlib
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 15
_DIGEST_BYTES = 16


class Segmenter:
    """Splits texts using windows of ``window_length`` bytes and anchors of ``anchor_length`` bytes."""

    def __init__(self, window_length: int, anchor_length: int):
        self._window = window_length
        self._anchor = anchor_length
        self._choices = window_length - anchor_length + 1
        size = _WINDOWS_PER_STEP + window_length
        self._powers = np.cumprod(np.full(size + 1, _BASE, np.uint64))[1:]
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        )

    def segments(self, text: bytes) -> Iterator[tuple[int, int, int, bytes, bool]]:
        """Yield each segment's start, size, anchor and digest, and whether it may contain duplicate windows."""
        for run_start, run_end, anchor in self._runs(text):
            for start in range(run_start, run_end, self._choices):
                num_windows = min(self._choices, run_end - start)
                segment = text[start : start + num_windows + self._window - 1]
                digest = hashlib.sha256(segment).digest()[:_DIGEST_BYTES]
                # Every window contains the middle of the segment, so if two are equal, the middle recurs later.
                is_periodic = (
                    segment.find(segment[num_windows - 1 : self._window], num_windows)
                    >= 0
                )
                if self._choices == 1:
                    anchor = int.from_bytes(digest[:8], signed=True)
                yield start, len(segment), anchor, digest, is_periodic

    def _runs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the start, exclusive end and anchor of each run of windows, processing long texts in chunks."""
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(text) - self._window + 1, _WINDOWS_PER_STEP):
            anchors = self._anchors(
                data[offset : offset + _WINDOWS_PER_STEP + self._window - 1]
            )
            last_indices = [
                *np.flatnonzero(anchors[1:] != anchors[:-1]).tolist(),
                len(anchors) - 1,
            ]
            ends = [offset + index + 1 for index in last_indices]
            yield from zip([offset, *ends], ends, anchors[last_indices].tolist())

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute each window's anchor: polynomial hashes from prefix sums, then a sliding minimum by doubling."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= self._inverse_powers[: len(hashes)]
        minima, width = hashes.view(np.int64), 1
        while width < self._choices:
            step = min(width, self._choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima
