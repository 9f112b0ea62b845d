"""Repeated window detection in a block of bytes using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed from the BWT in increasing order, by breadth-first
backward extension of suffix array intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013).
Deduplication only needs to know whether an LCP reaches the minimum length, so the search stops there.
"""

import numpy as np

# Two ranks and a position fit in one 64-bit sort key.
_POSITION_BITS = 21
MAX_BLOCK_BYTES = 1 << _POSITION_BITS
_LEADING_BYTES = 5


def find_repeated_windows(
    text: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in ``text`` whose window of ``length`` bytes occurs more than once.

    ``weights`` is the number of occurrences each position represents. It must be 0 where no window starts.
    """
    suffixes = suffix_array(text, length)
    is_group_start = lcp_array(text[suffixes - 1], length) < length
    group_ids = np.cumsum(is_group_start) - 1
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffixes] = (np.bincount(group_ids, weights[suffixes]) > 1)[group_ids]
    return is_repeated & (weights > 0)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of a cyclic text, sorted by at least their next ``depth`` bytes.

    Uses prefix doubling: each pass doubles the sorted length and re-sorts only the suffixes still tied.
    """
    size = len(text)
    if not 0 < size <= MAX_BLOCK_BYTES:
        raise ValueError(f"a block must have from 1 to {MAX_BLOCK_BYTES} bytes")
    keys = np.zeros(size, np.int64)
    for offset in range(_LEADING_BYTES):
        keys <<= 8
        keys |= np.roll(text, -offset)
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    slots = np.arange(size, dtype=np.int32)
    starts = np.arange(size)
    sorted_length = _LEADING_BYTES
    while True:
        keys <<= _POSITION_BITS
        keys |= starts
        keys.sort()
        suffixes[slots] = starts = keys & (MAX_BLOCK_BYTES - 1)
        keys >>= _POSITION_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        if sorted_length >= depth or is_boundary.all():
            return suffixes
        ranks[starts] = first_slots = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(tied)
        starts = starts.take(tied)
        keys = first_slots.take(tied).astype(np.int64)
        keys <<= _POSITION_BITS
        keys |= np.roll(ranks, -sorted_length).take(starts)
        sorted_length *= 2


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The queue holds the intervals of substrings of the current length. Prepending a byte gives an
    interval of the next length. If no shorter substring's interval ended at the same index, the LCP
    of the suffixes on either side of that boundary is the current length, and the new interval is queued.

    Most intervals lie within one run of equal bytes. These have a single extension, found in one step.
    """
    zeros_by_bit = _wavelet_matrix(bwt)
    last_to_first = np.empty(len(bwt), np.int32)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    run_ids = np.cumsum(np.append(False, bwt[1:] != bwt[:-1]), dtype=np.int32)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    queue = np.array([[0], [len(bwt)]], np.int32)
    for length in range(max_lcp):
        in_one_run = run_ids.take(queue[0]) == run_ids.take(queue[1] - 1)
        extended = queue.compress(in_one_run, axis=1)
        extended += last_to_first.take(extended[0]) - extended[0]
        if not in_one_run.all():
            branches = _extend_backwards(
                zeros_by_bit, queue.compress(~in_one_run, axis=1)
            )
            extended = np.concatenate([extended, branches], axis=1)
        queue = extended.compress(lcp.take(extended[1]) == max_lcp, axis=1)
        if not queue.size:
            break
        lcp[queue[1]] = length
    return lcp[:-1]


def _wavelet_matrix(bwt: np.ndarray) -> list[np.ndarray]:
    """Return cumulative zero counts per bit, lowest first, with the bytes stably sorted by the lower bits."""
    zeros_by_bit = []
    for bit in range(8):
        is_zero = bwt & (1 << bit) == 0
        zero_counts = np.zeros(len(bwt) + 1, np.int32)
        np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
        zeros_by_bit.append(zero_counts)
        bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])
    return zeros_by_bit


def _extend_backwards(
    zeros_by_bit: list[np.ndarray], intervals: np.ndarray
) -> np.ndarray:
    """Extend each interval (a column of start and end) backwards by every distinct byte that precedes it.

    The eight levels together sort the BWT stably by byte, which gives its last-to-first (LF) mapping.
    """
    for zero_counts in zeros_by_bit:
        zero_ranks = zero_counts.take(intervals)
        intervals = np.concatenate(
            [zero_ranks, intervals - zero_ranks + zero_counts[-1]], axis=1
        )
        intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
    return intervals
