"""Duplicate detection for windows with a fixed word count and no minimum byte length.

Words are separated by ASCII whitespace. A window spans from the last alphanumeric run in its first word
to the first such run in its last word, so punctuation at its boundaries cannot hide a duplicate. The rest
of either boundary word is included in the duplicate range if it also repeats with the window.

Identical windows share their inner words. Anchors are computed from these words, and only these words
go through the Burrows-Wheeler transform.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tardywing.llm.arrays import hash_columns
from tardywing.llm.bwt import lcp_array, suffix_array
from tardywing.llm.texts import WHITESPACE_TRANSLATION, TextBlock

_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_LETTER = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_DIGEST_BYTES = 16
# Bits per dictionary-encoded string ID within a block, so that three IDs pack into one 64-bit key.
_NUMBER_BITS = 21


def word_segments(
    texts: Sequence[bytes], words: int, max_bytes: int, anchor_words: int
) -> Iterator[tuple]:
    """Yield each segment's text index, start, size, anchor, digest and whether it may contain duplicate windows.

    The anchor is the minimum hash over shingles of ``anchor_words`` inner words, or the hash of the
    window itself if it has too few inner words.
    """
    windows = _Windows(texts, words, max_bytes)
    if not windows.firsts.size:
        return
    num_shingles = words - 1 - anchor_words
    if num_shingles < 1:
        for text_idx, low, start, end, high in windows.places(slice(None), slice(None)):
            for first, last in sorted({(start, end), (low, end), (start, high)}):
                digest = hashlib.sha256(texts[text_idx][first:last]).digest()[
                    :_DIGEST_BYTES
                ]
                yield text_idx, first, last - first, int.from_bytes(
                    digest[:8], signed=True
                ), digest, False
        return

    hashes = TextBlock(texts, WHITESPACE_TRANSLATION).word_hashes()
    shingles = hash_columns(
        hashes[offset : len(hashes) - anchor_words + offset + 1]
        for offset in range(anchor_words)
    )
    min_hashes, span = shingles.view(np.int64), 1
    while span < num_shingles:
        step = min(span, num_shingles - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    anchors = min_hashes[windows.firsts + 1]
    indices = np.arange(len(windows.firsts))
    is_run_start = np.append(
        True, (anchors[1:] != anchors[:-1]) | (np.diff(windows.firsts) > 1)
    )
    firsts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_run_start)) % num_shingles == 0
    )
    lasts = np.append(firsts[1:], len(indices)) - 1
    for (text_idx, low, start, end, high), anchor in zip(
        windows.places(firsts, lasts), anchors[firsts].tolist()
    ):
        text = texts[text_idx]
        # Every window contains the middle of the segment. If two are identical, that substring occurs again later.
        is_periodic = text.find(text[start:end], start + 1, high) >= 0
        yield text_idx, low, high - low, anchor, hashlib.sha256(
            text[low:high]
        ).digest()[:_DIGEST_BYTES], is_periodic


def search_words(
    block: Sequence[tuple[bytes, int, bytes]], words: int, max_bytes: int
) -> pa.RecordBatch:
    """Return the byte ranges (``low`` to ``high``) covered by runs of duplicate windows in each segment."""
    digests, counts, texts = zip(*block)
    windows = _Windows(texts, words, max_bytes)
    firsts = windows.firsts
    ends = windows.word_ends
    weights = np.array(counts)[windows.owners]
    # Encode each word with its leading whitespace so that matches are byte-exact.
    inner_ids = _window_class_ids(
        windows.numbered(np.append(0, ends[:-1]), ends), words - 2
    )[firsts + 1]

    def flag_duplicates(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        _, class_ids = np.unique(
            (inner_ids << _NUMBER_BITS | heads) << _NUMBER_BITS | tails,
            return_inverse=True,
        )
        return (np.bincount(class_ids, weights) > 1)[class_ids]

    heads, full_heads = (
        windows.numbered(start, ends[firsts])
        for start in (windows.starts, windows.lows)
    )
    tails, full_tails = (
        windows.numbered(ends[firsts + words - 2], end)
        for end in (windows.ends, windows.highs)
    )
    low = (
        np.where(flag_duplicates(full_heads, tails), windows.lows, windows.starts)
        - windows.offsets
    )
    high = (
        np.where(flag_duplicates(heads, full_tails), windows.highs, windows.ends)
        - windows.offsets
    )
    is_duplicate = flag_duplicates(heads, tails)
    continues_run = np.concatenate(
        [
            [False],
            is_duplicate[1:] & is_duplicate[:-1] & (np.diff(firsts) == 1),
            [False],
        ]
    )
    is_run_start = is_duplicate & ~continues_run[:-1]
    is_run_end = is_duplicate & ~continues_run[1:]
    run_digests = pa.array(digests).take(windows.owners[is_run_start])
    return pa.record_batch(
        {"digest": run_digests, "low": low[is_run_start], "high": high[is_run_end]}
    )


class _Windows:
    """Sliding windows of ``words`` words and fewer than ``max_bytes`` bytes over concatenated texts.

    For each window, ``firsts`` is the index of its first word, ``owners`` the index of its text, and ``offsets``
    that text's byte offset in the buffer. ``starts`` and ``ends`` give its byte range, which ``lows`` and
    ``highs`` extend by up to ``max_bytes`` to cover the rest of its boundary words.
    Anything longer is handled by the search for windows of ``max_bytes`` bytes.
    """

    def __init__(self, texts: Sequence[bytes], words: int, max_bytes: int):
        self._buffer = b" ".join(texts)
        word_starts, self.word_ends = self._runs(_IN_WORD)
        run_starts, run_ends = self._runs(_IS_LETTER)
        starts = np.maximum(
            word_starts,
            np.append(0, run_starts)[np.searchsorted(run_starts, self.word_ends)],
        )
        ends = np.append(run_ends, len(self._buffer))[
            np.searchsorted(run_ends, word_starts, "right")
        ]
        ends = np.minimum(self.word_ends, ends)
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_starts, offsets))
        )

        lasts = np.arange(words - 1, len(starts))
        firsts = lasts - (words - 1)
        is_valid = (text_indices[firsts] == text_indices[lasts]) & (
            ends[lasts] - starts[firsts] < max_bytes
        )
        self.firsts = firsts[is_valid]
        lasts = lasts[is_valid]
        self.owners, self.starts, self.ends = (
            text_indices[lasts],
            starts[self.firsts],
            ends[lasts],
        )
        self.offsets = offsets[self.owners]
        self.lows = np.maximum(word_starts[self.firsts], self.starts - max_bytes)
        self.highs = np.minimum(self.word_ends[lasts], self.ends + max_bytes)

    def places(
        self, firsts: np.ndarray | slice, lasts: np.ndarray | slice
    ) -> Iterator[tuple[int, ...]]:
        """Return each run's text index and its offsets in that text: start, bounds of the windows' overlap, and end."""
        bounds = np.array(
            [
                self.lows[firsts],
                self.starts[lasts],
                self.ends[firsts],
                self.highs[lasts],
            ]
        )
        return zip(
            self.owners[firsts].tolist(), *(bounds - self.offsets[firsts]).tolist()
        )

    def numbered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Dictionary-encode sorted, non-overlapping byte ranges. IDs are equal if and only if the bytes are."""
        bounds = np.column_stack([starts, ends]).ravel()
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._buffer)]
        ranges_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return (
            ranges_and_gaps.dictionary_encode().indices.to_numpy()[::2].astype(np.int64)
        )

    def _runs(self, lookup_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        in_run = np.frombuffer(
            b"\0" + self._buffer.translate(lookup_table) + b"\0", bool
        )
        bounds = np.flatnonzero(in_run[1:] != in_run[:-1])
        return bounds[::2], bounds[1::2]


def _window_class_ids(word_ids: np.ndarray, length: int) -> np.ndarray:
    """Return an equivalence class ID per position, equal if and only if the next ``length`` word IDs are."""
    width = max(1, (int(word_ids.max()).bit_length() + 7) // 8)
    text = word_ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].ravel()
    order = suffix_array(text, width * length)
    class_ids = np.empty(len(text), np.int64)
    class_ids[order] = (
        np.cumsum(lcp_array(text[order - 1], width * length) < width * length) - 1
    )
    return class_ids[::width]
