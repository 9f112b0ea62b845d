"""Lexicon- and regex-based labelling functions (LFs) for toxicity.

Some are handwritten in English. The others are induced from labelled texts to cover other languages
and corpus-specific slurs. Induced terms are whole words, or stems that match inflected forms.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardywing.llm.arrays import hash_columns
from tardywing.llm.frames import stored
from tardywing.llm.texts import TextBlock, iter_chunks, map_texts

# Common abusive English terms, by category.
LEXICONS = {
    "name_calling": (
        "bastard buffoon clown coward cretin dimwit fool freak halfwit idiot idiots imbecile jerk loser losers "
        "moron morons scumbag twit"
    ),
    "contempt": "brainless despicable disgusting dumb idiotic moronic pathetic repulsive stupid ugly vile worthless",
    "dehumanising": "filth garbage maggot parasite parasites pig pigs scum subhuman trash vermin",
    "profanity": "arsehole asshole bitch bullshit crap damn dickhead fuck fucker fucking piss prick shit wanker",
}

# Regular expressions (RE2) for abuse that single-word lookups cannot detect.
PATTERNS = {
    "direct_insult": r"(?i)\byou(?:'re| are)? (?:an? |such an? |so )?(?:idiot|moron|loser|stupid|dumb|worthless|suck)",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|go (?:die|to hell)|shut up|hope you die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!",
}

WINDOW_WORDS = 500

# A term is a word hash (kind 0) or a word prefix (kind is the prefix length in bytes).
_TERM_KINDS = (0, 4, 5, 6, 8)
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_INDUCED = {
    kind: f"induced_stems_{kind}" if kind else "induced_words" for kind in _TERM_KINDS
}
_TENTATIVE = "induced_tentative"
_ANY = "any_lexicon"

# A word's lexicon membership is stored in a signed 64-bit mask, one bit per lexicon.
_MAX_LEXICONS = 63
_MAX_HITS_PER_TEXT = 3
# Log-likelihood ratio thresholds for including an induced term and for treating it as high confidence.
_SOME_EVIDENCE, _STRONG_EVIDENCE = 8.0, 16.0

Terms = Mapping[str, Sequence[tuple[int, int]]]


class LabellingFunctions:
    """Counts matches for each lexicon and pattern. ``names`` lists them in the same order as the counts."""

    def __init__(
        self, lexicons: Mapping[str, str], patterns: Mapping[str, str], induced: Terms
    ):
        self.definition = {
            "lexicons": dict(lexicons),
            "patterns": dict(patterns),
            "induced": dict(induced),
        }
        manual_terms = {
            name: [(0, term) for term in _hash_words(words)]
            for name, words in lexicons.items()
        }
        terms = {**manual_terms, **induced}
        terms[_ANY] = [
            term
            for name, entries in terms.items()
            if name != _TENTATIVE
            for term in entries
        ]
        if len(terms) > _MAX_LEXICONS:
            raise ValueError(
                f"with the induced ones and their union, there may be at most {_MAX_LEXICONS} lexicons"
            )
        self.names = [*terms, *patterns]
        self._patterns = list(patterns.values())
        self._lexicons = len(terms)

        # For each kind, map every term to a bitmask of the lexicons that contain it.
        masks = {kind: defaultdict(int) for kind in _TERM_KINDS}
        for bit, entries in enumerate(terms.values()):
            for kind, term in entries:
                masks[kind][term] |= 1 << bit
        self._terms = {
            kind: pd.Index(list(entries), np.int64) for kind, entries in masks.items()
        }
        self._marks = {
            kind: np.array([*entries.values(), 0]) for kind, entries in masks.items()
        }

    def count_hits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's word count and its match count per LF."""
        return self.count_hits_and_peaks(texts)[:2]

    def count_hits_and_peaks(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Like :meth:`count_hits`, plus each LF's maximum count of matches starting in any ``WINDOW_WORDS`` window."""
        block = TextBlock(texts, _LETTERS)
        masks = np.zeros(block.word_bounds[-1], np.int64)
        for kind, terms in _terms(block):
            masks |= self._marks[kind][self._terms[kind].get_indexer(terms)]
        match_indices = np.flatnonzero(masks)
        text_indices = np.searchsorted(block.word_bounds, match_indices, "right") - 1
        hits = [
            np.bincount(text_indices, masks[match_indices] >> bit & 1, len(texts))
            for bit in range(self._lexicons)
        ]
        column = pa.array(texts, pa.binary())
        hits += [
            pc.count_substring_regex(column, pattern).to_numpy()
            for pattern in self._patterns
        ]
        word_counts = np.diff(block.word_bounds)
        hits = np.column_stack(hits).astype(np.int64)

        # The peak equals the total count if there is at most one match or the text fits in one window.
        peaks = hits.copy()
        for row, lf_idx in np.argwhere(
            (hits > 1) & (word_counts > WINDOW_WORDS)[:, None]
        ):
            if lf_idx < self._lexicons:
                offsets = np.flatnonzero(
                    masks[block.word_bounds[row] : block.word_bounds[row + 1]] >> lf_idx
                    & 1
                )
            else:
                offsets = block.words_at(
                    row,
                    _match_starts(column[row], self._patterns[lf_idx - self._lexicons]),
                )
            peaks[row, lf_idx] = (
                np.searchsorted(offsets, offsets + WINDOW_WORDS)
                - np.arange(len(offsets))
            ).max()
        return word_counts, list(hits), list(peaks)


def induce_lexicons(sample_df: DataFrame, max_terms: int) -> Terms:
    """Build lexicons from the terms most strongly associated with label 1 in a sample of labelled texts.

    A term must occur in at least two toxic texts, and mostly in toxic texts. The top ``max_terms`` are
    kept, ranked by log-likelihood ratio against the null hypothesis that they are independent of the label.
    """
    lexicons = {name: [] for name in (*_INDUCED.values(), _TENTATIVE)}
    sample_df = _deduplicate_by_minhash(sample_df)
    text_bytes = F.octet_length("text")
    prior = sample_df.agg(
        F.try_divide(F.sum(text_bytes * F.col("label")), F.sum(text_bytes))
    ).first()[0]
    if not prior or prior == 1:
        return lexicons

    counts = sample_df.mapInArrow(
        _term_counts, "kind long, term long, texts long, toxic long, hits long"
    )
    totals = counts.groupBy("kind", "term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic", "hits"))
    )
    toxic, hits = F.col("toxic"), F.col("hits")
    llr = _log_likelihood_term(toxic, hits * prior) + _log_likelihood_term(
        hits - toxic, hits * (1 - prior)
    )
    candidates = totals.where(
        (F.col("texts") > 1) & (2 * toxic >= hits * (1 + prior))
    ).withColumn("evidence", llr)
    ranked_terms = candidates.where(F.col("evidence") >= _SOME_EVIDENCE).orderBy(
        F.desc("evidence"), "kind", "term"
    )
    for row in ranked_terms.limit(max_terms).collect():
        lexicons[
            _INDUCED[row.kind] if row.evidence >= _STRONG_EVIDENCE else _TENTATIVE
        ].append((row.kind, row.term))
    return lexicons


def _match_starts(text: pa.BinaryScalar, pattern: str) -> np.ndarray:
    """Return match byte offsets. Arrow does not expose them, so compare two copies with different match markers."""
    marked_copies = (
        pc.replace_substring_regex(text, pattern, marker + r"\0").as_py()
        for marker in "<>"
    )
    marker_offsets = np.flatnonzero(
        np.not_equal(*(np.frombuffer(copy, np.uint8) for copy in marked_copies))
    )
    return marker_offsets - np.arange(len(marker_offsets))


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one text per label and five-word-shingle MinHash, so near-duplicates do not inflate term counts."""

    def compute_minhashes(texts: Sequence[bytes]) -> list[list[int | None]]:
        block = TextBlock(texts, _LETTERS)
        word_hashes = np.pad(block.word_hashes(), (0, 5))
        spans = pairwise(block.word_bounds.tolist())
        shingles = hash_columns(
            word_hashes[offset : offset - 5] for offset in range(5)
        ).view(np.int64)
        return [
            [
                shingles[start : end - 4].min() if end - start > 4 else None
                for start, end in spans
            ]
        ]

    minhash_df = map_texts(
        sample_df, compute_minhashes, "family long", carry=["ticket", "label"]
    )
    keys_df = minhash_df.groupBy("label", F.coalesce("family", "ticket")).agg(
        F.min("ticket").alias("ticket")
    )
    # The sample size is bounded, so its keys are safe to broadcast.
    return stored(
        sample_df.join(F.broadcast(keys_df.select("ticket")), "ticket", "left_semi")
    )


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic document frequency and its hits in toxic texts and in all texts, capped per text."""
    for chunk in iter_chunks(batches, 4 << 20):
        block = TextBlock(chunk["text"].to_pylist(), _LETTERS)
        labels = chunk["label"].to_numpy()
        text_indices = np.repeat(np.arange(len(labels)), np.diff(block.word_bounds))
        for kind, terms in _terms(block):
            codes, unique_terms = pd.factorize(terms)
            pairs, hits = np.unique(
                codes * len(labels) + text_indices, return_counts=True
            )
            codes, toxic, hits = (
                pairs // len(labels),
                labels[pairs % len(labels)],
                np.minimum(hits, _MAX_HITS_PER_TEXT),
            )
            totals = [
                np.bincount(codes, weights).astype(np.int64)
                for weights in (toxic, toxic * hits, hits)
            ]
            names = ["kind", "term", "texts", "toxic", "hits"]
            yield pa.record_batch(
                [np.full(len(unique_terms), kind), unique_terms, *totals], names=names
            )


def _terms(block: TextBlock) -> Iterator[tuple[int, np.ndarray]]:
    prefixes = block.word_heads()
    for kind in _TERM_KINDS:
        yield kind, (
            prefixes & np.uint64((1 << 8 * kind) - 1) if kind else block.word_hashes()
        ).view(np.int64)


def _hash_words(words: str) -> list[int]:
    return TextBlock([words.encode()], _LETTERS).word_hashes().view(np.int64).tolist()
