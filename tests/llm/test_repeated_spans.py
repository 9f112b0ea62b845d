"""Test suffix array deduplication against a brute-force count of sliding windows."""

import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tardywing.llm import queries
from tardywing.llm.bwt import lcp_array, suffix_array
from tardywing.llm.repeated_spans import remove_repeated_spans, repeated_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)
from tests.support import row_multiset


def reference_repeated_spans(rows, length):
    texts = [encode_utf8(text) for _, text in rows]
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def collect_repeated_spans(spark, rows, *args):
    result = repeated_spans(create_documents_df(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


def test_repeated_spans_match_reference(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=2_000))
    passage = generate_prose(1, 150)
    long_text = generate_prose(2, 14_000)
    rows = [
        *[
            (
                doc_id,
                generate_prose(10 + doc_id, 100)
                + passage
                + generate_prose(30 + doc_id, doc_id),
            )
            for doc_id in range(6)
        ],
        *[
            (10, "1" + letters[:400] + "2"),
            (11, "3" + letters[:400]),
            (12, letters[500:899]),
            (13, letters[500:899]),
        ],
        *[(14, letters[1000:1200]), (15, letters[1200:1400]), (16, letters[1000:1400])],
        *[
            (17, "z" * 400),
            (18, "y" * 401),
            (19, "periodic " * 60),
            (20, generate_prose(3, 90) + "|" + generate_prose(3, 90)),
        ],
        *[
            (21, long_text),
            (22, long_text[28_000:32_000]),
            (23, generate_prose(4, 90)),
            (23, generate_prose(4, 90)),
            (None, passage),
        ],
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_repeated_spans(spark, rows) == reference_repeated_spans(rows, 400)


def test_splitting_skewed_anchors_preserves_all_matches(spark):
    rng = random.Random(2)
    passage = generate_prose(5, 12)
    contexts = ["".join(rng.choices("ab", k=40)) for _ in range(300)]
    rows = [
        (i, contexts[i] + passage[: rng.randint(10, 70)] + contexts[i + 150])
        for i in range(150)
    ]
    rows += rows[:5]
    assert collect_repeated_spans(spark, rows, 50, 300) == reference_repeated_spans(
        rows, 50
    )


@pytest.mark.parametrize("length", [1, 9])
def test_short_min_lengths_match_reference_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=doc_id))) for doc_id in range(30)
    ] + EDGE_CASE_DOCUMENTS
    assert collect_repeated_spans(spark, rows, length) == reference_repeated_spans(
        rows, length
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # The two characters before the passage share their last UTF-8 byte, and the two after it share their first.
    passage = generate_prose(6, 100)
    rows = [
        (1, f"oneä{passage}éend"),
        (2, f"twoŤ{passage}èend"),
        (3, passage),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(1, "oneend"), (2, "twoend"), *EDGE_CASE_DOCUMENTS]
    )
    assert (
        row_multiset(remove_repeated_spans(create_documents_df(spark, rows)))
        == expected
    )


def word_windows(text, num_words):
    """Yield each word window's byte offsets, with and without trimming its first and last words at punctuation."""
    word_matches = list(re.finditer(rb"\S+", text))
    subtokens = [
        list(re.compile(rb"[0-9A-Za-z\x80-\xff]+").finditer(text, *word.span()))
        or [word]
        for word in word_matches
    ]
    for first, last in enumerate(range(num_words - 1, len(word_matches))):
        yield from product(
            {word_matches[first].start(), subtokens[first][-1].start()},
            {word_matches[last].end(), subtokens[last][0].end()},
        )


def reference_remove_passages(rows, length, num_words):
    texts = [encode_utf8(text) for _, text in rows]
    windows = [
        [*word_windows(text, num_words), *enumerate(range(length, len(text) + 1))]
        for text in texts
    ]
    counts = Counter(
        text[start:end]
        for text, bounds in zip(texts, windows)
        for start, end in set(bounds)
    )
    results = Counter()
    for (doc_id, original_text), text, bounds in zip(rows, texts, windows):
        removed_offsets = {
            offset
            for start, end in bounds
            if counts[text[start:end]] > 1
            for offset in range(start, end)
        }
        remaining_text = bytes(
            255 if offset in removed_offsets else byte
            for offset, byte in enumerate(text)
        ).decode(errors="ignore")
        if remaining_text or not removed_offsets:
            results[doc_id, remaining_text if removed_offsets else original_text] += 1
    return results


def reference_ids_with_repeats(rows, length, num_words):
    texts = [encode_utf8(text) for _, text in rows]
    bounds = [
        {*word_windows(text, num_words), *enumerate(range(length, len(text) + 1))}
        for text in texts
    ]
    windows = [
        [text[start:end] for start, end in doc_bounds]
        for text, doc_bounds in zip(texts, bounds)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return {
        doc_id
        for (doc_id, _), doc_windows in zip(rows, windows)
        if any(counts[window] > 1 for window in doc_windows)
    }


def test_report_flags_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    word_counts = {"s": 51, "t": 51, "f": 50}
    short_passage, other_passage, fifty_words = (
        " ".join(f"{letter}{i}" for i in range(num_words))
        for letter, num_words in word_counts.items()
    )
    long_word = "".join(random.Random(4).choices("abcdefgh", k=400))
    # The first document's passage is repeated only in a document that also has a removable span.
    rows = [
        (1, f"one {short_passage} end"),
        (2, f"two {short_passage} close<{long_word}"),
        (3, long_word),
    ]
    rows += [
        (4, f"four {other_passage} stop"),
        (5, other_passage),
        (6, f"six {fifty_words} finis"),
        (7, f"seven {fifty_words} last"),
        (8, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    report_df = queries.repeated_passages(spark, str(tmp_path))

    expected = [
        (1, 0, 1),
        (2, 400, 1),
        (3, 400, 1),
        (4, 0, 1),
        (5, 0, 1),
        (6, 0, 0),
        (7, 0, 0),
        (8, 0, 0),
    ]
    assert row_multiset(
        report_df.select("doc_id", "n_removed", "has_repeat")
    ) == Counter(expected)


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_word_level_passage_removal_matches_reference(spark, block_bytes):
    rng = random.Random(7)
    shared_text = "c d e f g h i j k l"
    words = ["a", "b", "a,", "(b", "a-b", "-", "é\n", "x" * 90]
    weights = [60, 20, 3, 3, 3, 1, 1, 1]
    rows = [
        (doc_id, " ".join(rng.choices(words, weights, k=doc_id)))
        for doc_id in range(70)
    ]
    rows += [(100 + i, f"{i}<{i % 40} {shared_text} z>{i % 20}") for i in range(60)]
    rows += [
        (200, "q " * 12),
        (201, "r " * 13),
        (202, f"{generate_prose(8, 300).replace(' ', '_')}_1 {shared_text} z"),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, rows), 100, 12, block_bytes
    )
    assert row_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == reference_remove_passages(rows, 100, 12)


def test_empty_input_returns_no_spans(spark):
    assert collect_repeated_spans(spark, []) == Counter()


@pytest.mark.parametrize("limit", [1, 3, 12, 50])
def test_lcp_array_matches_common_prefixes_of_sorted_suffixes(limit):
    rng = random.Random(limit)
    texts = [b"a", b"aaaaaaa", b"abababab", b"banana", bytes(range(256)) * 2]
    for text in texts + [
        bytes(rng.choices([0, 1, 255], k=rng.randint(2, 200))) for _ in range(20)
    ]:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, limit)
        suffixes = [(text * (limit + 1))[start : start + limit] for start in order]
        assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)
        expected = [0] + [
            len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
        ]
        assert lcp_array(data[order - 1], limit).tolist() == expected
