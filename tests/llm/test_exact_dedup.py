"""Test tree-merge exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tardywing.llm import exact_dedup
from tardywing.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)
from tests.support import row_multiset

ROWS = [
    *[
        (doc_id, "a hot text" if doc_id % 3 == 0 else generate_prose(doc_id % 70, 20))
        for doc_id in range(300, 0, -1)
    ],
    *[
        (401, "a \t\n hot\x0btext"),
        (402, " a hot text"),
        (403, "A hot text"),
        (404, "a\u00a0hot text"),
        (405, " "),
    ],
    *[(406, "long\n" * 400_000), (407, "long  " * 400_000), (None, "a hot text")],
    *EDGE_CASE_DOCUMENTS,
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[
            hashlib.sha256(
                re.sub(rb"[\x20\x09-\x0D]+", b" ", encode_utf8(row[1]))
            ).digest()
        ].append(row)
    return groups


@pytest.mark.parametrize("partitions, compare_texts", [(1, False), (19, True)])
def test_duplicate_groups_match_reference(
    spark, monkeypatch, partitions, compare_texts
):
    monkeypatch.setattr(exact_dedup, "_MERGE_BYTES", 1 << 20)
    expected = Counter(
        (doc_id, rows[0][0], len(rows), index == 0, digest)
        for digest, rows in group_duplicates(ROWS).items()
        for index, (doc_id, _) in enumerate(rows)
    )
    assert (
        row_multiset(
            exact_duplicates(
                create_documents_df(spark, ROWS, partitions), compare_texts
            )
        )
        == expected
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    expected = Counter(
        (*rows[0], *CONFLICTING_COLUMN_NAMES)
        for rows in group_duplicates(ROWS).values()
    )
    assert (
        row_multiset(drop_exact_duplicates(create_documents_df(spark, ROWS)))
        == expected
    )


def test_shuffles_only_duplicated_texts(spark, monkeypatch):
    original_send = exact_dedup._send
    shuffled_bytes = spark.sparkContext.accumulator(0)

    def counting_send(entries, *args):
        entries = list(entries)
        shuffled_bytes.add(sum(len(text) for _, text, _, _ in entries))
        return original_send(entries, *args)

    monkeypatch.setattr(exact_dedup, "_send", counting_send)
    rows = [
        (doc_id, generate_prose(doc_id, 200) if doc_id % 3 else "a hot text")
        for doc_id in range(300)
    ]
    assert (
        drop_exact_duplicates(create_documents_df(spark, rows, partitions=2)).count()
        == 201
    )
    assert shuffled_bytes.value == 2 * len("a hot text")


def test_tolerates_repartitioning_between_passes(spark):
    digests = exact_dedup._compute_digests(
        create_documents_df(spark, ROWS, partitions=2)
    )
    groups_df = exact_dedup._merge_tree(
        create_documents_df(spark, ROWS, partitions=5), digests, compare_texts=True
    )
    expected = Counter(
        (digest, rows[0][0], len(rows))
        for digest, rows in group_duplicates(ROWS).items()
    )
    assert row_multiset(groups_df.select("digest", "keep_id", "group_size")) == expected


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_merge_raises_on_digest_collision():
    # Simulate a digest collision.
    runs = [[(b"digest", text, (False, 1, b"key"), 1)] for text in (b"one", b"other")]
    with pytest.raises(ValueError, match="same digest"):
        list(merge_runs(runs))
