"""Test byte-level BPE round trips and compare with a reference encoder that merges one pair at a time."""

import base64
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex

from tardywing.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from tardywing.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)
from tests.support import row_multiset

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, RANK_FILE)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def reference_bpe_encode(text, ranks):
    ids = []
    for piece in map(str.encode, regex.findall(SPLIT_PATTERN, text or "")):
        parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        ids += [ranks[part] for part in parts]
    return tuple(ids)


def test_token_ids_match_reference_and_decode_to_original_text(spark, codec, ranks):
    rows = [
        (1, generate_prose(1, 12_000)),
        (2, "it's <|endoftext|> 12345  \n\n x"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, reference_bpe_encode(text, ranks), encode_utf8(text))
        for doc_id, text in rows
    ]
    tokens_df = encode_texts(docs_df, codec)
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in tokens_df.collect()
    ) == Counter(row[:2] for row in expected)
    assert row_multiset(decode_ids(tokens_df, codec)) == Counter(
        row[::2] for row in expected
    )
    expected_packed = Counter(
        (doc_id, np.array(ids, "<u4").tobytes(), text) for doc_id, ids, text in expected
    )
    assert row_multiset(encode_and_decode(docs_df, codec)) == expected_packed


def test_splitting_at_every_safe_boundary_preserves_token_ids(codec):
    fragments = [
        *"ab1 \n\t\r.,'!/漢の。\u00a0\u2003\x1c\x85é",
        "'s",
        "'ll",
        "  ",
        " " * 300,
        "\n " * 150,
    ]
    for seed in range(200):
        text = "".join(random.Random(seed).choices(fragments, k=60)).encode()
        assert np.array_equal(codec.encode(text, part_characters=1), codec.encode(text))


@pytest.mark.parametrize(
    "unit, count", [(" ", 1_200_000), ("a", 300_000), ("漢字。", 50_000)]
)
def test_round_trips_long_text_without_word_boundaries(codec, unit, count):
    text = f"start{unit * count}end".encode()
    assert codec.decode(codec.encode(text)) == text


def test_decode_returns_raw_bytes_and_skips_nulls(spark, codec, ranks):
    rows = [(1, [ranks[b"\xf0"], None, ranks[b"\x9f"]]), (2, None), (3, [])]
    decoded_df = decode_ids(
        create_small_df(spark, rows, "doc_id long, ids array<int>"), codec
    )
    assert sorted(decoded_df.collect()) == [(1, b"\xf0\x9f"), (2, b""), (3, b"")]


def test_empty_input_returns_no_rows(spark, codec):
    assert encode_and_decode(create_documents_df(spark, []), codec).collect() == []
