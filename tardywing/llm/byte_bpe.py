"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.llm.texts import map_texts

# Pre-tokenises into contractions, letters, digits, symbols and whitespace. Merges stay within a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches transitions from non-whitespace to whitespace, and from a letter or digit to punctuation.
# No pre-token spans these, and SPLIT_PATTERN has no lookbehind, so splitting there changes no token.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\n\r])|(?<=[0-9A-Za-zぁ-ん一-龥])(?=[,.;:!?/、。，])"
)
# The lookahead in SPLIT_PATTERN overflows tiktoken's regex stack on very long whitespace runs.
# Unlike tiktoken, Python treats the four separator control characters as whitespace, so exclude them.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{256,}")

_PART_CHARACTERS = 1 << 16
_MAX_RANK_FILE_BYTES = 64 << 20


class BytePairCodec:
    """A BPE tokenizer backed by a rank file with one base64 token and its rank per line.

    The file is size-checked and read on the driver, then broadcast. A relative path is resolved
    against ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``. There are no
    special tokens: their strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), rank_file)
        if path.stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a rank file")
        self._rank_file = spark.sparkContext.broadcast(path.read_bytes())

    def __getstate__(self) -> dict:
        return {"_rank_file": self._rank_file}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self._rank_file.value.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(
        self, text: bytes, part_characters: int = _PART_CHARACTERS
    ) -> np.ndarray:
        """Encode UTF-8 text as token ids. Long texts are encoded in parts, with the same result."""
        decoded_text = text.decode(errors="replace")
        if len(decoded_text) <= part_characters:
            return _ids(self._splitting, decoded_text)
        parts = _split_at_safe_boundaries(decoded_text, part_characters)
        return np.concatenate([ids for part in parts for ids in self._part_ids(part)])

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to raw bytes, which may end in the middle of a character."""
        offsets = range(0, len(ids), _PART_CHARACTERS)
        return b"".join(
            self._splitting.decode_bytes(ids[i : i + _PART_CHARACTERS].tolist())
            for i in offsets
        )

    def _part_ids(self, part: str) -> Iterator[np.ndarray]:
        """Encode a part. A long whitespace run is one pre-token, minus its last character if more text follows."""
        start = 0
        for match in _LONG_SPACE.finditer(part):
            end = match.end() - (match.end() < len(part))
            yield _ids(self._splitting, part[start : match.start()])
            yield _ids(self._unsplit, part[match.start() : end])
            start = end
        yield _ids(self._splitting, part[start:])


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise the full text of each row of ``docs``, returning ``doc_id`` and the token ``ids``.

    A null or empty text has no ids, and invalid UTF-8 bytes are encoded as U+FFFD. Duplicate rows
    and rows with a null ``doc_id`` are encoded like any other row.
    """
    return map_texts(
        docs,
        lambda texts: [[codec.encode(text).astype(np.int32) for text in texts]],
        "ids array<int>",
    )


def decode_ids(tokens_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the token ``ids`` of each row, returning ``doc_id`` and the ``decoded`` bytes.

    Null arrays and null token ids produce no bytes. An id missing from the rank file raises an error.
    """
    non_null_ids = F.coalesce(
        F.array_compact(F.col("ids").cast("array<long>")), F.array()
    )
    ids_df = tokens_df.select("doc_id", non_null_ids.alias("ids"))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = pa.array(
                [codec.decode(ids.values.to_numpy()) for ids in batch["ids"]],
                pa.binary(),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return ids_df.mapInArrow(
        decode_batches, f"{ids_df.select('doc_id').schema.toDDL()}, decoded binary"
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Round-trip each text in one pass, so that callers can verify that tokenisation is lossless.

    Returns ``doc_id``, ``packed_ids`` and ``decoded``. The ids are those of :func:`encode_texts`,
    packed as little-endian unsigned 32-bit integers.
    """

    def round_trip(texts: Sequence[bytes]) -> list[list[bytes]]:
        encoded = [codec.encode(text) for text in texts]
        return [
            [ids.astype("<u4").tobytes() for ids in encoded],
            [codec.decode(ids) for ids in encoded],
        ]

    return map_texts(docs, round_trip, "packed_ids binary, decoded binary")


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=())


def _split_at_safe_boundaries(text: str, part_characters: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``part_characters`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + part_characters):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
