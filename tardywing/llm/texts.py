"""Helpers for passing texts to tasks as UTF-8 bytes and for vectorised word tokenisation."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tardywing.llm.arrays import mix64

# Byte translation tables. The first maps all ASCII whitespace to spaces; the second also lowercases A-Z.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
LOWERCASE_TRANSLATION = WHITESPACE_TRANSLATION.lower()

CHUNK_BYTES = 1 << 19

_PADDING = b"    "
_EIGHT_SPACES = np.uint64(int.from_bytes(_PADDING * 2))
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD = 32


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a composite key from a document's ID and a hash of its text.

    The key is never null. Duplicate rows share a key; rows with different texts do not, even with equal or null IDs.
    """
    text_hash = F.unhex(F.lpad(F.hex(F.xxhash64(text_bytes())), 16, "0"))
    return F.concat(
        text_hash, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with at most ``chunk_bytes`` of ``text``. A longer text gets its own slice."""
    for batch in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy())]
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right"))
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[list[bytes]], Sequence],
    schema: str,
    carry: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each row of ``docs`` to the ``carry`` columns followed by the ``schema`` columns, without a shuffle.

    ``map_fn`` takes a list of complete texts and returns one sequence of values per column of ``schema``.
    """
    input_df = docs.select(*carry, text_bytes().alias("text"))
    result_schema = StructType.fromDDL(schema)
    names = input_df.columns[:-1] + result_schema.names
    types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            result_columns = map(pa.array, map_fn(chunk["text"].to_pylist()), types)
            yield pa.record_batch([*chunk.columns[:-1], *result_columns], names=names)

    return input_df.mapInArrow(
        map_batches, StructType(input_df.schema.fields[:-1] + result_schema.fields)
    )


class TextBlock:
    """Texts concatenated into one buffer, each padded with spaces on both sides.

    Words are runs of non-space bytes after applying ``translation``. Text ``i`` covers the bytes
    from ``byte_bounds[i]`` and the words from ``word_bounds[i]``, each up to the next bound.
    """

    def __init__(self, texts: Sequence[bytes], translation: bytes):
        self._buffer = (_PADDING + (2 * _PADDING).join(texts) + 3 * _PADDING).translate(
            translation
        )
        in_word = np.frombuffer(self._buffer, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.byte_bounds = np.cumsum(
            [0] + [len(text) + 2 * len(_PADDING) for text in texts]
        )
        self.word_bounds = np.searchsorted(self._starts, self.byte_bounds)

    def four_grams(self) -> np.ndarray:
        """Return the byte 4-gram at each position as a little-endian integer. No 4-gram spans two texts."""
        return np.ndarray(
            self.byte_bounds[-1], "<u4", self._buffer, strides=(1,)
        ).copy()

    def words_at(self, text_index: int, offsets: np.ndarray) -> np.ndarray:
        """Map each byte offset in a text to the index of the word containing it, or else of the next word."""
        start, end = self.word_bounds[text_index : text_index + 2]
        word_ends = self._starts[start:end] + self._lengths[start:end]
        return np.searchsorted(
            word_ends, self.byte_bounds[text_index] + len(_PADDING) + offsets, "right"
        )

    def word_heads(self) -> np.ndarray:
        """Return the first eight bytes of each word, packed into a little-endian integer."""
        return self._eight_bytes(self._starts, self._lengths)

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.word_heads())
        pending = np.flatnonzero(self._lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = self._lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._eight_bytes(self._starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        spans = zip(self._starts[pending].tolist(), self._lengths[pending].tolist())
        long_words = (self._buffer[start : start + length] for start, length in spans)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes per start. Spaces map to zero and never occur in words, so padding is unambiguous."""
        windows = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=(1,))
        return (windows[starts] ^ _EIGHT_SPACES) & _PREFIX_MASKS.take(
            lengths, mode="clip"
        )
