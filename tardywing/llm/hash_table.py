"""A read-only table mapping 64-bit hashes to rows of counts, stored as sharded, sorted arrays."""

import numpy as np
import pandas as pd

from tardywing.llm.arrays import hash_columns, positions_by_value
from tardywing.llm.shared_arrays import SharedArrays


class SortedHashTable:
    """A hash table whose shards store sorted hashes, each split into a bucket prefix and a tail.

    A directory holds the start offset of every bucket, so only the tails are stored and a lookup
    scans a few adjacent ones. With 32-bit tails, the false positive rate is about one in a billion;
    64-bit tails preserve the full hash. Rows of counts repeat heavily, so they are dictionary-encoded
    per shard with narrow integer codes. Counts are stored exactly.
    """

    def __init__(self, folder: str, shards: int, columns: int, tail_bits: int = 32):
        self.shards, self.columns = shards, columns
        self._parts = SharedArrays(folder)
        self._tail_bits = tail_bits

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each key."""
        return keys % np.uint64(self.shards)

    def write(self, shard: int, keys: np.ndarray, columns: np.ndarray) -> None:
        """Write a shard's distinct, ascending ``keys`` with their ``columns`` of counts."""
        bucket_bits = max(1, len(keys).bit_length() - 3)
        buckets, tails = self._split(keys, bucket_bits)
        codes, unique_hashes = pd.factorize(hash_columns(columns))
        row_index_by_code = np.empty(len(unique_hashes), np.intp)
        row_index_by_code[codes] = np.arange(len(codes))
        self._parts.publish(
            shard,
            directory=np.cumsum(
                np.bincount(buckets + 1, minlength=(1 << bucket_bits) + 1),
                dtype=np.uint32,
            ),
            # Pad with a sentinel so that lookups can safely read one past the last entry.
            tails=np.pad(tails, (0, 1)),
            codes=codes.astype(np.min_scalar_type(len(unique_hashes))),
            rows=columns[:, row_index_by_code]
            .T.astype(np.min_scalar_type(columns.max(initial=0)))
            .ravel(),
        )

    def column(self, shard: int, column_index: int) -> np.ndarray:
        """Return one column of counts for all entries in a shard."""
        arrays = self._parts.fetch(shard)
        return arrays["rows"][column_index :: self.columns].astype(np.int64)[
            arrays["codes"]
        ]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the row of counts for each key, or zeros if the key is missing."""
        result = np.zeros((len(keys), self.columns), np.int64)
        for shard, key_indices in positions_by_value(self.shard_of(keys)):
            arrays = self._parts.fetch(shard)
            directory = arrays["directory"]
            stored_tails = arrays["tails"]
            buckets, tails = self._split(
                keys[key_indices], (len(directory) - 1).bit_length() - 1
            )
            pos = directory[buckets].astype(np.intp)
            end = directory[buckets + 1]
            pending = np.flatnonzero((pos < end) & (stored_tails[pos] < tails))
            while pending.size:
                pos[pending] = next_pos = pos[pending] + 1
                pending = pending.compress(
                    (next_pos < end[pending])
                    & (stored_tails[next_pos] < tails[pending])
                )
            hits = np.flatnonzero((pos < end) & (stored_tails[pos] == tails))
            result[key_indices[hits]] = (
                arrays["rows"]
                .reshape(-1, self.columns)
                .take(arrays["codes"][pos[hits]], axis=0)
            )
        return result

    def lookup_repeated(self, keys: np.ndarray) -> np.ndarray:
        """Like :meth:`lookup`, but deduplicate the keys first, which is faster when few are distinct."""
        codes, unique_keys = pd.factorize(keys)
        return self.lookup(unique_keys).take(codes, axis=0)

    def _split(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        tails = keys << bucket_bits >> (64 - self._tail_bits)
        return (keys >> (64 - bucket_bits)).view(np.int64), tails.astype(
            f"uint{self._tail_bits}"
        )
