"""Helpers for null-safe key comparison and hashing."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("_print_high", "_print_low")


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def row_hash(columns: Sequence[str], salt: str) -> Column:
    """Return a salted 64-bit hash of the columns.

    Spark's hash functions skip nulls, so (null, 5) and (5, null) collide. Including each
    column's null flag in the hash distinguishes them.
    """
    return F.xxhash64(
        F.lit(salt), *[part for name in columns for part in (F.isnull(name), name)]
    )


def fingerprint(columns: Sequence[str], salt: str = "") -> list[Column]:
    """Return a 128-bit hash, split across ``FINGERPRINT_COLUMNS``, to shuffle in place of a wide row.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    return [row_hash(columns, salt + name).alias(name) for name in FINGERPRINT_COLUMNS]
