"""Small synthetic test corpora, with text generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.session import create_small_df

_SYLLABLES = ["ba", "ko", "mi", "ren", "sa", "tu", "lö", "né", "vi", "dor", "en", "ich"]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row score label digest fingerprint spans piece start size anchor holder lane group copies copy_no "
    "n_tokens ticket hits words left cut kept root first offset cluster _salt odd.name address finding"
).split()

# Null, empty and blank texts, unusual whitespace, multibyte characters, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "One"),
    (-5, "ÉCOLE école\u00a0joined \x1c a\x00b a 😀😀 漢字"),
    (-6, "the same row twice"),
    (-6, "the same row twice"),
    (-6, "another text under that id"),
    (None, "a text without an id"),
    (-7, "x" * 70 + " " + "x" * 69 + "y " + "x" * 8 + " " + "x" * 9 + " " + "x" * 32),
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word.capitalize() + ".\n" if rng.random() < 0.1 else word for word in words
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a column for each name in CONFLICTING_COLUMN_NAMES."""
    conflicting_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_small_df(spark, rows, "doc_id long, text string")
        .repartition(partitions)
        .select("*", *conflicting_cols)
    )


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()
