"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Null text is
treated as empty, duplicate rows are removed during exact deduplication, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.llm.exact_dedup import drop_exact_duplicates
from tardywing.llm.frames import stored
from tardywing.llm.packing import pack_documents
from tardywing.llm.quality import filter_by_quality_score
from tardywing.llm.queries import QUALITY_THRESHOLD, quality_model, read_documents
from tardywing.llm.repeated_spans import MIN_PASSAGE_WORDS, remove_repeated_spans
from tardywing.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality_score(
        docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component of SimHash matches."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated spans and drop documents that end up empty.

    A span qualifies if it has at least 400 bytes or at least ``MIN_PASSAGE_WORDS`` words.
    If the ``n_chars`` column is present, it is recomputed from the remaining text.
    """
    deduplicated_df = remove_repeated_spans(docs, min_words=MIN_PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with ``sequence_id``, ``offset`` and ``text``.

    Each source appears at most once per sequence. Near duplicates were removed upstream, so the only
    duplicates left to separate are texts that became identical after span removal.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
