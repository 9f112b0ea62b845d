"""Jobs that run each corpus operator on the ``documents``, ``labels`` and ``embeddings`` tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.llm import (
    byte_bpe,
    exact_dedup,
    kneser_ney,
    packing,
    quality,
    repeated_spans,
    sharding,
    simhash,
)
from tardywing.llm.top_k import quantise, top_inner_products
from tardywing.llm.toxicity import fit_toxicity
from tardywing.session import create_scratch_folder
from tardywing.sources.datasets import read_input

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with a Kneser-Ney model trained on six of seven folds; ``held_out`` flags the other."""
    docs = read_documents(spark, data_dir)
    is_held_out = _fold_id(7) == 2
    model = kneser_ney.fit_language_model(docs.where(~is_held_out), order)
    return kneser_ney.score_perplexity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 64, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to evenly sized shards and return each document's location."""
    path = output_dir or f"{create_scratch_folder(spark)}/shards"
    sharded_df = sharding.write_shards(
        read_input(spark, data_dir, "documents"), path, range(shards)
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded_df.select("doc_id", "shard", "slot", size.alias("n_bytes"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.SubwordClassifier:
    """Train the quality classifier, holding out one of five label folds."""
    return quality.fit_quality_classifier(
        read_input(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    scores_df = quality.score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _to_predictions(scores_df, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    _, scores_df = fit_toxicity(
        read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    return _to_predictions(scores_df, TOXICITY_THRESHOLD)


def packing_plan(
    spark: SparkSession, data_dir: str, capacity: int = packing.SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into training sequences, each with at most one piece per source and near-duplicate cluster."""
    docs = read_documents(spark, data_dir)
    clusters_df = (
        simhash.near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("cluster"))
    )
    lengths_df = packing.count_tokens(docs, "doc_id", "source")
    return packing.pack_lengths(
        lengths_df.join(clusters_df, "doc_id", "left"), capacity
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the document to keep in each group."""
    groups_df = exact_dedup.exact_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """For each embedding whose id is divisible by ``query_step``, find the top ``k`` others by inner product."""
    vectors_df = quantise(read_input(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(
        vectors_df.where(F.col("vec_id") % query_step == 0), vectors_df, k
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_length: int = repeated_spans.MIN_LENGTH,
    min_words: int = repeated_spans.MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Return each document's repeated-span statistics and the digest of its deduplicated text.

    Only repeats of at least ``min_length`` bytes are removed. ``has_repeat`` is 1 if a document contains such
    a repeat, or a shorter one of at least ``min_words`` words, and 0 otherwise.
    """
    spans_df = repeated_spans.repeated_spans(
        read_documents(spark, data_dir), min_length, min_words=min_words
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return spans_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.col("has_repeat").cast("int"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    groups_df = simhash.near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    rank_file: str = "byte_bpe_multi_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    codec = byte_bpe.BytePairCodec(spark, rank_file, tokenizer_dir)
    return byte_bpe.encode_and_decode(read_documents(spark, data_dir), codec).select(
        "doc_id",
        F.expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Text processing is CPU-heavy, so repartition if there are fewer partitions than cores."""
    docs = read_input(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def _fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of the document id, treating a null id as an empty string."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % num_folds
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").where(_fold_id(5) != 0)


def _to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
