"""Test the corpus jobs on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tardywing.llm import queries, queries_sql
from tests.llm.corpus import encode_utf8
from tests.llm.test_kneser_ney import ReferenceModel
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_repeated_spans import (
    reference_repeated_spans,
    reference_ids_with_repeats,
)
from tests.llm.test_simhash import (
    find_pairs_within_radius,
    reference_fingerprint,
    reference_connected_components,
)
from tests.support import assert_same_table, row_multiset, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def fold(doc_id, num_folds):
    return zlib.crc32(b"%d" % doc_id) % num_folds


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.nearest_embeddings, queries_sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["exact_copies", "nearest_embeddings"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_table(job(spark, data_dir), run_sql(data_dir, sql))


def test_language_model_fits_only_training_folds_and_beats_unigram_baseline(
    spark, data_dir, texts
):
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if fold(doc_id, 7) != 2], 3
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            fold(row.doc_id, 7) == 2,
            reference.tokens.total(),
        )
        expected = pytest.approx(reference.scores(texts[row.doc_id]))
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == expected
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    "job, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_agree_with_held_out_labels(spark, data_root, job, label):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    scores = job(spark, str(data_root / "sf0.1")).toPandas()
    assert scores.held_out.equals(
        scores.doc_id.map(lambda doc_id: fold(doc_id, 5) == 0)
    )
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).mean() > 0.95


def test_repeated_passages_match_sliding_window_reference(spark, data_dir, texts):
    ids_with_repeats = reference_ids_with_repeats(list(texts.items()), 400, 51)
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
            int(doc_id in ids_with_repeats),
        )
        for doc_id, size, spans, deduped_text in reference_repeated_spans(
            list(texts.items()), 400
        )
    )
    assert row_multiset(queries.repeated_passages(spark, data_dir)) == expected


def test_near_duplicates_match_brute_force_and_pack_into_separate_sequences(
    spark, data_dir, texts
):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_connected_components(
        fingerprints.values(), find_pairs_within_radius(set(fingerprints.values()), 2)
    )
    cluster_ids = {
        doc_id: min(
            other_id
            for other_id in fingerprints
            if fingerprints[other_id] in components[fp]
        )
        for doc_id, fp in fingerprints.items()
    }
    expected = Counter(
        (doc_id, f"{fp % 2**64:016x}", cluster_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    )
    assert row_multiset(queries.near_copies(spark, data_dir)) == expected

    plan = queries.packing_plan(spark, data_dir).collect()
    assert_valid_packing(plan, 2_048, ["source", "cluster"])
    assert {piece.doc_id: piece.cluster for piece in plan} == cluster_ids
    assert sum(piece.n_tokens for piece in plan) == sum(
        len(encode_utf8(text).split()) + 1 for text in texts.values()
    )


def test_shards_contain_every_document(spark, data_dir, texts):
    manifest_df = queries.shard_documents(spark, data_dir, shards=4).select(
        "doc_id", "n_bytes"
    )
    assert row_multiset(manifest_df) == Counter(
        (doc_id, len(encode_utf8(text))) for doc_id, text in texts.items()
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_tokenization_is_lossless(spark, data_dir, texts):
    digests_df = queries.token_digests(spark, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert row_multiset(digests_df) == Counter(
        (doc_id, hashlib.sha256(encode_utf8(text)).hexdigest())
        for doc_id, text in texts.items()
    )
