"""Test the quality classifier on held-out texts."""

import numpy as np
import pytest

from tardywing.llm import quality
from tardywing.llm.labelled import sample_labelled_texts
from tardywing.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)
from tests.support import row_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_text(seed):
    """Return (text, label): clean prose (1) or prose deliberately corrupted in one of three ways (0)."""
    words = generate_prose(seed, 40 + seed % 60).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in range(9)),
    ]
    return (corrupted_texts[seed % 9], 0) if seed % 9 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [(seed, generate_labelled_text(seed)[0]) for seed in range(300)]
        + EDGE_CASE_DOCUMENTS,
    )
    labels = [(seed, generate_labelled_text(seed)[1]) for seed in range(200)] + [
        (None, 1),
        (-1, None),
        (-6, 1),
        (999, 0),
    ]
    return quality.fit_quality_classifier(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA)
    )


def test_held_out_texts_are_classified_correctly(spark, model):
    held_out_df = create_documents_df(
        spark, [(seed, generate_labelled_text(seed)[0]) for seed in range(200, 400)]
    )
    scores = quality.score_quality(held_out_df, model).collect()
    assert (
        sum((score >= 0.3) == generate_labelled_text(seed)[1] for seed, score in scores)
        >= 198
    )


def test_scores_match_softmax_of_per_document_mean_embedding(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_prose(1, 50)),
        (2, generate_prose(2, 1_000) * 300),
    ]
    expected = []
    for doc_id, text in rows:
        buckets, weights = quality._bag_of_features(encode_utf8(text))
        exp_logits = np.exp(
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        expected.append((doc_id or 0, exp_logits[1] / exp_logits.sum()))
    actual = quality.score_quality(
        create_documents_df(spark, rows, partitions=1), model
    ).collect()
    np.testing.assert_allclose(
        sorted((doc_id or 0, score) for doc_id, score in actual),
        sorted(expected),
        atol=1e-4,
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    docs_df = create_documents_df(
        spark,
        [(seed, generate_labelled_text(seed)[0]) for seed in [*range(900, 918), 903]],
    )
    assert row_multiset(
        quality.filter_by_quality_score(docs_df, model, 0.3)
    ) == row_multiset(docs_df.where("doc_id % 9 >= 3"))


def test_model_save_load_round_trip(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        quality.load_quality_classifier(spark, str(tmp_path))
    quality.save_quality_classifier(spark, model, str(tmp_path))
    for name, loaded in vars(
        quality.load_quality_classifier(spark, str(tmp_path))
    ).items():
        np.testing.assert_array_equal(loaded, getattr(model, name), strict=True)


def test_untrained_model_scores_every_document_one_half(spark):
    untrained = quality.fit_quality_classifier(
        create_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in quality.score_quality(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), untrained
        ).collect()
    } == {0.5}
    assert (
        quality.score_quality(create_documents_df(spark, []), untrained).collect() == []
    )


def test_sample_is_bounded_and_excludes_conflicting_labels(spark):
    rows = [(doc_id, f"text {doc_id:02}") for doc_id in range(40)]
    labels_df = create_small_df(
        spark,
        [(doc_id, 1) for doc_id in range(40)] + [(doc_id, 0) for doc_id in range(20)],
        LABELS_SCHEMA,
    )
    first_df, second_df = (
        sample_labelled_texts(
            create_documents_df(spark, rows, partitions), labels_df, "quality", 10
        )
        for partitions in (1, 4)
    )
    assert row_multiset(first_df) == row_multiset(second_df) and first_df.count() == 10
    assert all(int(row.text[5:]) >= 20 for row in first_df.collect())
    assert len(quality._collect_within_byte_limit(first_df, 30)) == 4
