"""Test the label model on simulated votes and toxicity scoring on held-out texts."""

import random

import numpy as np
import pytest

from tardywing.llm.label_model import (
    ABSTAIN,
    UNLABELLED,
    fit_label_model,
    fit_label_model_distributed,
)
from tardywing.llm.toxicity import (
    fit_toxicity,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
)
from tardywing.llm.toxicity_voters import LEXICONS, PATTERNS, LabellingFunctions
from tardywing.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tests.support import row_multiset

LABELS_SCHEMA = "doc_id long, toxic int"

# Toxic test vocabulary: English insults, and inflections of a synthetic stem absent from the predefined lexicons.
ENGLISH_TOXIC_WORDS = ["Idiot,", "moron", "stupid", "trash!", "pathetic"]
SYNTHETIC_TOXIC_WORDS = [
    f"grulk{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrstvz"
]


def generate_text(seed):
    """Generate a text: 10% are toxic in English, 10% toxic in the synthetic language, 10% benign with a lexicon word."""
    words = generate_prose(seed, 80).split()
    rng = random.Random(seed)
    extra_words = {
        0: rng.choices(ENGLISH_TOXIC_WORDS, k=4),
        1: rng.choices(SYNTHETIC_TOXIC_WORDS, k=4),
        2: ["trash"],
    }.get(seed % 10, [])
    return " ".join(rng.sample(words + extra_words, len(words + extra_words)))


def test_held_out_texts_are_classified_correctly_in_both_languages(spark, tmp_path):
    rows = [(seed, generate_text(seed)) for seed in range(500)] + EDGE_CASE_DOCUMENTS
    labels = [(seed, int(seed % 10 < 2)) for seed in range(250)] + [
        (None, 1),
        (-1, None),
    ]
    model, scores_df = fit_toxicity(
        create_documents_df(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    scored_rows = scores_df.collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {
        seed for seed in range(500) if seed % 10 < 2
    }

    long_text = generate_prose(1, 1_000) * 200
    unseen_df = create_documents_df(
        spark,
        [
            (1, long_text + " trash pig"),
            (2, long_text + " ".join(SYNTHETIC_TOXIC_WORDS) * 250),
            (3, None),
        ],
    )
    assert [
        doc_id
        for doc_id, score in score_toxicity(unseen_df, model).collect()
        if score >= 0.5
    ] == [2]

    save_toxicity_model(spark, model, str(tmp_path))
    assert row_multiset(
        score_toxicity(
            create_documents_df(spark, rows), load_toxicity_model(spark, str(tmp_path))
        )
    ) == row_multiset(scores_df)


def test_detects_toxic_passage_regardless_of_document_length(spark):
    labels_df = create_small_df(
        spark, [(seed, int(seed % 10 < 2)) for seed in range(250)], LABELS_SCHEMA
    )
    model, _ = fit_toxicity(
        create_documents_df(
            spark, [(seed, generate_text(seed)) for seed in range(500)]
        ),
        labels_df,
    )
    page = generate_prose(1, 1_000) + " "
    rows = [
        (
            num_pages,
            f"{page * num_pages}{generate_text(0)} {generate_text(10)} {page * num_pages}",
        )
        for num_pages in (10, 100)
    ]
    rows += [
        (-num_pages, page * num_pages + " ".join(ENGLISH_TOXIC_WORDS * 3))
        for num_pages in (20, 200)
    ]
    scores = dict(
        score_toxicity(
            create_documents_df(spark, [*rows, (0, f"{page}trash " * 20)]), model
        ).collect()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        10,
        100,
        -20,
        -200,
    }
    assert scores[-20] == pytest.approx(scores[-200])


def test_peaks_count_matches_in_sliding_window():
    labelling_functions = LabellingFunctions(
        {"word": "grulk"}, {"phrase": r"\bgrulk\b"}, {}
    )
    texts = [
        b"la " * 300 + b"grulk grulk " + "lö ".encode() * gap + b"grulk"
        for gap in (0, 497, 498)
    ]
    _, hits, peaks = labelling_functions.count_hits_and_peaks([*texts, b""])
    assert np.array(hits).tolist() == [[3, 3, 3], [3, 3, 3], [3, 3, 3], [0, 0, 0]]
    assert np.array(peaks).tolist() == [[3, 3, 3], [3, 3, 3], [2, 2, 2], [0, 0, 0]]


def test_predefined_labelling_functions_work_without_labels(spark):
    docs = create_documents_df(
        spark, [(seed, generate_text(seed)) for seed in range(300) if seed % 10 != 2]
    )
    _, scores_df = fit_toxicity(docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert {doc_id for doc_id, score in scores_df.collect() if score >= 0.5} == set(
        range(0, 300, 10)
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        fit_toxicity(
            create_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
        )[1].collect()
        == []
    )


def test_labelling_functions_count_whole_words_and_patterns():
    labelling_functions = LabellingFunctions(LEXICONS, PATTERNS, {})
    # Synthetic toxic sentence used as test input.
    word_counts, hits = labelling_functions.count_hits(
        [b"Shut up, you are an IDIOT; a pigeon is no pig.", b""]
    )
    match_counts = {
        name: count for name, count in zip(labelling_functions.names, hits[0]) if count
    }
    assert match_counts == {
        "name_calling": 1,
        "dehumanising": 1,
        "any_lexicon": 2,
        "direct_insult": 1,
        "threat": 1,
    }
    assert list(word_counts) == [11, 0] and not hits[1].any()


def test_accepts_lexicons_up_to_limit_and_rejects_more():
    lexicons = {f"list {i}": "grulk" for i in range(62)}
    assert (
        LabellingFunctions(lexicons, {}, {}).count_hits([b"a grulk"])[1][0].tolist()
        == [1] * 63
    )
    with pytest.raises(ValueError, match="at most 63"):
        LabellingFunctions({**lexicons, "one more": "grulk"}, {}, {})


def test_label_model_recovers_accuracies_and_correlations():
    rng = np.random.default_rng(3)
    accuracies = [0.9, 0.85, 0.8, 0.75, 0.65]
    true_labels = (rng.random(40_000) < 0.3).astype(int)
    votes = np.column_stack(
        [
            np.where(
                rng.random(len(true_labels)) < accuracy, true_labels, 1 - true_labels
            )
            for accuracy in accuracies
        ]
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    # Add two copies of the least accurate labelling function, so a majority vote counts it three times.
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    observed_labels = np.where(
        rng.random(len(true_labels)) < 0.2, true_labels, UNLABELLED
    )
    rows, counts = np.unique(
        np.column_stack([votes, observed_labels]), axis=0, return_counts=True
    )

    model = fit_label_model(rows[:, :-1], counts, rows[:, -1])
    assert model.accuracies() == pytest.approx([*accuracies, 0.65, 0.65], abs=0.02)
    assert model.correlations()[4, 5] > 0.95 and abs(model.correlations()[0, 1]) < 0.05
    majority_vote = (votes == 1).sum(axis=1) > (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.05
    )


@pytest.mark.parametrize("labelled_share", [0, 0.2])
def test_distributed_label_model_matches_in_memory_fit(spark, labelled_share):
    rng = np.random.default_rng(4)
    true_labels = (rng.random(3_000) < 0.3).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 30)) < np.linspace(0.7, 0.99, 30),
        true_labels[:, None],
        1 - true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.05] = ABSTAIN
    observed_labels = np.where(
        rng.random(len(true_labels)) < labelled_share, true_labels, UNLABELLED
    )
    labels = [
        None if label == UNLABELLED else label for label in observed_labels.tolist()
    ]
    votes_df = create_small_df(
        spark, zip(votes.tolist(), labels), "votes array<int>, label int"
    )

    distributed_model = fit_label_model_distributed(
        votes_df, 30, iterations=3, max_cells=0
    )
    local_model = fit_label_model(
        votes, np.ones(len(votes)), observed_labels, iterations=3
    )
    np.testing.assert_array_equal(distributed_model.parents, local_model.parents)
    np.testing.assert_allclose(distributed_model.pairs, local_model.pairs)
    np.testing.assert_allclose(distributed_model.prior, local_model.prior)
