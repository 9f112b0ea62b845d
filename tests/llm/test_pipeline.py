"""Test the corpus pipeline on synthetic data with known low-quality texts, duplicates and repeated passages."""

import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tardywing.llm.frames import stored
from tardywing.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_quality import LABELS_SCHEMA, generate_labelled_text

CLEAN_TEXTS = {
    seed: text
    for seed in range(90)
    for text, label in [generate_labelled_text(seed)]
    if label
}
LONG = generate_prose(500, 5_000)
PASSAGE = generate_prose(501, 120)
INJECTED_TEXTS = {
    100: LONG,
    101: LONG.replace(" ", "  "),
    102: LONG + " afterword",
    103: f"{generate_prose(502, 200)}<{PASSAGE}>",
    104: f"[{PASSAGE}]{generate_prose(503, 200)}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = (
        [(seed, generate_labelled_text(seed)[0]) for seed in range(90)]
        + list(INJECTED_TEXTS.items())
        + EDGE_CASE_DOCUMENTS
    )
    columns = {
        "source": (F.col("doc_id") % 11).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    create_documents_df(spark, rows).withColumns(columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_small_df(
        spark,
        [(seed, generate_labelled_text(seed)[1]) for seed in range(70)],
        LABELS_SCHEMA,
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_each_stage_removes_only_expected_content(spark, corpus_dir, monkeypatch):
    results = []
    monkeypatch.setattr(
        corpus_pipeline, "stored", lambda df: results.append(stored(df)) or results[-1]
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()

    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    assert [result.dtypes for result in results[:-1]] == [input_dtypes] * 4
    texts = [
        dict(result.where("doc_id >= 0").select("doc_id", "text").collect())
        for result in results[:-1]
    ]
    assert texts[0] == CLEAN_TEXTS | INJECTED_TEXTS
    assert texts[0].keys() - texts[1].keys() == {101} and texts[1].keys() - texts[
        2
    ].keys() == {102}
    assert texts[3] == CLEAN_TEXTS | {
        100: LONG,
        103: f"{generate_prose(502, 200)}<>",
        104: f"[]{generate_prose(503, 200)}",
    }
    assert results[3].where("n_chars <> length(text)").isEmpty()

    assert_valid_packing(pieces, 2_048, ["source"])
    sorted_pieces = sorted(pieces, key=lambda piece: piece.piece)
    for doc_id, text in texts[3].items():
        assert (
            "".join(piece.text for piece in sorted_pieces if piece.doc_id == doc_id)
            == text
        )


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(generate_prose(seed, num_words).split())
        for seed, num_words in [(510, 51), (511, 50)]
    )
    single_letters = " ".join(string.ascii_letters[:51])
    assert len(single_letters) == 101 and all(
        len(passage.encode()) < 400 for passage in (over_limit, at_limit)
    )
    texts = [
        f"one<{over_limit}>end",
        f"two[{over_limit}]close",
        f"three {single_letters} stop",
        f"four {single_letters} last",
        single_letters,
    ]
    texts += [f"Five. {at_limit} finis", f"Six. {at_limit} final"]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, enumerate(texts)), ""
    )
    expected = {
        0: "one<>end",
        1: "two[]close",
        2: "three  stop",
        3: "four  last",
        5: texts[5],
        6: texts[6],
    }
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_every_stage_handles_empty_input(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").where(
        "doc_id > 1000"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
    assert docs_df.isEmpty()
