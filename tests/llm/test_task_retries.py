"""Test that corpus operators return the same results when tasks fail midway and retry with a different row order."""

import pytest
from pyspark.sql import functions as F

from tardywing.llm.exact_dedup import exact_duplicates
from tardywing.llm.kneser_ney import fit_language_model, score_perplexity
from tardywing.llm.packing import pack_documents
from tardywing.llm.repeated_spans import remove_repeated_spans
from tardywing.llm.simhash import near_duplicates
from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import row_multiset
from tests.test_task_retries import inject_task_failures


def own_perplexities(docs):
    return score_perplexity(docs, fit_language_model(docs)).select(
        "doc_id", F.round("perplexity", 9)
    )


@pytest.mark.parametrize(
    "operator",
    [
        own_perplexities,
        exact_duplicates,
        near_duplicates,
        remove_repeated_spans,
        pack_documents,
    ],
)
def test_results_are_deterministic_under_task_retries(spark, operator):
    rows = [
        (doc_id, generate_prose(doc_id % 30, 90) + generate_prose(doc_id % 40, 30))
        for doc_id in range(150)
    ]
    docs = create_documents_df(spark, rows, partitions=2).select(
        "doc_id", "text", (F.col("doc_id") % 9).alias("source")
    )
    assert row_multiset(operator(inject_task_failures(docs))) == row_multiset(
        operator(docs)
    )
