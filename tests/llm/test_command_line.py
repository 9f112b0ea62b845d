"""Test the command-line interface for the corpus jobs."""

from tardywing.llm.__main__ import main
from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import row_multiset


def test_job_applies_options_and_writes_result(spark, tmp_path, capsys):
    create_documents_df(
        spark, [(seed, generate_prose(seed, 5)) for seed in range(60)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "shard_documents",
            "--data-dir",
            str(tmp_path),
            "--shards",
            "3",
            "--result-dir",
            f"{tmp_path}/list",
        ],
        spark,
    )

    shard_counts = row_multiset(spark.read.parquet(f"{tmp_path}/list").select("shard"))
    assert set(shard_counts) == {(0,), (1,), (2,)} and shard_counts.total() == 60
    assert "n_bytes" in capsys.readouterr().out
