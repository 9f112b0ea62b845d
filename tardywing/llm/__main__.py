"""Command-line interface for the corpus jobs: ``python -m tardywing.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tardywing.cli import add_job_command, run_job
from tardywing.llm import queries
from tardywing.session import get_session

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.token_digests,
    queries.packing_plan,
    queries.shard_documents,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job in ``argv`` (default: ``sys.argv[1:]``), creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="tardywing.llm", description="Prepare text corpora on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        add_job_command(subparsers.add_parser, job.__name__, job)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    run_job(
        getattr(queries, command),
        spark or get_session(f"tardywing {command}"),
        **options,
    )


if __name__ == "__main__":
    main()
