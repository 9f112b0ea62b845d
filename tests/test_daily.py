"""Test the daily run's metrics, restart behaviour and CLI."""

import json
from pathlib import Path

import pytest
from tardywing.cli import main


class FakeStages:
    """Fake pipeline stages that record their calls and fail the number of times given in ``failures``."""

    def __init__(self, **failures):
        self.failures = failures
        self.calls = []

    def stage(self, name):
        def run():
            self.calls.append(name)
            if self.calls.count(name) <= self.failures.get(name, 0):
                raise OSError("made-up failure")
            return {name: 1}

        return run

    def steps(self):
        return [{name: self.stage(name)} for name in ("merge", "load", "publish")]


def test_cli_forwards_job_specific_options(spark, awkward_dir, tmp_path):
    main(
        [
            "worst_routes",
            "--data-dir",
            awkward_dir,
            "--places",
            "2",
            "--result-dir",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1, 2}
