"""Test that no rows are lost or duplicated when tasks fail midway and are retried, as happens on executor loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tardywing.incremental.fact_loads import IncrementalFactTable
from tardywing.operators.flights import filter_completed
from tardywing.sources.database import Database
from tardywing.sources.datasets import read_input


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Make each task fail halfway through its first batch, then emit each batch's rows in reverse order on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("made-up loss of an executor")
            yield batch.take(list(reversed(range(len(batch)))))

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_incremental_load_writes_each_row_exactly_once(spark, awkward_dir, tmp_path):
    flights = read_input(spark, awkward_dir, "flights")
    table = IncrementalFactTable(spark, str(tmp_path))
    table.append(inject_task_failures(flights), 1)
    assert table.read().count() == filter_completed(flights).count()


def test_database_load_writes_each_row_exactly_once(spark):
    assert (
        Database.from_session(spark).replace_table(
            "retried", inject_task_failures(spark.range(1_000))
        )
        == 1_000
    )
