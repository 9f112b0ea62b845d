"""Replay of historical data as a sequence of loads, to backfill a new streaming job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tardywing.schemas import CODE_COLUMNS, DATE_COLUMNS, DELAY_COLUMNS, FLIGHTS_SCHEMA
from tardywing.sources.datasets import FILES_PER_BATCH, create_file_stream_reader
from tardywing.sources.files import exists, make_folder
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.job import BatchwiseJob

_DELIVERED_COLUMNS = (*DATE_COLUMNS, *CODE_COLUMNS, *DELAY_COLUMNS, "received_at")

# A batch is split into tasks by file, so it needs several files per core to balance the work.
_FILES_PER_CORE = 3
_MIN_ROWS_PER_FILE = 50_000


def build_cumulative_file_batches(
    archive: DataFrame, num_batches: int
) -> list[DataFrame]:
    """Return ``num_batches`` cumulative subsets of a line archive, adding whole files in ``file_id`` order."""
    if num_batches < 2:
        return [archive] * num_batches
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoff_ids = (
        archive.where(F.col("line_no") == 1)
        .agg(F.percentile_approx("file_id", quantiles))
        .first()[0]
    )
    return [
        *[
            archive.where(F.col("file_id") <= cutoff_id)
            for cutoff_id in cutoff_ids or []
        ],
        archive,
    ]


class FlightLandingZone(BatchwiseJob):
    """A landing zone for numbered loads of the given flight ``columns``, each written atomically and exactly once.

    A micro-batch reads whole files, so each load is split into at least ``batches`` files regardless of its
    source layout. Large loads are split further so that every batch can use all cores. When run as a job,
    it writes each micro-batch of the input stream as one load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = _DELIVERED_COLUMNS,
        batches: int = 1,
    ):
        super().__init__(spark, folder)
        self._schema = StructType([FLIGHTS_SCHEMA[name] for name in columns])
        self._batches = batches
        path = make_folder(spark, f"{folder}/deliveries")
        self._deliveries = PartitionedTable(
            spark, path, f"{self._schema.toDDL()}, load_no long", ["load_no"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._schema.names)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self.deliver(batch, batch_no)

    def read(self) -> DataFrame:
        return self._deliveries.read()

    def deliver(self, flights: DataFrame, load_no: int) -> None:
        """Write ``flights`` to the landing zone as load ``load_no``, unless that load already exists."""
        if exists(self.spark, f"{self._deliveries.path}/load_no={load_no}"):
            return
        row_count = flights.count()
        # Round up, unless that would leave no rows for the last file.
        rows_per_batch = math.ceil(row_count / self._batches)
        rows_per_batch -= rows_per_batch * (self._batches - 1) >= row_count
        target_file_count = _FILES_PER_CORE * self.spark.sparkContext.defaultParallelism
        rows_per_file = min(
            rows_per_batch,
            max(math.ceil(rows_per_batch / target_file_count), _MIN_ROWS_PER_FILE),
        )
        self._deliveries.put(
            flights.withColumn("load_no", F.lit(load_no)),
            maxRecordsPerFile=max(rows_per_file, 1),
        )

    def stream(self) -> DataFrame:
        """Stream the flights from existing and future loads. Existing loads span at least ``batches`` batches."""
        file_count = len(self.read().inputFiles()) or FILES_PER_BATCH
        reader = create_file_stream_reader(
            self.spark, min(max(file_count // self._batches, 1), FILES_PER_BATCH)
        )
        return (
            reader.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._deliveries.path)
        )
