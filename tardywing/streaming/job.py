"""Base classes for streaming jobs, with a folder for the checkpoint and tables, and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tardywing.session import get_parallelism, temporary_settings

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables in ``folder``. A job on the same folder resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If it is ``None``, process the available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        defaults = {
            **_STATE_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        # A query copies the session configuration when it starts.
        with temporary_settings(self.spark, missing_settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream, every=None).awaitTermination()
        return self.read()


class BatchwiseJob(StreamJob):
    """A streaming job that writes each micro-batch through ``foreachBatch``."""

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Must be idempotent, because a batch is retried after a failure."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
