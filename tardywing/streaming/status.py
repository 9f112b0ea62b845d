"""A lookup table with the current status and delays of every flight on the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.numbers import nan_to_null
from tardywing.operators.flights import with_totals
from tardywing.schemas import DELAY_COLUMNS, TOTAL_DELAY_COLUMNS
from tardywing.sources.appended import AppendOnlyTable
from tardywing.streaming.feed import ARRIVAL, CANCELLATION, DEPARTURE
from tardywing.streaming.job import BatchwiseJob

_MESSAGE_KINDS = (DEPARTURE, ARRIVAL, CANCELLATION)
_MESSAGE_STRUCT = "struct<sent_at: timestamp_ntz, message_id: long, delay: double>"
_SCHEMA = f"flight_id long, {DEPARTURE} {_MESSAGE_STRUCT}, {ARRIVAL} {_MESSAGE_STRUCT}, {CANCELLATION} {_MESSAGE_STRUCT}"


class FlightStatus(BatchwiseJob):
    """Appends one row per updated flight in each batch, with the latest message of each kind by ``sent_at``.

    Selecting the latest message is order-independent and idempotent, so a flight's rows are merged
    on read. Small files are compacted with the same merge every ``compact_every`` batches.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 20):
        super().__init__(spark, folder)
        self._compact_every = compact_every
        self._flights = AppendOnlyTable(spark, f"{folder}/flights", _SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        message = F.struct(
            "sent_at", "message_id", nan_to_null(F.col("delay")).alias("delay")
        )
        kind_columns = [
            F.when(F.col("kind") == kind, message).alias(kind)
            for kind in _MESSAGE_KINDS
        ]
        return stream.where(F.col("kind").isin(*_MESSAGE_KINDS)).select(
            "flight_id", *kind_columns
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._flights.append(
            _get_latest_messages(batch).sortWithinPartitions("flight_id"), batch_no
        )
        if (batch_no + 1) % self._compact_every == 0:
            self._flights.compact(arrange=_compact_by_id_range)

    def read(self) -> DataFrame:
        statuses = _get_latest_messages(self._flights.read()).select(
            "flight_id",
            _status().alias("status"),
            F.col(DEPARTURE)["delay"].alias("dep_delay"),
            F.col(ARRIVAL)["delay"].alias("arr_delay"),
            F.greatest(*[F.col(kind)["sent_at"] for kind in _MESSAGE_KINDS]).alias(
                "updated_at"
            ),
        )
        return with_totals(statuses).select(
            "flight_id", "status", *DELAY_COLUMNS, *TOTAL_DELAY_COLUMNS, "updated_at"
        )

    def look_up(self, flight_id: int) -> DataFrame:
        """Return one flight's row. Files are sorted by ID, so Parquet statistics prune nearly all of the table."""
        return self.read().where(F.col("flight_id") == flight_id)


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("flight_id").agg(
        *[F.max(kind).alias(kind) for kind in _MESSAGE_KINDS]
    )


def _compact_by_id_range(rows: DataFrame, files: int) -> DataFrame:
    return _get_latest_messages(
        rows.repartitionByRange(files, "flight_id")
    ).sortWithinPartitions("flight_id")


def _status() -> Column:
    return (
        F.when(F.col(ARRIVAL).isNotNull(), "arrived")
        .when(F.col(CANCELLATION).isNotNull(), "cancelled")
        .otherwise("departed")
    )
