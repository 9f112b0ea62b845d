"""Streaming jobs. Each job processes all available input and then stops.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new files.
To keep a stream running instead, call ``start`` on the class that the job uses. Late messages are
never dropped unless the job is given a ``max_lateness`` such as ``"7 days"``.
"""

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.models.evaluation import accuracy
from tardywing.models.features import FEATURES, with_target
from tardywing.models.registry import latest_model
from tardywing.plans.incremental import split_into_loads
from tardywing.plans.metrics import open_store
from tardywing.plans.training import open_registry
from tardywing.sources.csv_files import stream_lines
from tardywing.sources.datasets import read_input, stream_input
from tardywing.sources.files import make_folder
from tardywing.sources.line_archive import deliver_new_files
from tardywing.sources.workspace import Workspace
from tardywing.streaming.boards import AirportMonitor, CarrierMonitor
from tardywing.streaming.deliveries import (
    CategoryMetrics,
    FactAppender,
    FlightFileLoader,
)
from tardywing.streaming.matching import FlightMatcher, WatermarkedFlightMatcher
from tardywing.streaming.overdue import OverdueArrivals
from tardywing.streaming.replay import FlightLandingZone, build_cumulative_file_batches
from tardywing.streaming.scoring import FlightScorer, ModelMonitor, LatestModelScorer
from tardywing.streaming.spells import DelaySessioniser
from tardywing.streaming.status import FlightStatus
from tardywing.streaming.training import OnlineTrainer, Retrainer


def stream_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest flight CSV files from a landing directory, appending each file's completed flights exactly once.

    Archived files missing from the directory are copied there first. Rejected lines are quarantined per batch.
    """
    workspace = Workspace(spark, output_dir)
    landing_dir = deliver_new_files(
        read_input(spark, data_dir, "flight_lines"),
        workspace.path("flight_files", "inbox"),
    )
    return FlightFileLoader(spark, workspace.path("flight_files")).catch_up(
        stream_lines(spark, landing_dir)
    )


def stream_fact_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the per-flight fact table from the flight stream, enriched with statuses and weather."""
    job = FactAppender(
        spark,
        Workspace(spark, output_dir).path("fact_stream"),
        read_input(spark, data_dir, "weather"),
    )
    return job.catch_up(stream_input(spark, data_dir, "flights"))


def compact_streamed_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 12, 1),
    batches: int = 10,
    target_megabytes: int = 128,
) -> DataFrame:
    """Stream flights into the fact table, compact its small files, and resume the stream.

    Flights received before ``cutoff`` are loaded in at least ``batches`` micro-batches, and the rest after compaction.
    Returns the table with its data file counts immediately before and after compaction.
    """
    job_dir = Workspace(spark, output_dir).path("compacted_fact_stream")
    job = FactAppender(spark, job_dir, read_input(spark, data_dir, "weather"))
    (_, before_cutoff), (_, after_cutoff) = split_into_loads(
        read_input(spark, data_dir, "flights"), [cutoff]
    )

    def process_load(flights: DataFrame, load_no: int, num_batches: int) -> DataFrame:
        landing_zone = FlightLandingZone(spark, f"{job_dir}/inbox", batches=num_batches)
        landing_zone.deliver(flights, load_no)
        return job.catch_up(landing_zone.stream())

    initial_file_count = len(process_load(before_cutoff, 1, batches).inputFiles())
    job.facts.compact(target_megabytes << 20)
    file_counts = {
        "files_before": initial_file_count,
        "files_after": len(job.read().inputFiles()),
    }
    return process_load(after_cutoff, 2, 1).withColumns(
        {name: F.lit(count).cast("long") for name, count in file_counts.items()}
    )


def stream_category_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish running flight counts and mean delays as ``delay:<category>`` after every micro-batch.

    Returns the values as read back from the metric store.
    """
    workspace = Workspace(spark, output_dir)
    job = CategoryMetrics(
        spark, workspace.path("category_metrics"), open_store(workspace, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "flights"))


def stream_merge_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Join each departure to its flight's arrivals within 24 hours, emitting the total delay once both are received.

    Corrections are separate messages, so a flight can have multiple rows.
    """
    workspace = Workspace(spark, output_dir)
    if max_lateness is None:
        job = FlightMatcher(spark, workspace.path("live_matches"))
    else:
        job = WatermarkedFlightMatcher(
            spark, workspace.path("recent_matches"), max_lateness
        )
    return job.catch_up(stream_input(spark, data_dir, "flight_feed"))


def stream_flight_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per flight with its status (departed, arrived or cancelled) and delays.

    If a flight has multiple messages of the same kind, the most recently sent one is used.
    """
    job = FlightStatus(spark, Workspace(spark, output_dir).path("flight_status"))
    return job.catch_up(stream_input(spark, data_dir, "flight_feed"))


def stream_airport_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Compute early, on-time and late movement counts and mean delay per clock hour for airport displays."""
    job = AirportMonitor(
        spark, Workspace(spark, output_dir).path("airport_board"), max_lateness
    )
    return job.catch_up(stream_input(spark, data_dir, "flight_feed"))


def stream_carrier_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Monitor each carrier's late ratio and maximum departure delay over three-hour sliding windows."""
    job = CarrierMonitor(
        spark, Workspace(spark, output_dir).path("carrier_monitor"), max_lateness
    )
    return job.catch_up(stream_input(spark, data_dir, "flight_feed"))


def stream_delay_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Group each airport's late departures into sessions. A gap of more than 30 minutes ends a session."""
    job = DelaySessioniser(
        spark, Workspace(spark, output_dir).path("delay_spells"), max_lateness
    )
    return job.catch_up(stream_input(spark, data_dir, "flight_feed"))


def stream_overdue_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the departures that have no matching arrival or cancellation within 12 hours.

    They never get a total delay, so no other metric would reveal them. Only deadlines before ``as_of`` count as
    expired. If ``as_of`` is omitted, the feed is treated as complete and all deadlines count as expired.
    """
    workspace = Workspace(spark, output_dir)
    job = OverdueArrivals(spark, workspace.path("overdue_arrivals"))
    job.catch_up(stream_input(spark, data_dir, "flight_feed"))
    return workspace.write("overdue_arrivals/overdue", job.read(as_of))


def stream_score_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming flight with the model version that was active when it was received.

    A replay therefore gives the same predictions. Flights received before the first version get null predictions.
    """
    job_dir = Workspace(spark, output_dir).path("scoring_stream")
    job = FlightScorer(
        spark, job_dir, versions=lambda: read_input(spark, data_dir, "saved_models")
    )
    return job.catch_up(stream_input(spark, data_dir, "flights"))


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the latest saved model's accuracy and false negatives for the late class, per delivery date."""
    _, model = latest_model(read_input(spark, data_dir, "saved_models"))
    job = ModelMonitor(spark, Workspace(spark, output_dir).path("model_monitor"), model)
    return job.catch_up(stream_input(spark, data_dir, "flights"))


def stream_online_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Train the linear model in a single pass over the flight stream, saving it after every micro-batch.

    Returns the number of rows seen and the weights for each class. The weights apply to unscaled features.
    """
    workspace = Workspace(spark, output_dir)
    landing_zone = FlightLandingZone(
        spark, workspace.path("online_training", "inbox"), FEATURES, batches
    )
    landing_zone.catch_up(stream_input(spark, data_dir, "flights"))
    return OnlineTrainer(spark, workspace.path("online_training")).catch_up(
        landing_zone.stream()
    )


def event_driven_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: tuple[datetime, ...] = (datetime(2019, 1, 1), datetime(2022, 1, 1)),
) -> DataFrame:
    """Trigger retraining when flight files arrive, while a running scoring stream loads each new model.

    Historical data is replayed into two concurrent streams. Flights reach the scoring stream in delivery order,
    and another batch of archived files is delivered at each cutoff. Returns one row per served model with its
    flight count, first and last delivery times, and accuracy.
    """
    workspace = Workspace(spark, output_dir)
    registry = open_registry(workspace, data_dir)
    scorer = LatestModelScorer(spark, workspace.path("live_scoring"), registry.versions)
    retrainer = Retrainer(spark, workspace.path("retraining"), registry)
    flight_landing_zone = FlightLandingZone(
        spark, workspace.path("live_scoring", "inbox")
    )
    file_landing_dir = make_folder(spark, workspace.path("retraining", "inbox"))
    file_batches = build_cumulative_file_batches(
        read_input(spark, data_dir, "flight_lines"), len(cutoffs)
    )

    with ExitStack() as stack:
        scoring_query = scorer.start(
            flight_landing_zone.stream(), every="100 milliseconds"
        )
        stack.callback(scoring_query.stop)
        retraining_query = retrainer.start(
            stream_lines(spark, file_landing_dir), every="100 milliseconds"
        )
        stack.callback(retraining_query.stop)
        for load_no, flights in split_into_loads(
            read_input(spark, data_dir, "flights"), cutoffs
        ):
            flight_landing_zone.deliver(flights, load_no)
            scoring_query.processAllAvailable()
            if file_batches:
                deliver_new_files(file_batches.pop(0), file_landing_dir)
                retraining_query.processAllAvailable()

    scored = with_target(scorer.read())
    return scored.groupBy("model_id").agg(
        F.count("*").alias("flights"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        accuracy(scored),
    )
