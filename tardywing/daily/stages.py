"""Daily pipeline stages. Each overwrites its own output in the workspace and returns its metrics."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.daily.progress import Figures
from tardywing.functions.dates import utc_now
from tardywing.models.evaluation import class_report
from tardywing.models.features import label_merged_rows
from tardywing.models.logistic import fit_with_holdout
from tardywing.models.registry import ModelRegistry
from tardywing.operators.flights import (
    select_arrivals,
    clean_flights,
    filter_completed,
    select_departures,
    is_completed,
)
from tardywing.operators.sampling import (
    SAMPLE_FRACTION,
    SEED,
    TEST_FRACTION,
    sample_rows,
)
from tardywing.reports import in_database
from tardywing.reports.monthly import (
    category_counts,
    in_month_order,
    monthly_chart,
    monthly_stats,
)
from tardywing.reports.publishing import (
    category_entries,
    publish_categories,
    published_categories,
)
from tardywing.schemas import MERGED_COLUMNS
from tardywing.session import checkpoint
from tardywing.sources.csv_files import (
    FLIGHT_LAYOUT,
    WEATHER_LAYOUT,
    load_csv,
    read_lines,
)
from tardywing.sources.database import Database
from tardywing.sources.datasets import overwrite_csv
from tardywing.sources.files import exists
from tardywing.sources.metric_store import KeyValueClient, MetricStore, sender, stamped
from tardywing.sources.warehouse import FACT_TABLE
from tardywing.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Stage output paths, relative to the workspace.
FLIGHT_LANDING = "landing/flights"
WEATHER_LANDING = "landing/weather"
FLIGHTS = "staged/flights"
WEATHER = "staged/weather"
DEPARTURES = "staged/departures"
ARRIVALS = "staged/arrivals"
MERGED = "staged/merged"
MERGED_COUNTS = "staged/merged_tally"
MONTHLY_STATS = "monthly_stats"
MONTHLY_REPORT = "reports/monthly_stats"
MODEL = "model"
MODEL_REPORT = "reports/model_quality"


def ingest_flights(
    workspace: Workspace,
    csv_path: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    staging: Workspace | None = None,
) -> Figures:
    """Read flight CSV files and stage a sample of completed flights with the columns needed downstream.

    Parsed and staged rows are written to ``staging`` if given. Rejected lines always go to ``workspace``.
    """
    staging = staging or workspace
    lines = read_lines(workspace.spark, csv_path)
    load_result = load_csv(
        lines,
        FLIGHT_LAYOUT,
        workspace.path(FLIGHT_LANDING),
        staging.path(FLIGHT_LANDING),
    )
    read_count, completed_count = load_result.rows.agg(
        F.count("*"), F.count_if(is_completed())
    ).first()
    staged_df = staging.write(
        FLIGHTS, sample_rows(clean_flights(load_result.rows), fraction, seed)
    )
    return {
        "flights_read": read_count,
        "flights_clean": completed_count,
        "flights_sampled": staged_df.count(),
    }


def ingest_weather(
    workspace: Workspace, csv_path: str, staging: Workspace | None = None
) -> Figures:
    """Read the weather CSV file and stage its valid rows, using ``staging`` if given."""
    staging = staging or workspace
    lines = read_lines(workspace.spark, csv_path)
    load_result = load_csv(
        lines,
        WEATHER_LAYOUT,
        workspace.path(WEATHER_LANDING),
        staging.path(WEATHER_LANDING),
    )
    return {
        "weather_rows": staging.write(WEATHER, load_result.rows.drop("file_id")).count()
    }


def label_departures(workspace: Workspace, flights: DataFrame) -> Figures:
    """Stage the completed flights' departures with their status."""
    return {
        "departures": workspace.write(
            DEPARTURES, select_departures(filter_completed(flights))
        ).count()
    }


def label_arrivals(workspace: Workspace, flights: DataFrame) -> Figures:
    """Stage the completed flights' arrivals with their status."""
    return {
        "arrivals": workspace.write(
            ARRIVALS, select_arrivals(filter_completed(flights))
        ).count()
    }


def merge(workspace: Workspace, rows: DataFrame) -> Figures:
    """Stage the merged rows: same-day pairs or individual flights, joined with weather."""
    row_count = workspace.write(MERGED, rows.select(*MERGED_COLUMNS)).count()
    logger.info("merged %d rows", row_count)
    return {"merged_rows": row_count}


def load(
    workspace: Workspace, rows: DataFrame, database: Database | None = None
) -> Figures:
    """Overwrite the fact table with ``rows``, in ``database`` if given, otherwise in the workspace warehouse."""
    replace_table = (
        database.replace_table if database else workspace.warehouse().replace
    )
    return {"fact_rows": replace_table(FACT_TABLE, rows)}


def export_monthly_report(
    workspace: Workspace, database: Database | None = None
) -> Figures:
    """Export the fact table's monthly statistics and chart data as CSV.

    If the fact table is empty, no report is created, and any existing report is cleared to avoid stale data.
    """
    if database:
        stats_df = in_database.monthly_stats(workspace.spark, database)
    else:
        stats_df = monthly_stats(workspace.warehouse().read(FACT_TABLE))
    stats_df = workspace.write(MONTHLY_STATS, stats_df)
    flight_count = stats_df.agg(F.sum("num_flights")).first()[0] or 0
    if not flight_count:
        logger.warning("the fact table is empty, so there is nothing to report")
    if flight_count or exists(workspace.spark, workspace.path(MONTHLY_REPORT)):
        overwrite_csv(in_month_order(stats_df), workspace.path(MONTHLY_REPORT))
        overwrite_csv(
            in_month_order(monthly_chart(stats_df)),
            workspace.path("reports", "monthly_chart"),
        )
    return {"report_flights": flight_count}


def train(
    workspace: Workspace,
    merged_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    registry: ModelRegistry | None = None,
    now: datetime | None = None,
) -> Figures:
    """Train the delay model on merged rows or their aggregated counts, evaluate it on a holdout set, and save it.

    If ``registry`` is given, the last step registers the model for the run at ``now`` so scoring jobs can load it.
    """
    model, holdout_df = fit_with_holdout(
        label_merged_rows(merged_df), test_fraction, seed
    )
    report_df = workspace.write(MODEL_REPORT, class_report(holdout_df))
    model.save(workspace.spark, workspace.path(MODEL))
    metrics = {"accuracy": report_df.where(F.col("label") == "accuracy").first().recall}
    if registry:
        metrics["model_id"] = registry.add_for_run(model, now or utc_now())
    return metrics


def publish(
    workspace: Workspace,
    store: MetricStore,
    now: datetime | None = None,
    database: Database | None = None,
    connect: Callable[[], KeyValueClient] | None = None,
) -> Figures:
    """Upsert the fact table's category counts and the run timestamp into the metric store.

    If ``connect`` is given, the entries (at most four) are also sent to the caller's key-value server.
    """
    if database:
        counts_df = in_database.category_counts(workspace.spark, database).select(
            "delay_category", "count"
        )
    else:
        counts_df = category_counts(workspace.warehouse().read(FACT_TABLE))
    counts_df = checkpoint(counts_df)
    now = now or utc_now()
    publish_categories(store, counts_df, now)
    if connect:
        sender(connect)(stamped(category_entries(counts_df), now).collect())
    return {
        "published_flights": published_categories(store, counts_df)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    }
