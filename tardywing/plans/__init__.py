"""Ready-to-run jobs.

Each job is called as ``job(spark, data_dir)``, reads its tables from ``<data_dir>/<table>.parquet`` and
returns a DataFrame. Jobs that write output also accept an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB reference queries, which the tests use to verify job results.
"""

from tardywing.plans.incremental import (
    flight_version_history,
    incremental_fact_append,
    incremental_pair_refresh,
    merge_weather_revisions,
    upsert_flight_corrections,
)
from tardywing.plans.reports import (
    approx_late_reach,
    approx_route_percentiles,
    carrier_punctuality,
    correlation_matrix,
    daily_delay_trend,
    delay_dashboard_totals,
    delay_percentiles,
    grain_comparison,
    hourly_delay_profile,
    monthly_pair_stats,
    sampled_monthly_stats,
    seasonal_trend,
    status_transitions,
    weather_delay_correlation,
    weather_delay_impact,
    worst_routes,
    year_over_year_delay,
)
from tardywing.plans.scoring import (
    compare_saved_models,
    confusion_matrix,
    feature_drift,
    model_quality_report,
    probability_histogram,
    score_flights,
    serve_daily_model,
)
from tardywing.plans.streams import (
    compact_streamed_facts,
    event_driven_retraining,
    stream_airport_board,
    stream_carrier_monitor,
    stream_category_metrics,
    stream_delay_spells,
    stream_fact_flights,
    stream_flight_files,
    stream_flight_status,
    stream_merge_delays,
    stream_model_monitor,
    stream_online_training,
    stream_overdue_arrivals,
    stream_score_flights,
)
from tardywing.plans.training import (
    backtest_delay_model,
    boosted_delay_model,
    feature_importance,
    forest_delay_model,
    predeparture_delay_model,
    predeparture_model_skill,
    scale_features,
    split_training_rows,
    train_delay_model,
    train_flight_model,
    tune_delay_model,
    warm_start_retrain,
)

__all__ = [
    "approx_late_reach",
    "approx_route_percentiles",
    "backtest_delay_model",
    "boosted_delay_model",
    "carrier_punctuality",
    "compact_streamed_facts",
    "compare_saved_models",
    "confusion_matrix",
    "correlation_matrix",
    "daily_delay_trend",
    "delay_dashboard_totals",
    "delay_percentiles",
    "event_driven_retraining",
    "feature_drift",
    "feature_importance",
    "flight_version_history",
    "forest_delay_model",
    "grain_comparison",
    "hourly_delay_profile",
    "incremental_pair_refresh",
    "merge_weather_revisions",
    "model_quality_report",
    "monthly_pair_stats",
    "predeparture_delay_model",
    "predeparture_model_skill",
    "probability_histogram",
    "sampled_monthly_stats",
    "scale_features",
    "score_flights",
    "seasonal_trend",
    "split_training_rows",
    "status_transitions",
    "stream_airport_board",
    "stream_carrier_monitor",
    "stream_category_metrics",
    "stream_delay_spells",
    "stream_fact_flights",
    "stream_flight_files",
    "stream_flight_status",
    "stream_merge_delays",
    "stream_model_monitor",
    "stream_online_training",
    "stream_overdue_arrivals",
    "stream_score_flights",
    "train_delay_model",
    "train_flight_model",
    "tune_delay_model",
    "upsert_flight_corrections",
    "warm_start_retrain",
    "weather_delay_correlation",
    "weather_delay_impact",
    "worst_routes",
    "year_over_year_delay",
]
