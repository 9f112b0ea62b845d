"""DuckDB reference queries for the jobs in ``daily``."""

from tardywing.plans.ingest_sql import TYPED_WEATHER_ROWS
from tardywing.plans.metrics_sql import upsert_category_counts_sql
from tardywing.plans.shared_sql import merged_pairs_ctes, same_date_sql
from tardywing.plans.streams_sql import COMPLETED_FILE_FLIGHTS

STAGED_MONTHLY_PAIR_STATS = f"""
WITH {merged_pairs_ctes("staged_flights")}
SELECT month, delay_category, count(*) AS num_flights, avg(total_delay) AS avg_delay FROM merged GROUP BY ALL
"""

STORE_WITH_DELIVERED_COUNTS = upsert_category_counts_sql(f"""merged AS (
    SELECT delay_category FROM ({COMPLETED_FILE_FLIGHTS}) f LEFT JOIN ({TYPED_WEATHER_ROWS}) w ON {same_date_sql("f", "w")}
)""")
