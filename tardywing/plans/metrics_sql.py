"""DuckDB reference queries for the jobs in ``metrics``, using the fixed timestamp of their dry runs."""

from tardywing.plans.shared_sql import COMPLETED, LABELS, merged_pairs_ctes

_LAST_UPDATE_ROW = "SELECT 'last_update', NULL, '2025-02-01T06:00:00.250000'"
_UNCHANGED_METRICS = """
SELECT * FROM metric_store m ANTI JOIN updates u ON m.key = u.key AND m.field IS NOT DISTINCT FROM u.field
"""


def upsert_category_counts_sql(merged_ctes: str) -> str:
    """Build a query for the metric store with category counts upserted. ``merged_ctes`` must define ``merged``."""
    return f"""
        WITH {merged_ctes},
        updates(key, field, value) AS (
            SELECT 'delay:' || delay_category, 'count', count(*)::VARCHAR FROM merged GROUP BY delay_category
            UNION ALL {_LAST_UPDATE_ROW}
        )
        SELECT * FROM updates UNION ALL {_UNCHANGED_METRICS}
    """


STORE_WITH_CATEGORY_COUNTS = upsert_category_counts_sql(
    merged_pairs_ctes("staged_flights")
)

PAIR_CATEGORY_STATS = f"""
WITH {COMPLETED}, {merged_pairs_ctes("completed")}
SELECT delay_category, count(*) AS count, avg(total_delay) AS avg_delay FROM merged GROUP BY ALL
"""

STORE_WITH_AIRPORT_COUNTS = f"""
WITH {COMPLETED},
movements AS (
    SELECT origin AS code, true AS leaves, dep_delay AS delay FROM completed
    UNION ALL SELECT dest, false, arr_delay FROM completed
),
airports AS (
    SELECT code, count(*) FILTER (leaves) AS departures, count(*) FILTER (leaves AND delay > 15) AS late_departures,
           count(*) FILTER (NOT leaves) AS arrivals, count(*) FILTER (NOT leaves AND delay > 15) AS late_arrivals
    FROM movements WHERE code IS NOT NULL GROUP BY ALL
),
updates(key, field, value) AS (
    SELECT 'airport:' || code, figure, n::VARCHAR
    FROM airports UNPIVOT (n FOR figure IN (departures, late_departures, arrivals, late_arrivals))
    UNION ALL {_LAST_UPDATE_ROW}
)
SELECT * FROM updates
UNION ALL {_UNCHANGED_METRICS}
WHERE (key LIKE 'airport:%' AND field IN ('departures', 'late_departures', 'arrivals', 'late_arrivals')) IS NOT TRUE
"""

CATEGORY_HISTORY = f"""
WITH {COMPLETED}, {LABELS},
days AS (
    SELECT received_at::DATE AS run_date, label, count(*) FILTER (delay_category = label) AS n,
           sum(total_delay) FILTER (delay_category = label) AS total
    FROM completed, labels GROUP BY ALL
)
SELECT run_date, label AS delay_category, n AS new_flights, (sum(n) OVER so_far)::BIGINT AS count,
       sum(total) OVER so_far / sum(n) OVER so_far AS avg_delay
FROM days WINDOW so_far AS (PARTITION BY label ORDER BY run_date)
"""

FRESH_ENTRIES = f"""
WITH updates AS (
    SELECT key, field, value, written_at FROM metric_writes
    QUALIFY row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT * FROM updates WHERE written_at > TIMESTAMP '2025-02-01 06:00:00' - INTERVAL 48 HOUR
UNION ALL SELECT *, NULL FROM ({_UNCHANGED_METRICS})
"""
