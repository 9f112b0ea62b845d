"""DuckDB reference queries for the jobs in ``incremental``, each written as a full rebuild."""

from tardywing.plans.shared_sql import (
    CLEAN_MEASURES,
    COMPLETED,
    MEASURE_LIST,
    READINGS,
    delay_category_sql,
    same_day_pairs_cte,
    same_date_sql,
    nan_to_null_sql,
)

FACTS_BY_LOAD = f"""
WITH {COMPLETED}
SELECT year, month, day, carrier, origin, dest, dep_delay, arr_delay, total_delay, delay_category, received_at,
       CASE WHEN received_at < '2024-12-30' THEN 1 WHEN received_at < '2024-12-31' THEN 2
            WHEN received_at < '2025-01-01' THEN 3 ELSE 4 END AS load_no
FROM completed
"""

DAILY_PAIR_STATS = f"""
WITH {COMPLETED}, {same_day_pairs_cte("completed")},
dates AS (SELECT year, month, day, max(received_at) >= '2024-07-01' AS refreshed FROM completed GROUP BY ALL)
SELECT p.year, p.month, p.day, delay_category, count(*) AS num_flights, avg(total_delay) AS avg_delay, refreshed
FROM pairs p JOIN dates d ON {same_date_sql("p", "d")} GROUP BY ALL
"""

CURRENT_FLIGHTS = f"""
WITH versions AS (
    SELECT year, month, day, carrier, flight, origin, {nan_to_null_sql("dep_delay", "arr_delay")}, received_at
    FROM flights WHERE COLUMNS(['year', 'month', 'day', 'carrier', 'flight', 'origin']) IS NOT NULL
)
SELECT * EXCLUDE (received_at), dep_delay + arr_delay AS total_delay,
       {delay_category_sql("dep_delay + arr_delay")} AS delay_category, received_at
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY year, month, day, carrier, flight, origin
    ORDER BY received_at DESC, arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST
) = 1
"""

FLIGHT_VERSIONS = f"""
WITH records AS (
    SELECT year, month, day, carrier, flight, origin, {nan_to_null_sql("dep_delay", "arr_delay")}, received_at
    FROM flights WHERE COLUMNS(['year', 'month', 'day', 'carrier', 'flight', 'origin']) IS NOT NULL
), counted AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, carrier, flight, origin, received_at
        ORDER BY arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM counted
    WINDOW in_order AS (PARTITION BY year, month, day, carrier, flight, origin ORDER BY received_at)
    QUALIFY row_number() OVER in_order = 1
         OR dep_delay IS DISTINCT FROM lag(dep_delay) OVER in_order
         OR arr_delay IS DISTINCT FROM lag(arr_delay) OVER in_order
)
SELECT year, month, day, carrier, flight, origin, (row_number() OVER in_order)::INTEGER AS version,
       dep_delay, arr_delay, received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY year, month, day, carrier, flight, origin ORDER BY received_at)
"""

FACTS_WITH_REVISED_WEATHER = f"""
WITH {COMPLETED}, {READINGS},
revisions AS (
    SELECT year, month, day, {CLEAN_MEASURES}, revision_id FROM weather_revisions
    QUALIFY row_number() OVER (PARTITION BY year, month, day ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT * FROM revisions UNION ALL SELECT *, NULL FROM readings w ANTI JOIN revisions r ON {same_date_sql("w", "r")}
)
SELECT f.year, f.month, f.day, carrier, origin, dest, total_delay, {MEASURE_LIST}, revision_id
FROM completed f LEFT JOIN revised w ON {same_date_sql("f", "w")}
"""
