"""DuckDB reference queries for the jobs in ``facts``."""

from tardywing.plans.shared_sql import (
    COMPLETED,
    MEASURE_LIST,
    DAILY_MAX_WEATHER,
    READINGS,
    VALID_DATE,
    delay_category_sql,
    merged_pairs_ctes,
    same_date_sql,
)

MERGED_PAIRS = f"WITH {merged_pairs_ctes('staged_flights')} SELECT * FROM merged"

MERGE_FANOUT = f"""
WITH {COMPLETED},
f AS (SELECT year, month, day, count(*) AS n FROM completed GROUP BY ALL),
w AS (SELECT year, month, day, count(*) AS n FROM weather GROUP BY ALL)
SELECT coalesce(f.year, w.year) AS year, coalesce(f.month, w.month) AS month, coalesce(f.day, w.day) AS day,
       coalesce(f.n, 0) AS flights, coalesce(w.n, 0) AS weather_rows,
       coalesce(f.n * f.n * coalesce(w.n, 1), 0) AS merged_rows,
       CASE WHEN w.n IS NULL THEN 'absent' WHEN w.n = 1 THEN 'single' ELSE 'repeated' END AS weather_state
FROM f FULL JOIN w ON {same_date_sql("f", "w")}
"""

MONTHLY_CHART = f"""
WITH {merged_pairs_ctes("staged_flights")}
SELECT month,
       avg(total_delay) FILTER (delay_category = 'early') AS early,
       avg(total_delay) FILTER (delay_category = 'late') AS late,
       avg(total_delay) FILTER (delay_category = 'on_time') AS on_time
FROM merged GROUP BY ALL
"""

DELIVERED_FLIGHT_FACTS = f"""
WITH {COMPLETED}, {READINGS}
SELECT f.year, f.month, f.day, carrier, origin, dest, dep_delay, dep_status, arr_delay, arr_status,
       {MEASURE_LIST}, total_delay, delay_category, received_at
FROM completed f LEFT JOIN readings w ON {same_date_sql("f", "w")}
"""

FLIGHT_FACTS = f"SELECT * EXCLUDE (received_at) FROM ({DELIVERED_FLIGHT_FACTS})"

MONTHLY_FLIGHT_STATS = f"""
WITH {COMPLETED}
SELECT month, delay_category, count(*) AS num_flights, avg(total_delay) AS avg_delay FROM completed GROUP BY ALL
"""

EXPORTED_CATEGORY_COUNTS = f"""
WITH {READINGS}
SELECT {delay_category_sql("dep_delay + arr_delay")} AS delay_category, count(*) AS count, count(temp_c) AS with_temperature
FROM staged_flights f LEFT JOIN readings w ON {same_date_sql("f", "w")}
GROUP BY ALL
"""

FLIGHTS_WITH_LATEST_WEATHER = f"""
WITH {COMPLETED}, {DAILY_MAX_WEATHER},
dated AS (SELECT row_number() OVER () AS id, {VALID_DATE} AS flight_date, * FROM completed),
known AS (SELECT {VALID_DATE} AS weather_date, {MEASURE_LIST} FROM peaks)
SELECT flight_date, carrier, origin, dest, total_delay, known.*
FROM dated LEFT JOIN known ON weather_date BETWEEN flight_date - 7 AND flight_date
WHERE flight_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY weather_date DESC) = 1
"""
