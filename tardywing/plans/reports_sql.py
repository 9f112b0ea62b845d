"""DuckDB reference queries for the jobs in ``reports``."""

from tardywing.plans.reports import CORRELATION_COLUMNS
from tardywing.plans.shared_sql import (
    COMPLETED,
    MEASURE_LIST,
    DAILY_MAX_WEATHER,
    VALID_DATE,
    merged_pairs_ctes,
    same_day_pairs_cte,
    pearson_sql,
    same_date_sql,
    nan_to_null_sql,
)

_CATEGORY_COUNTS = """
    count(*) AS flights, count(*) FILTER (delay_category = 'early') AS early,
    count(*) FILTER (delay_category = 'on_time') AS on_time, count(*) FILTER (delay_category = 'late') AS late
"""

_FLIGHT_READINGS = f"""{COMPLETED}, {DAILY_MAX_WEATHER},
widths(measure, width) AS (
    VALUES ('temp_c', 5), ('wind_kph', 10), ('humidity', 10), ('precip_mm', 5), ('visibility_km', 2)
),
flight_readings AS (
    SELECT * FROM (
        SELECT dep_delay, arr_delay, total_delay, {MEASURE_LIST}
        FROM completed f LEFT JOIN peaks w ON {same_date_sql("f", "w")}
    ) UNPIVOT INCLUDE NULLS (reading FOR measure IN ({MEASURE_LIST}))
)"""


def _correlation_row_sql(feature: str) -> str:
    corr_exprs = ", ".join(
        f"{pearson_sql(f'v.{feature}', f'v.{other}')} AS {other}"
        for other in CORRELATION_COLUMNS
    )
    return f"SELECT '{feature}' AS feature, {corr_exprs} FROM v"


MONTHLY_PAIR_STATS = f"""
WITH {COMPLETED}, {merged_pairs_ctes("completed")}
SELECT month, delay_category, count(*) AS num_flights, avg(total_delay) AS avg_delay FROM merged GROUP BY ALL
"""

FLIGHT_AND_PAIR_SHARES = f"""
WITH {COMPLETED}, {same_day_pairs_cte("completed")},
counted AS (
    SELECT month, delay_category, count(*) FILTER (own) AS flights, count(*) FILTER (NOT own) AS pairs
    FROM (
        SELECT month, delay_category, true AS own FROM completed
        UNION ALL SELECT month, delay_category, false FROM pairs
    )
    GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER (PARTITION BY month) AS flight_share,
       pairs / sum(pairs) OVER (PARTITION BY month) AS pair_share
FROM counted
"""

SEASONAL_DELAYS = f"""
WITH {COMPLETED},
seasons AS (
    SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
                   WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (9, 10, 11) THEN 'autumn' END AS season
    FROM completed
)
SELECT month, season, count(*) AS n, avg(total_delay) AS avg_delay,
       (SELECT avg(total_delay) FROM seasons other WHERE other.season = s.season) AS season_avg_delay
FROM seasons s GROUP BY month, season
"""

HOURLY_DELAYS = f"""
WITH {COMPLETED}
SELECT origin,
       CASE WHEN sched_dep_time BETWEEN 0 AND 2400 AND sched_dep_time % 100 < 60
            THEN sched_dep_time // 100 % 24 END AS dep_hour,
       count(*) AS flights, avg(dep_delay) AS avg_dep_delay, avg((dep_delay > 15)::INT) AS late_share
FROM completed GROUP BY ALL
"""

DAILY_DELAYS = f"""
WITH {COMPLETED},
dated AS (SELECT origin, {VALID_DATE} AS flight_date, total_delay FROM completed),
trailing_means AS (
    SELECT *, avg(total_delay) OVER (history RANGE INTERVAL 6 DAYS PRECEDING) AS one_week,
           avg(total_delay) OVER (history RANGE INTERVAL 27 DAYS PRECEDING) AS four_weeks
    FROM dated WHERE flight_date IS NOT NULL
    WINDOW history AS (PARTITION BY origin ORDER BY flight_date)
)
SELECT origin, flight_date, count(*) AS flights, avg(total_delay) AS avg_delay,
       any_value(one_week) AS avg_delay_7d, any_value(four_weeks) AS avg_delay_28d
FROM trailing_means GROUP BY ALL
"""

YEARLY_DELAY_CHANGES = f"""
WITH {COMPLETED},
monthly AS (
    SELECT carrier, year, month, count(*) AS flights, avg(total_delay) AS avg_delay
    FROM completed WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT m.*, p.avg_delay AS previous_avg_delay, m.avg_delay - p.avg_delay AS delay_change
FROM monthly m
LEFT JOIN monthly p ON m.carrier IS NOT DISTINCT FROM p.carrier AND m.month = p.month AND m.year = p.year + 1
"""

CORRELATIONS = f"""
WITH {COMPLETED},
v AS (SELECT {nan_to_null_sql(*CORRELATION_COLUMNS)} FROM completed)
{" UNION ALL ".join(_correlation_row_sql(feature) for feature in CORRELATION_COLUMNS)}
"""

DELAYS_BY_WEATHER_BAND = f"""
WITH {_FLIGHT_READINGS}
SELECT measure, (floor(reading / width) * width)::INT AS band_start, count(*) AS flights,
       avg(total_delay) AS avg_delay, avg((total_delay > 15)::INT) AS late_share
FROM flight_readings JOIN widths USING (measure) GROUP BY ALL
"""

WEATHER_CORRELATIONS = f"""
WITH {_FLIGHT_READINGS}
SELECT measure, count(reading) AS flights, {pearson_sql("reading", "dep_delay")} AS dep_corr,
       {pearson_sql("reading", "arr_delay")} AS arr_corr, {pearson_sql("reading", "total_delay")} AS total_corr
FROM widths LEFT JOIN flight_readings USING (measure) GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""
WITH {COMPLETED}
SELECT carrier, dep_status, arr_status, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY carrier, dep_status) AS share, avg(dep_delay - arr_delay) AS avg_gain
FROM completed GROUP BY carrier, dep_status, arr_status
"""

CARRIER_RANKING = f"""
WITH {COMPLETED},
carriers AS (
    SELECT year, carrier, {_CATEGORY_COUNTS}, count(*) FILTER (total_delay > 15) / count(*) AS late_share,
           avg(total_delay) AS avg_delay
    FROM completed WHERE year IS NOT NULL AND carrier IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY late_share))::INT AS year_rank FROM carriers
"""

COSTLIEST_ROUTES = f"""
WITH {COMPLETED},
routes AS (
    SELECT year, origin, dest, count(*) AS flights, count(*) FILTER (total_delay > 15) AS late_flights,
           sum(total_delay) FILTER (total_delay > 15) AS late_minutes
    FROM completed WHERE year IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY late_minutes DESC, origin, dest))::INT AS place,
       origin, dest, flights, late_flights, late_minutes
FROM routes WHERE late_flights > 0 QUALIFY place <= 10
"""

DASHBOARD_CUBE = f"""
WITH {COMPLETED}
SELECT grouping(year) = 1 AS all_years, grouping(carrier) = 1 AS all_carriers, grouping(origin) = 1 AS all_origins,
       year, carrier, origin, {_CATEGORY_COUNTS}, avg(total_delay) AS avg_delay
FROM completed GROUP BY CUBE (year, carrier, origin) HAVING count(*) > 0
"""

AIRPORT_PERCENTILES = f"""
WITH {COMPLETED},
sorted AS (SELECT origin, count(*) AS n, list(total_delay ORDER BY total_delay) AS delays FROM completed GROUP BY ALL)
SELECT origin, n AS flights, delays[(50 * n + 99) // 100] AS p50, delays[(90 * n + 99) // 100] AS p90,
       delays[(99 * n + 99) // 100] AS p99, delays[n] AS max_delay
FROM sorted
"""
