"""DuckDB reference queries for the final results of the jobs in ``streams``, each a batch query over all input."""

from tardywing.plans.ingest_sql import PARSED_FLIGHT_LINES
from tardywing.plans.scoring_sql import SCORED_BY_LATEST
from tardywing.plans.shared_sql import COMPLETED, LABELLED, SCORED, delay_category_sql

_MESSAGES = (
    "messages AS (SELECT DISTINCT * FROM flight_feed WHERE event_ts IS NOT NULL)"
)
_DELAYS = f"{_MESSAGES}, delays AS (SELECT * FROM messages WHERE NOT isnan(delay))"

COMPLETED_FILE_FLIGHTS = f"""
WITH {PARSED_FLIGHT_LINES}
SELECT * EXCLUDE (distance, air_time, accepted), dep_delay + arr_delay AS total_delay,
       {delay_category_sql("dep_delay + arr_delay")} AS delay_category
FROM parsed WHERE accepted AND dep_delay + arr_delay IS NOT NULL
"""

FLIGHT_CATEGORY_STATS = f"""
WITH {COMPLETED}
SELECT delay_category, count(*) AS count, avg(total_delay) AS avg_delay FROM completed GROUP BY ALL
"""

MATCHED_MESSAGES = f"""
WITH {_DELAYS}
SELECT d.message_id AS dep_message_id, a.message_id AS arr_message_id, d.flight_id, d.carrier, d.origin, d.dest,
       d.event_ts AS dep_ts, a.event_ts AS arr_ts, d.delay AS dep_delay, a.delay AS arr_delay,
       d.delay + a.delay AS total_delay, {delay_category_sql("d.delay + a.delay")} AS delay_category
FROM delays d JOIN delays a USING (flight_id)
WHERE d.kind = 'departure' AND a.kind = 'arrival' AND a.event_ts BETWEEN d.event_ts AND d.event_ts + INTERVAL 24 HOURS
"""

FLIGHT_STATUSES = f"""
WITH newest AS (
    SELECT * FROM flight_feed WHERE kind IN ('departure', 'arrival', 'cancellation')
    QUALIFY row_number() OVER (PARTITION BY flight_id, kind ORDER BY sent_at DESC, message_id DESC) = 1
),
statuses AS (
    SELECT flight_id,
           CASE WHEN bool_or(kind = 'arrival') THEN 'arrived' WHEN bool_or(kind = 'cancellation') THEN 'cancelled'
                ELSE 'departed' END AS status,
           max(delay) FILTER (kind = 'departure' AND NOT isnan(delay)) AS dep_delay,
           max(delay) FILTER (kind = 'arrival' AND NOT isnan(delay)) AS arr_delay,
           max(sent_at) AS updated_at
    FROM newest GROUP BY ALL
)
SELECT * EXCLUDE (updated_at), dep_delay + arr_delay AS total_delay,
       {delay_category_sql("dep_delay + arr_delay")} AS delay_category, updated_at
FROM statuses
"""

AIRPORT_HOURLY_STATS = f"""
WITH {_DELAYS}
SELECT CASE kind WHEN 'departure' THEN origin ELSE dest END AS airport, kind,
       date_trunc('hour', event_ts) AS hour_start,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay BETWEEN 0 AND 15) AS on_time,
       count(*) FILTER (delay > 15) AS late, avg(delay) AS avg_delay
FROM delays WHERE kind IN ('departure', 'arrival') GROUP BY ALL
"""

CARRIER_WINDOWS = f"""
WITH {_DELAYS}
SELECT carrier, date_trunc('hour', event_ts) - to_hours(back) AS window_start, count(*) AS departures,
       avg((delay > 15)::INT) AS late_share, max(delay) AS max_delay
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM delays WHERE kind = 'departure') GROUP BY ALL
"""

DELAY_SESSIONS = f"""
WITH {_DELAYS},
late AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY origin ORDER BY event_ts) + INTERVAL 30 MINUTES AS is_first
    FROM delays WHERE kind = 'departure' AND origin IS NOT NULL AND delay > 15
)
SELECT origin, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS departures, sum(delay) AS delay_minutes
FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY origin ORDER BY event_ts) AS spell FROM late)
GROUP BY origin, spell
"""

OVERDUE_DEPARTURES = f"""
WITH {_MESSAGES}
SELECT message_id, flight_id, carrier, origin, dest, event_ts AS dep_ts, event_ts + INTERVAL 12 HOURS AS due_ts
FROM messages d
WHERE kind = 'departure' AND NOT EXISTS (
    SELECT 1 FROM messages e
    WHERE e.flight_id = d.flight_id AND e.kind IN ('arrival', 'cancellation')
      AND e.event_ts BETWEEN d.event_ts AND d.event_ts + INTERVAL 12 HOURS
)
"""

PREDICTIONS_AT_DELIVERY = f"""
WITH {LABELLED},
applied AS (
    SELECT * FROM (SELECT row_number() OVER () AS id, * FROM labelled) LEFT JOIN saved_models ON saved_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC, model_id DESC) = 1
), {SCORED}
SELECT year, month, day, carrier, origin, dest, dep_delay, arr_delay, received_at, model_id, prediction FROM scored
"""

DAILY_MODEL_QUALITY = f"""
WITH {SCORED_BY_LATEST}
SELECT received_at::DATE AS received_date, count(*) AS flights, avg((prediction = target)::INT) AS accuracy,
       count(*) FILTER (target = 2 AND prediction <> 2) AS missed_late
FROM scored GROUP BY ALL
"""
