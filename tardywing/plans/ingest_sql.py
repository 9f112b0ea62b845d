"""DuckDB reference queries for the jobs in ``ingest``."""

from pyspark.sql.types import IntegerType, StringType, StructField

from tardywing.plans.shared_sql import COMPLETED, VALID_DATE
from tardywing.schemas import WORKING_COLUMNS
from tardywing.sources.csv_files import FLIGHT_LAYOUT, WEATHER_LAYOUT, CsvLayout

_FIELDS = """[
    CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""


def _cast_column_sql(column: StructField) -> str:
    text_column = f"{column.name}_text"
    double_expr = f"try_cast({text_column} AS DOUBLE)"
    if column.dataType == StringType():
        return text_column
    if column.dataType == IntegerType():
        return f"CASE WHEN {double_expr} = floor({double_expr}) THEN try_cast({double_expr} AS INTEGER) END"
    return f"CASE WHEN isfinite({double_expr}) THEN {double_expr} END"


def _parse_csv_ctes(lines_table: str, layout: CsvLayout) -> str:
    """Build the ``headers`` and ``parsed`` CTEs for a table of CSV lines."""
    text_exprs = ", ".join(
        f"present[list_position(names, '{name}')] AS {name}_text"
        for name in layout.schema.names
    )
    cast_exprs = ", ".join(
        f"{_cast_column_sql(column)} AS {column.name}" for column in layout.schema
    )
    valid_condition = " AND ".join(
        f"({column.name}_text IS NULL OR {_cast_column_sql(column)} IS NOT NULL)"
        for column in layout.required
    )
    return f"""split AS (
        SELECT *, {_FIELDS} AS fields FROM {lines_table}
    ), headers AS (
        SELECT file_id, fields AS names,
               [name FOR name IN {sorted(layout.required.names)} IF NOT list_contains(fields, name)] AS missing
        FROM split WHERE line_no = 1
    ), data_lines AS (
        SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') THEN f END FOR f IN fields] AS present
        FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
    ), parsed AS (
        SELECT file_id, {cast_exprs}, len(missing) = 0 AND len(fields) <= len(names) AND {valid_condition} AS accepted
        FROM (SELECT *, {text_exprs} FROM data_lines)
    )"""


def _invalid_time_sql(column: str) -> str:
    return (
        f"({column} IS NULL OR {column} NOT BETWEEN 0 AND 2400 OR {column} % 100 >= 60)"
    )


PARSED_FLIGHT_LINES = _parse_csv_ctes("flight_lines", FLIGHT_LAYOUT)

TYPED_FLIGHT_ROWS = (
    f"WITH {PARSED_FLIGHT_LINES} SELECT * EXCLUDE (accepted) FROM parsed WHERE accepted"
)

TYPED_WEATHER_ROWS = f"""
WITH {_parse_csv_ctes("(SELECT 1 AS file_id, * FROM weather_lines)", WEATHER_LAYOUT)}
SELECT * EXCLUDE (file_id, accepted) FROM parsed WHERE accepted
"""

FILE_VALIDATION_RESULTS = f"""
WITH {PARSED_FLIGHT_LINES}
SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       count(accepted) AS data_lines,
       count(*) FILTER (NOT accepted) AS rejected_lines,
       count(*) FILTER (accepted AND dep_delay + arr_delay IS NULL) AS missing_delay_lines,
       count(*) FILTER (accepted AND dep_delay + arr_delay IS NOT NULL) AS usable_lines
FROM headers LEFT JOIN parsed USING (file_id)
GROUP BY ALL
"""

CARRIER_QUALITY_ISSUES = f"""
WITH {COMPLETED},
delivered AS (SELECT carrier, count(*) AS n FROM flights GROUP BY ALL),
kept AS (
    SELECT carrier, count(*) AS n, count(*) FILTER ({VALID_DATE} IS NULL) AS bad_dates,
           count(*) FILTER ({_invalid_time_sql("dep_time")} OR {_invalid_time_sql("arr_time")}) AS bad_times
    FROM completed GROUP BY ALL
),
different AS (SELECT carrier, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM completed) GROUP BY ALL)
SELECT d.carrier, d.n AS total_rows, d.n - coalesce(k.n, 0) AS dropped_rows, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(bad_times, 0) AS bad_times, coalesce(k.n - u.n, 0) AS repeats
FROM delivered d
LEFT JOIN kept k ON d.carrier IS NOT DISTINCT FROM k.carrier
LEFT JOIN different u ON d.carrier IS NOT DISTINCT FROM u.carrier
"""

DELIVERY_LAGS = f"""
WITH lags AS (SELECT carrier, (received_at::DATE - {VALID_DATE})::INT AS days FROM flights),
sorted AS (SELECT carrier, count(*) AS n, list(days ORDER BY days) AS d FROM lags WHERE days IS NOT NULL GROUP BY ALL)
SELECT carrier, n AS records, d[(50 * n + 99) // 100] AS p50_days, d[(90 * n + 99) // 100] AS p90_days,
       d[(99 * n + 99) // 100] AS p99_days, d[n] AS max_days
FROM sorted
"""

REPORTING_LAGS = """
SELECT kind, count(*) AS messages, count(*) FILTER (lag > 1) AS over_1h, count(*) FILTER (lag > 6) AS over_6h,
       count(*) FILTER (lag > 24) AS over_24h, count(*) FILTER (lag > 72) AS over_72h, max(lag) AS max_hours
FROM (SELECT DISTINCT *, epoch(sent_at - event_ts) / 3600 AS lag FROM flight_feed WHERE event_ts IS NOT NULL)
GROUP BY ALL
"""

CLEANED_FLIGHTS = f"WITH {COMPLETED} SELECT {', '.join(WORKING_COLUMNS)} FROM completed"

LABELLED_DEPARTURES = (
    f"WITH {COMPLETED} SELECT year, month, day, dep_delay, dep_status FROM completed"
)

LABELLED_ARRIVALS = (
    f"WITH {COMPLETED} SELECT year, month, day, arr_delay, arr_status FROM completed"
)
