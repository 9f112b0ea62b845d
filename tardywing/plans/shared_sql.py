"""Shared fragments of the DuckDB reference queries that define each job's expected output.

The queries are deliberately naive: they generate every pair and sort entire groups, so they share no
optimisations with the jobs they validate. The constants here are mostly common table expressions (CTEs).
"""

from tardywing.schemas import MEASURE_COLUMNS


def delay_category_sql(delay: str) -> str:
    """Return a SQL expression that categorises a delay as early, on time or late."""
    return f"CASE WHEN {delay} < 0 THEN 'early' WHEN {delay} <= 15 THEN 'on_time' WHEN {delay} > 15 THEN 'late' END"


def nan_to_null_sql(*columns: str) -> str:
    """Return a select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in columns
    )


def same_date_sql(left: str, right: str) -> str:
    """Return a null-safe join condition on year, month and day."""
    return " AND ".join(
        f"{left}.{part} IS NOT DISTINCT FROM {right}.{part}"
        for part in ("year", "month", "day")
    )


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation over non-null pairs, which is null if either column is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def same_day_pairs_cte(flights_table: str) -> str:
    """Return the ``pairs`` CTE, a self-join of each departure to every arrival on the same date."""
    return f"""pairs AS (
        SELECT d.year, d.month, d.day, d.dep_delay, {delay_category_sql("d.dep_delay")} AS dep_status,
               a.arr_delay, {delay_category_sql("a.arr_delay")} AS arr_status,
               d.dep_delay + a.arr_delay AS total_delay, {delay_category_sql("d.dep_delay + a.arr_delay")} AS delay_category
        FROM {flights_table} d JOIN {flights_table} a ON {same_date_sql("d", "a")}
    )"""


def merged_pairs_ctes(flights_table: str) -> str:
    """Return CTEs ending in ``merged``, which left-joins a table's same-day pairs to the weather readings."""
    return f"""{READINGS}, {same_day_pairs_cte(flights_table)}, merged AS (
        SELECT p.* EXCLUDE (total_delay, delay_category), {MEASURE_LIST}, total_delay, delay_category
        FROM pairs p LEFT JOIN readings w ON {same_date_sql("p", "w")}
    )"""


MEASURE_LIST = ", ".join(MEASURE_COLUMNS)
CLEAN_MEASURES = nan_to_null_sql(*MEASURE_COLUMNS)
VALID_DATE = (
    "CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END"
)
LABELS = "labels(number, label) AS (VALUES (0, 'early'), (1, 'on_time'), (2, 'late'))"

COMPLETED = f"""completed AS (
    SELECT *, {delay_category_sql("dep_delay")} AS dep_status, {delay_category_sql("arr_delay")} AS arr_status,
           dep_delay + arr_delay AS total_delay, {delay_category_sql("dep_delay + arr_delay")} AS delay_category
    FROM flights
    WHERE NOT isnan(dep_delay) AND NOT isnan(arr_delay)
)"""

LABELLED = f"""{COMPLETED}, {LABELS}, labelled AS (
    SELECT c.*, number AS target FROM completed c JOIN labels ON label = delay_category WHERE month IS NOT NULL
)"""

READINGS = f"readings AS (SELECT year, month, day, {CLEAN_MEASURES} FROM weather)"

DAILY_MAX_WEATHER = f"""{READINGS}, peaks AS (
    SELECT year, month, day, {", ".join(f"max({name}) AS {name}" for name in MEASURE_COLUMNS)} FROM readings GROUP BY ALL
)"""

LATEST_MODEL = "latest_model AS (SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"

# Requires an ``applied`` table containing each flight's features joined to the model columns.
SCORED = """scores AS (
    SELECT *, [intercepts[k]
               + coefficients[k][1] * (month - means[1]) / scales[1]
               + coefficients[k][2] * (dep_delay - means[2]) / scales[2]
               + coefficients[k][3] * (arr_delay - means[3]) / scales[3] FOR k IN [1, 2, 3]] AS score
    FROM applied
), odds AS (
    SELECT *, [exp(s - list_max(score)) FOR s IN score] AS chances FROM scores
), scored AS (
    SELECT *, [c / list_sum(chances) FOR c IN chances] AS probability,
           CASE WHEN model_id IS NOT NULL THEN list_position(score, list_max(score)) - 1 END AS prediction
    FROM odds
)"""
