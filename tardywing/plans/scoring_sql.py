"""DuckDB reference queries for the jobs in ``scoring``."""

from tardywing.plans.shared_sql import COMPLETED, LABELLED, LATEST_MODEL, SCORED

SCORED_BY_LATEST = f"{LABELLED}, {LATEST_MODEL}, applied AS (SELECT * FROM labelled, latest_model), {SCORED}"

SCORED_FLIGHTS = f"""
WITH {SCORED_BY_LATEST}
SELECT year, month, day, carrier, origin, dest, dep_delay, arr_delay, model_id, prediction,
       shown[1] AS p_early, shown[2] AS p_on_time, shown[3] AS p_late
FROM (SELECT *, [CASE WHEN p < 1e-12 THEN 0 ELSE p END FOR p IN probability] AS shown FROM scored)
"""

MODEL_QUALITY = f"""
WITH {SCORED_BY_LATEST},
shares AS (
    SELECT label, count(*) FILTER (target = number) AS n,
           coalesce(avg((target = number)::INT) FILTER (prediction = number), 0) AS p,
           coalesce(avg((prediction = number)::INT) FILTER (target = number), 0) AS r
    FROM labels LEFT JOIN scored ON number IN (target, prediction) GROUP BY ALL
),
classes AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, n / greatest(sum(n) OVER (), 1) AS w FROM shares),
overall AS (SELECT coalesce(avg((target = prediction)::INT), 0) AS correct, count(*) AS n FROM scored)
SELECT label, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted_avg', sum(w * p), sum(w * r), sum(w * f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'accuracy', correct, correct, correct, n FROM overall
"""

CONFUSION_COUNTS = f"WITH {SCORED_BY_LATEST} SELECT target, prediction, count(*) AS n FROM scored GROUP BY ALL"

PROBABILITY_BINS = f"""
WITH {SCORED_BY_LATEST},
bins AS (SELECT label, unnest(range(10))::INT AS bin FROM labels),
binned AS (
    SELECT label, least(floor(10 * probability[number + 1]), 9) AS bin, target = number AS hit FROM scored, labels
)
SELECT label, bins.bin, count(hit) AS n, count(*) FILTER (hit) AS hits
FROM bins LEFT JOIN binned USING (label, bin) GROUP BY ALL
"""

MODEL_RANKING = f"""
WITH {LABELLED}, applied AS (SELECT * FROM labelled, saved_models), {SCORED},
figures AS (
    SELECT model_id, count(target) AS flights, avg((target = prediction)::INT) AS accuracy,
           avg(-ln(greatest(probability[target + 1], 1e-15))) FILTER (target IS NOT NULL) AS log_loss
    FROM saved_models LEFT JOIN scored USING (model_id) GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY accuracy DESC, model_id DESC))::INT AS model_rank FROM figures
"""

FEATURE_SHIFTS = f"""
WITH {COMPLETED}, {LATEST_MODEL},
observed AS (
    SELECT year, month, 'dep_delay' AS feature, 2 AS place, dep_delay AS x FROM completed
    UNION ALL SELECT year, month, 'arr_delay', 3, arr_delay FROM completed
)
SELECT year, month, feature, count(*) AS flights, (avg(x) - means[place]) / scales[place] AS mean_shift,
       stddev_pop(x) / scales[place] AS spread_ratio
FROM observed, latest_model GROUP BY year, month, feature, place, means, scales
"""
