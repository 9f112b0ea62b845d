"""DuckDB reference queries for the results of the jobs in ``training``."""

from tardywing.models.features import FEATURES
from tardywing.plans.shared_sql import LABELLED


def _scale_feature_sql(feature: str) -> str:
    mean = f"SELECT avg({feature}) FROM training"
    scale = f"SELECT CASE WHEN count(DISTINCT {feature}) = 1 THEN 1 ELSE stddev_pop({feature}) END FROM training"
    return f"({feature} - ({mean})) / ({scale}) AS {feature}_scaled"


SCALED_FEATURES = f"""
WITH {LABELLED}, training AS (SELECT * FROM labelled WHERE year < 2023)
SELECT CASE WHEN year < 2023 THEN 'train' ELSE 'test' END AS side, year, month, dep_delay, arr_delay,
       {", ".join(_scale_feature_sql(feature) for feature in FEATURES)}
FROM labelled WHERE year IS NOT NULL
"""
