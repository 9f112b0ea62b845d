"""Forecast a flight's delay class from data available before departure: its schedule and the weather.

Every input is encoded as a categorical feature for a logistic regression. Feature hashing keeps the
model size fixed regardless of cardinality, and null or unseen values contribute nothing to the
prediction.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.models.features import NoTrainingRowsError, three_class_target
from tardywing.models.linear import PROBABILITIES
from tardywing.operators.tally import COPIES_COLUMN, count_by_row, count_total_copies
from tardywing.operators.weather import compute_daily_max_weather, with_weather
from tardywing.schemas import CODE_COLUMNS, DATE_COLUMNS
from tardywing.session import materialise

SCHEDULE_COLUMNS = (*DATE_COLUMNS, "sched_dep_time", *CODE_COLUMNS)

# Categorical features, defined as SQL expressions so that they are saved with the model.
_CATEGORIES = {
    "time_of_year": "month",
    "time_of_day": "sched_dep_time div 100",
    "carrier_code": "upper(trim(carrier))",
    "origin_code": "upper(trim(origin))",
    "temperature_band": "floor(temp_c / 5)",
    "wind_band": "floor(wind_kph / 5)",
    "precipitation_band": "ceil(precip_mm / 3)",
    "visibility_band": "floor(visibility_km)",
}
_NUM_HASH_FEATURES = 2**14
_MIN_PROBABILITY = 1e-12


def fit_predeparture(
    flights: DataFrame, weather: DataFrame, c: float = 0.02, max_iterations: int = 40
) -> PipelineModel:
    """Fit a pipeline, including its feature preparation stages, on flights that have a ``target``.

    ``c`` is the inverse regularisation strength. The small default keeps the weights of rare airports
    and carriers near zero unless there is enough data to support them.
    """
    feature_sql = ", ".join(f"{sql} AS {name}" for name, sql in _CATEGORIES.items())
    sql_transformer = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=list(_CATEGORIES),
        categoricalCols=list(_CATEGORIES),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )

    features_df = sql_transformer.transform(
        with_weather(flights, compute_daily_max_weather(weather))
    )
    examples = materialise(count_by_row(features_df.select(*_CATEGORIES, "target")))
    row_count = count_total_copies(examples)
    if not row_count:
        raise NoTrainingRowsError("there are no training rows")
    lr = LogisticRegression(
        family="multinomial",
        weightCol=COPIES_COLUMN,
        regParam=1 / (c * row_count),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    lr_model = lr.fit(
        hasher.transform(examples).select(
            "features", three_class_target(), COPIES_COLUMN
        )
    )
    return PipelineModel([sql_transformer, hasher, lr_model])


def with_forecast(
    flights: DataFrame, weather: DataFrame, model: PipelineModel
) -> DataFrame:
    """Add the class ``PROBABILITIES``, clipped to stay above zero. Returns exactly one row per input flight."""
    forecast = model.transform(
        with_weather(flights, compute_daily_max_weather(weather))
    )
    probability_cols = [
        F.greatest(F.col("shares")[class_id], F.lit(_MIN_PROBABILITY)).alias(name)
        for class_id, name in enumerate(PROBABILITIES)
    ]
    return forecast.withColumn("shares", vector_to_array(F.col("probability"))).select(
        *flights.columns, *probability_cols
    )
