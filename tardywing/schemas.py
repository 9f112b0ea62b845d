"""Column groups and the declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE_COLUMNS = ("year", "month", "day")
CODE_COLUMNS = ("carrier", "origin", "dest")
DELAY_COLUMNS = ("dep_delay", "arr_delay")
MEASURE_COLUMNS = ("temp_c", "wind_kph", "humidity", "precip_mm", "visibility_km")

WORKING_COLUMNS = (
    *DATE_COLUMNS,
    "dep_time",
    "dep_delay",
    "arr_time",
    "arr_delay",
    *CODE_COLUMNS,
)
LABELLED_DELAY_COLUMNS = ("dep_delay", "dep_status", "arr_delay", "arr_status")
TOTAL_DELAY_COLUMNS = ("total_delay", "delay_category")
MERGED_COLUMNS = (
    *DATE_COLUMNS,
    *LABELLED_DELAY_COLUMNS,
    *MEASURE_COLUMNS,
    *TOTAL_DELAY_COLUMNS,
)
FLIGHT_FACT_COLUMNS = (
    *DATE_COLUMNS,
    *CODE_COLUMNS,
    *LABELLED_DELAY_COLUMNS,
    *MEASURE_COLUMNS,
    *TOTAL_DELAY_COLUMNS,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DATE_TYPES = dict.fromkeys(DATE_COLUMNS, IntegerType())
_CODE_TYPES = dict.fromkeys(CODE_COLUMNS, StringType())
_MEASURE_TYPES = dict.fromkeys(MEASURE_COLUMNS, DoubleType())

FLIGHTS_SCHEMA = _table(
    **_DATE_TYPES,
    dep_time=IntegerType(),
    sched_dep_time=IntegerType(),
    dep_delay=DoubleType(),
    arr_time=IntegerType(),
    sched_arr_time=IntegerType(),
    arr_delay=DoubleType(),
    **_CODE_TYPES,
    flight=LongType(),
    tailnum=StringType(),
    air_time=DoubleType(),
    distance=DoubleType(),
    remarks=StringType(),
    received_at=TimestampNTZType(),
)
STAGED_FLIGHTS_SCHEMA = StructType([FLIGHTS_SCHEMA[name] for name in WORKING_COLUMNS])
FLIGHT_LINES_SCHEMA = _table(file_id=LongType(), line_no=LongType(), line=StringType())
FLIGHT_FEED_SCHEMA = _table(
    message_id=LongType(),
    flight_id=LongType(),
    kind=StringType(),
    event_ts=TimestampNTZType(),
    sent_at=TimestampNTZType(),
    **_DATE_TYPES,
    **_CODE_TYPES,
    delay=DoubleType(),
)
WEATHER_SCHEMA = _table(**_DATE_TYPES, **_MEASURE_TYPES)
WEATHER_LINES_SCHEMA = _table(line_no=LongType(), line=StringType())
WEATHER_REVISIONS_SCHEMA = _table(
    revision_id=LongType(),
    revised_at=TimestampNTZType(),
    **_DATE_TYPES,
    **_MEASURE_TYPES,
)
METRICS_SCHEMA = _table(key=StringType(), field=StringType(), value=StringType())
METRIC_WRITES_SCHEMA = StructType(
    [
        *_table(write_id=LongType()),
        *METRICS_SCHEMA,
        *_table(written_at=TimestampNTZType()),
    ]
)
MODEL_WEIGHTS_SCHEMA = _table(
    means=ArrayType(DoubleType()),
    scales=ArrayType(DoubleType()),
    coefficients=ArrayType(ArrayType(DoubleType())),
    intercepts=ArrayType(DoubleType()),
)
SAVED_MODELS_SCHEMA = StructType(
    [*_table(model_id=LongType(), saved_at=TimestampNTZType()), *MODEL_WEIGHTS_SCHEMA]
)

INPUT_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "staged_flights": STAGED_FLIGHTS_SCHEMA,
    "flight_lines": FLIGHT_LINES_SCHEMA,
    "flight_feed": FLIGHT_FEED_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "weather_lines": WEATHER_LINES_SCHEMA,
    "weather_revisions": WEATHER_REVISIONS_SCHEMA,
    "metric_store": METRICS_SCHEMA,
    "metric_writes": METRIC_WRITES_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
}
