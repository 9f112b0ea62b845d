"""Edge-case input rows. All of them, including the malformed CSV lines, are synthetic test data."""

from datetime import datetime, timedelta

from tests.support import NAN, make_csv_lines, flight, make_message

_ONE_MICROSECOND = timedelta(microseconds=1)
_LATE_EVENING = datetime(2024, 12, 27, 23, 45)
# This time falls in the daylight saving gap of the test session's time zone.
_DST_GAP_TIME = datetime(2024, 3, 10, 2, 15)
_EDGE_CASE_CODES = (None, "", "aaa", " AAA", "Ж")
_REVISED_AT = datetime(2025, 3, 1)
_HEADER = "year,month,day,dep_time,dep_delay,arr_time,arr_delay,carrier,origin,dest"

_COMPLETED = [
    *[
        flight(delay, 0.0, flight=number)
        for number, delay in enumerate([-0.25, 0.0, 15.0, 15.25, 10.0, 7.5])
    ],
    *[
        flight(tenths / 10, 15 - tenths / 10, day=15, flight=tenths)
        for tenths in (1, 3, 7, 49, 149, 151, -3)
    ],
    *[flight(10.0, 10.0, day=16)] * 40,
    flight(250_000.0, 250_000.0, day=17),
    flight(-9_000.0, 3.0, day=17, flight=78),
    flight(5.0, 6.0, year=None, month=None, day=None),
    flight(-5.0, 30.0, year=None, month=None, day=None),
    flight(1.0, 2.0, month=None, day=5),
    flight(1.0, 2.0, month=5, day=None),
    flight(3.0, 4.0, year=0, month=0, day=0),
    flight(3.0, 4.0, month=2, day=29),
    flight(3.0, 4.0, year=2024, month=2, day=29),
    flight(30.0, 4.0, year=2013, month=13),
    *[
        flight(20.0, -1.0, carrier=code, origin=code, dest=code, tailnum=code)
        for code in _EDGE_CASE_CODES
    ],
    *[
        flight(2.0, 2.0, day=18, dep_time=time, sched_dep_time=time)
        for time in (None, -1, 0, 875, 2359, 2400, 2401)
    ],
    flight(4.0, 4.0, day=19, distance=NAN, air_time=60.0, remarks="é" * 5_000),
    flight(
        4.0,
        4.0,
        day=19,
        distance=NAN,
        air_time=60.0,
        remarks="é" * 5_000,
        received_at=datetime(2024, 8, 1),
    ),
]

_FLIGHTS = [
    *_COMPLETED,
    flight(None, 1.0, day=20),
    flight(NAN, 2.0, day=20),
    flight(3.0, NAN, day=20),
    flight(None, None, day=17, received_at=datetime(2024, 1, 1)),
    *[
        flight(8.0, 9.0, day=21, received_at=cutoff - offset)
        for cutoff in (
            datetime(2024, 7, 1),
            datetime(2024, 12, 30),
            datetime(2024, 12, 31),
            datetime(2025, 1, 1),
        )
        for offset in (_ONE_MICROSECOND, timedelta(0))
    ],
    *[
        flight(8.0, 7.0, day=22, received_at=_DST_GAP_TIME - offset)
        for offset in (_ONE_MICROSECOND, timedelta(0))
    ],
    flight(8.0, 7.0, day=23, received_at=datetime(1969, 12, 31, 23)),
]

_FEED = [
    make_message(1, 1, "departure", _LATE_EVENING),
    make_message(2, 1, "arrival", _LATE_EVENING + timedelta(hours=24)),
    make_message(
        3, 1, "arrival", _LATE_EVENING + timedelta(hours=24) + _ONE_MICROSECOND
    ),
    make_message(4, 1, "arrival", _LATE_EVENING - _ONE_MICROSECOND),
    make_message(5, 2, "departure", _LATE_EVENING + timedelta(minutes=30)),
    make_message(
        6,
        2,
        "cancellation",
        _LATE_EVENING + timedelta(hours=12, minutes=30),
        delay=None,
    ),
    make_message(7, 3, "departure", _LATE_EVENING + timedelta(minutes=60)),
    make_message(
        8, 3, "arrival", _LATE_EVENING + timedelta(hours=13) + _ONE_MICROSECOND
    ),
    make_message(
        9, -4, "departure", _LATE_EVENING + timedelta(minutes=90) + _ONE_MICROSECOND
    ),
    make_message(
        10,
        -4,
        "arrival",
        _LATE_EVENING + timedelta(minutes=90) + _ONE_MICROSECOND,
        delay=-5.0,
    ),
    make_message(
        11, 5, "departure", _LATE_EVENING, delay=15.0, origin=None, carrier=None
    ),
    make_message(12, 5, "departure", _LATE_EVENING, delay=NAN),
    make_message(13, 5, "arrival", None),
    make_message(14, 6, "Departure", _LATE_EVENING),
    *[make_message(15, 7, "departure", _DST_GAP_TIME)] * 30,
    make_message(16, 7, "arrival", _DST_GAP_TIME + timedelta(hours=2), dest=""),
    make_message(17, 8, "departure", datetime(1969, 12, 31, 23, 50)),
    make_message(18, 8, "arrival", datetime(1970, 1, 1, 11, 50)),
    *[
        make_message(
            100 + n,
            9,
            "departure",
            _LATE_EVENING - timedelta(minutes=25 * n),
            origin="CCC",
        )
        for n in range(70)
    ],
]

_LINES = [
    *make_csv_lines(
        -1,
        _HEADER,
        '2020,1,2,517.0,1e1,+830,-.5, A ,"B,""C",D\\',
        "2020,1,2,517,1,830,2,A,B,C,",
        "2020,1,12.5,517,1,830,2,A,B,C",
        "2020,1,2,517,12d,830,2,A,B,C",
        "2020,1,2,517,Infinity,830,2,A,B,C",
        "2020,1,2,99999999999,1,830,2,A,B,C",
        '"2020","NA",N/A,"",NaN,null,NULL,"NA",na,',
        "2020,1",
        ",,,,,,,,,",
        "",
        " ",
        "," * 30_000,
        _HEADER,
        _HEADER,
    ),
    *make_csv_lines(
        901,
        'carrier,"note, with ""comma""",distance,origin,dest,arr_delay,arr_time,dep_delay,dep_time,day,month,"year"',
        '#A,"x,y",12min,B,C,2,830,1,517,30,2,2020',
        '#A,"x,y",12min,B,C,2,830,1,517,30,2,2020',
        " ",
    ),
    *make_csv_lines(902, _HEADER),
    *make_csv_lines(903, "Year, month,day", "2020,1,2", "", "Year, month,day"),
    *make_csv_lines(904, "", _HEADER),
]

EDGE_CASE_ROWS = {
    "flights": _FLIGHTS,
    "staged_flights": _COMPLETED,
    "flight_feed": _FEED,
    "flight_lines": _LINES,
    "weather": [
        {"temp_c": -0.5, "wind_kph": NAN},
        *[{"year": 2022, "month": 3, "day": 16, "temp_c": NAN, "humidity": 100.0}] * 2,
        {"year": 2022, "month": 2, "day": 29, "temp_c": 5.0},
    ],
    "weather_revisions": [
        {"revision_id": -1, "revised_at": _REVISED_AT, "temp_c": 1.0},
        {"revision_id": -2, "revised_at": _REVISED_AT, "temp_c": 2.0},
        *[
            {
                "revision_id": -3,
                "revised_at": _REVISED_AT,
                "year": 2022,
                "month": 3,
                "day": 16,
                "temp_c": NAN,
            }
        ]
        * 2,
        {
            "revision_id": -4,
            "revised_at": _REVISED_AT,
            "year": 0,
            "month": 0,
            "day": 0,
            "temp_c": 4.0,
        },
    ],
    "metric_store": [
        {"key": "airport:GONE", "field": None, "value": "kept"},
        {"key": "airport:GONE", "field": "departures", "value": "removed"},
        {"key": "Airport:GONE", "field": "departures", "value": "kept"},
        {"key": "last_update", "field": "", "value": "kept"},
    ],
    "saved_models": [
        {
            "model_id": 7,
            "saved_at": _DST_GAP_TIME,
            "means": [0.0] * 3,
            "scales": [1.0] * 3,
            "coefficients": [[0.0] * 3] * 3,
            "intercepts": [0.0, 1.0, 1.0],
        }
    ],
}
