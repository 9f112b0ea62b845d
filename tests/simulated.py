"""Synthetic flight history in which delays increase with departure hour, precipitation and carrier index."""

import random
from datetime import date, datetime, time, timedelta

from tardywing.schemas import WEATHER_SCHEMA, WORKING_COLUMNS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import make_csv_lines, flight

_FIRST_DAY, _DAYS = date(2015, 1, 1), 3_653
_ROUGH_MODEL = {
    "model_id": 50,
    "saved_at": datetime(2024, 6, 1),
    "means": [6.5, 10.0, 7.0],
    "scales": [3.4, 36.0, 45.0],
    "coefficients": [[0.2, -6.0, -12.0], [0.1, 1.0, 3.0], [-0.3, 5.0, 9.0]],
    "intercepts": [-3.0, 2.0, 1.0],
}


def simulate_tables(num_flights: int = 24_000) -> dict[str, list[dict]]:
    """Generate rows, including edge cases, for all input tables except the feed and the revisions."""
    rng = random.Random(5)
    days = [_FIRST_DAY + timedelta(days=offset) for offset in range(_DAYS)]
    weather = {day: _weather(day, rng) for day in days}
    history = [
        _simulate_flight(day, weather[day], rng)
        for day in rng.choices(days, k=num_flights)
    ]
    # Exclude outliers: months-long delays would dominate the scalers and make the accuracy tests uninformative.
    edge_cases = [
        row
        for row in EDGE_CASE_ROWS["flights"]
        if not abs(row["dep_delay"] or 0) > 1_000
    ]
    files = [
        _to_csv_lines(file_id, WORKING_COLUMNS, history[file_id:5_000:4])
        for file_id in range(4)
    ]
    return {
        "flights": history + edge_cases,
        "staged_flights": history[:1_200]
        + [row for row in edge_cases if row in EDGE_CASE_ROWS["staged_flights"]],
        "flight_lines": [line for file in files for line in file]
        + EDGE_CASE_ROWS["flight_lines"],
        "weather": [*weather.values(), *EDGE_CASE_ROWS["weather"]],
        "weather_lines": _to_csv_lines(
            1, WEATHER_SCHEMA.names, [*weather.values(), *EDGE_CASE_ROWS["weather"]]
        ),
        "metric_store": EDGE_CASE_ROWS["metric_store"],
        "saved_models": [_ROUGH_MODEL, *EDGE_CASE_ROWS["saved_models"]],
    }


def _weather(day: date, rng: random.Random) -> dict:
    precip_mm = rng.expovariate(0.2) if rng.random() < 0.3 else 0.0
    return {
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "temp_c": rng.gauss(12, 8),
        "precip_mm": precip_mm,
    }


def _simulate_flight(day: date, weather: dict, rng: random.Random) -> dict:
    hour = rng.randint(5, 23)
    carrier = rng.randrange(6)
    is_delayed = (
        rng.random() < 0.02 * (hour - 5) + 0.03 * weather["precip_mm"] + 0.02 * carrier
    )
    dep_delay = round(rng.gauss(-3, 4) + is_delayed * rng.expovariate(1 / 40))
    return flight(
        float(dep_delay),
        float(dep_delay + round(rng.gauss(-2, 10))),
        year=day.year,
        month=day.month,
        day=day.day,
        sched_dep_time=100 * hour + rng.randrange(60),
        carrier=f"C{carrier}",
        origin=f"A{int(rng.expovariate(0.4))}",
        dest=f"A{int(rng.expovariate(0.4))}",
        tailnum=f"T{rng.randrange(3_000)}",
        received_at=datetime.combine(day + timedelta(days=1), time(6)),
    )


def _to_csv_lines(file_id: int, columns: list[str], rows: list[dict]) -> list[dict]:
    return make_csv_lines(
        file_id,
        ",".join(columns),
        *[",".join(str(row.get(name, "")) for name in columns) for row in rows],
    )
