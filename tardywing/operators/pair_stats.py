"""Exact counts and sums over all same-day departure-arrival pairs, without materialising the pairs.

A departure with delay d forms an early pair with arrival delays below -d, and an early or on-time pair
with those up to 15 - d. A sweep-line algorithm sorts these two bounds together with the date's arrival
delays, so the running count and sum of arrivals at a bound cover all of that departure's pairs. The
cost is one aggregation of the flights plus a sort of each date's distinct delays.

An extreme delay must not reduce the precision of a category it does not contribute to. Early and late
pairs therefore sum only their own delays. On-time pairs need a difference of running sums, so they sum
remainders modulo 16: an on-time total is the sum of its two remainders, minus 16 if that sum reaches 16.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardywing.functions.delays import (
    CATEGORIES,
    ON_TIME_MIN_DELAY,
    ON_TIME_MAX_DELAY,
    delay_band,
)
from tardywing.operators.flights import filter_completed
from tardywing.operators.joins import join_null_safe
from tardywing.operators.tally import COPIES_COLUMN, count_by_row
from tardywing.schemas import DATE_COLUMNS

# Tie-breakers for entries at the same position: a bound sorts before or after the arrivals.
_BEFORE, _ARRIVAL, _AFTER = -1, 0, 1

# ``role`` values for a departure's three bounds; arrivals use ``_ARRIVAL``.
_LOWER, _CARRY, _UPPER = 1, 2, 3

# A power of two above the largest on-time total, so that remainders are exact.
_BAND_WIDTH = 16.0

# In each category, a pair consists of a ``first`` entry and a ``second`` entry that sorts after it.
_LEFT_AGG_COLUMNS = [
    f"{name}_first_{stat}" for name in CATEGORIES for stat in ("n", "sum")
]
_RIGHT_AGG_COLUMNS = [
    f"{name}_second_{stat}" for name in CATEGORIES for stat in ("n", "sum")
]
_TOTAL_COLUMNS = ("pairs", "minutes")


def build_delay_histogram(flights: DataFrame) -> DataFrame:
    """Count completed flights by (date, ``is_arrival``, ``delay``).

    The histogram is sufficient for all pair statistics and is additive across input batches.
    """
    delays = F.array(
        F.struct(F.lit(False).alias("is_arrival"), F.col("dep_delay").alias("delay")),
        F.struct(F.lit(True).alias("is_arrival"), F.col("arr_delay").alias("delay")),
    )
    return count_by_row(
        filter_completed(flights).select(*DATE_COLUMNS, F.inline(delays))
    )


def compute_daily_pair_totals(histogram: DataFrame) -> DataFrame:
    """Compute the count (``pairs``) and summed delay (``minutes``) per date and non-empty ``delay_category``.

    The sweep runs within narrow delay bands first, then across each date's bands. This spreads a skewed
    date over many tasks, even one holding a third of all flights, each with a distinct delay.
    """
    entries = _build_sweep_entries(histogram).withColumn(
        "band", delay_band(F.col("position"))
    )
    # Shuffle and sort before the contribution columns widen the rows.
    ordered = entries.repartition(*DATE_COLUMNS, "band").sortWithinPartitions(
        *DATE_COLUMNS, "band", "position", "place"
    )
    band_totals = _merge_ordered_partials(
        _add_category_contributions(ordered),
        [*DATE_COLUMNS, "band"],
        order=["position", "place"],
    )
    daily_totals = _merge_ordered_partials(band_totals, DATE_COLUMNS, order=["band"])
    categories = [
        F.struct(
            F.lit(name).alias("delay_category"),
            *[F.col(f"{name}_{stat}").alias(stat) for stat in _TOTAL_COLUMNS],
        )
        for name in CATEGORIES
    ]
    return daily_totals.select(*DATE_COLUMNS, F.inline(F.array(*categories))).where(
        F.col("pairs") > 0
    )


def compute_merged_pair_totals(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Scale :func:`compute_daily_pair_totals` by each date's weather row count, matching a left join to weather."""
    totals = compute_daily_pair_totals(build_delay_histogram(flights))
    weather_counts = weather.groupBy(*DATE_COLUMNS).agg(F.count("*").alias("readings"))
    factor = F.coalesce("readings", F.lit(1))
    return (
        join_null_safe(totals, weather_counts, DATE_COLUMNS, "left")
        .withColumns(
            {"pairs": F.col("pairs") * factor, "minutes": F.col("minutes") * factor}
        )
        .drop("readings")
    )


def summarise_pairs(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up daily totals into the pair count (``num_flights``) and mean total delay (``avg_delay``)."""
    return totals.groupBy(*keys).agg(
        F.sum("pairs").alias("num_flights"),
        (F.sum("minutes") / F.sum("pairs")).alias("avg_delay"),
    )


def _build_sweep_entries(histogram: DataFrame) -> DataFrame:
    """Build one entry per arrival delay and per departure bound, with its ``role``, ``position`` and ``place``."""
    delay, signed_remainder, upper_bound, carry_bound = map(
        F.col, ("delay", "signed", "last", "multiple")
    )
    is_finite = F.abs(delay) < float("inf")
    mod_offset = F.when(signed_remainder < 0, _BAND_WIDTH).otherwise(0.0)
    prepared = (
        # A pair with an infinite delay is never on time, so all of that delay's bounds coincide.
        histogram.withColumn(
            "last",
            F.when(is_finite, _max_on_time_arrival_delay(delay)).otherwise(-delay),
        )
        .withColumn(
            "last_place",
            F.when(delay + upper_bound <= ON_TIME_MAX_DELAY, _AFTER).otherwise(_BEFORE),
        )
        .withColumn("signed", F.when(is_finite, delay % _BAND_WIDTH).otherwise(0.0))
        .withColumns(
            {
                "remainder": signed_remainder + mod_offset,
                "multiple": signed_remainder - delay + mod_offset,
            }
        )
    )
    role = F.col("role")
    roles = F.when(F.col("is_arrival"), F.lit([_ARRIVAL])).otherwise(
        F.lit([_LOWER, _CARRY, _UPPER])
    )
    # The remainder sum carries for arrivals between the lower bound and the next multiple of the modulus.
    at_upper_bound = (role == _UPPER) | (role == _CARRY) & (carry_bound > upper_bound)
    position = (
        F.when(at_upper_bound, upper_bound)
        .when(role == _CARRY, carry_bound)
        .when(role == _LOWER, ON_TIME_MIN_DELAY - delay)
    )
    tie_breaker = (
        F.when(at_upper_bound, F.col("last_place"))
        .when(role == _ARRIVAL, _ARRIVAL)
        .otherwise(_BEFORE)
    )
    return prepared.withColumn("role", F.explode(roles)).select(
        *DATE_COLUMNS,
        role,
        position.otherwise(delay).alias("position"),
        tie_breaker.alias("place"),
        delay,
        "remainder",
        COPIES_COLUMN,
    )


def _add_category_contributions(entries: DataFrame) -> DataFrame:
    """Add columns for the count and minutes that each entry contributes to each side of each category."""
    delay = F.col("delay")
    remainder = F.col("remainder")
    contributions = {
        "early_first": {_ARRIVAL: (1, delay)},
        "early_second": {_LOWER: (1, delay)},
        "on_time_first": {_ARRIVAL: (1, remainder)},
        "on_time_second": {
            _LOWER: (-1, _BAND_WIDTH - remainder),
            _CARRY: (0, -_BAND_WIDTH),
            _UPPER: (1, remainder),
        },
        "late_first": {_UPPER: (1, delay)},
        "late_second": {_ARRIVAL: (1, delay)},
    }
    columns = {
        f"{name}_{stat}": F.lit(0) for name in CATEGORIES for stat in _TOTAL_COLUMNS
    }
    for side, by_role in contributions.items():
        for index, stat in enumerate(("n", "sum")):
            cases = [
                F.when(F.col("role") == role, F.col(COPIES_COLUMN) * values[index])
                for role, values in by_role.items()
            ]
            columns[f"{side}_{stat}"] = F.coalesce(*cases, F.lit(0))
    return entries.withColumns(columns)


def _max_on_time_arrival_delay(dep_delay: Column) -> Column:
    """Return the double nearest to the largest arrival delay whose floating-point total is still on time.

    Sums up to half a ULP (unit in the last place) above the limit round to the limit. Correcting for
    this and for the subtraction's rounding error (Knuth's two-sum) classifies delays such as 0.1 and
    14.9 exactly as direct addition would.
    """
    difference = ON_TIME_MAX_DELAY - dep_delay
    rounded_delay = ON_TIME_MAX_DELAY - difference
    error = (ON_TIME_MAX_DELAY - (difference + rounded_delay)) + (
        rounded_delay - dep_delay
    )
    return difference + (error + math.ulp(ON_TIME_MAX_DELAY) / 2)


def _merge_ordered_partials(
    partials: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge each group's ordered partial aggregates, pairing ``second`` entries with preceding ``first`` entries."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = partials.withColumns(
        {
            f"earlier_{name}": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in _LEFT_AGG_COLUMNS
        }
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in (*_LEFT_AGG_COLUMNS, *_RIGHT_AGG_COLUMNS)
    ]
    for name in CATEGORIES:
        first = f"earlier_{name}_first"
        second = f"{name}_second"
        pairs = F.col(f"{first}_n") * F.col(f"{second}_n")
        minutes = _multiply_or_zero(f"{first}_n", f"{second}_sum") + _multiply_or_zero(
            f"{second}_n", f"{first}_sum"
        )
        agg_exprs.append(F.sum(F.col(f"{name}_pairs") + pairs).alias(f"{name}_pairs"))
        agg_exprs.append(
            F.sum(F.col(f"{name}_minutes") + minutes).alias(f"{name}_minutes")
        )
    return running_totals.groupBy(*keys).agg(*agg_exprs)


def _multiply_or_zero(count_column: str, sum_column: str) -> Column:
    """Multiply a count by a delay sum, returning 0 for a zero count even if the sum is infinite."""
    return F.when(
        F.col(count_column) != 0, F.col(count_column) * F.col(sum_column)
    ).otherwise(0.0)
