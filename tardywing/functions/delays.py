"""Column expressions for delays (in signed minutes) and their three punctuality categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Categories in class index order, and the inclusive bounds of the on-time range.
CATEGORIES = ("early", "on_time", "late")
ON_TIME_MIN_DELAY = 0.0
ON_TIME_MAX_DELAY = 15.0

EARLY, ON_TIME, LATE = range(len(CATEGORIES))

_MINUTES_PER_DAY = 1440.0
_BINS_PER_MINUTE = 16


def total_delay() -> Column:
    """Return the sum of the departure and arrival delays."""
    return F.col("dep_delay") + F.col("arr_delay")


def category(
    delay: Column,
    on_time_from: float = ON_TIME_MIN_DELAY,
    on_time_through: float = ON_TIME_MAX_DELAY,
) -> Column:
    """Classify a delay as ``early``, ``on_time`` (0 to 15 inclusive by default) or ``late``, preserving nulls."""
    return _classify(delay, CATEGORIES, on_time_from, on_time_through)


def class_number(delay: Column) -> Column:
    """Return the model class index for a delay: 0 for early, 1 for on time, 2 for late."""
    return _classify(
        delay, (EARLY, ON_TIME, LATE), ON_TIME_MIN_DELAY, ON_TIME_MAX_DELAY
    )


def encode_category(label: Column) -> Column:
    """Map a category name to its class index, or null if the name is unknown."""
    label_to_index = F.map_from_arrays(
        F.lit(list(CATEGORIES)), F.lit([EARLY, ON_TIME, LATE])
    )
    return F.try_element_at(label_to_index, label)


def category_name(class_index: Column) -> Column:
    """Map a class index to its category name."""
    return F.get(F.lit(list(CATEGORIES)), class_index)


def is_late(delay: Column) -> Column:
    """Check whether a delay exceeds the on-time threshold."""
    return delay > ON_TIME_MAX_DELAY


def late_ratio(delay: Column) -> Column:
    """Return an aggregate expression for the fraction of delays classified as late."""
    return F.avg(is_late(delay).cast("double"))


def counts_by_category(delay: Column) -> list[Column]:
    """Return one count aggregate per category, aliased ``early``, ``on_time`` and ``late``."""
    class_index = class_number(delay)
    return [
        F.count_if(class_index == index).alias(name)
        for index, name in enumerate(CATEGORIES)
    ]


def delay_band(delay: Column) -> Column:
    """Assign a delay to one of 46,081 narrow, order-preserving bins.

    Cumulative sums over sorted delays are computed within bins and then across bins, so no
    task has to sort an entire group.
    """
    clamped = F.greatest(
        F.least(delay, F.lit(_MINUTES_PER_DAY)), F.lit(-_MINUTES_PER_DAY)
    )
    return F.floor(clamped * _BINS_PER_MINUTE)


def _classify(
    delay: Column, labels: tuple, lower_bound: float, upper_bound: float
) -> Column:
    early, on_time, late = labels
    return (
        F.when(delay < lower_bound, early)
        .when(delay <= upper_bound, on_time)
        .when(delay > upper_bound, late)
    )
