"""Column expressions over the three stations named in a listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.schemas import STATION_DISTANCES, STATION_NAMES


def _nearest_station_value(values: Sequence[Column]) -> Column:
    """Select the entry of `values` for the nearest of the three stations, as defined by the marts.

    A tie between the first and second stations resolves to the first. All other ties resolve to
    the third, as do comparisons that are inconclusive because a distance is null.
    """
    first, second, third = map(F.col, STATION_DISTANCES)
    return (
        F.when((first <= second) & (first < third), values[0])
        .when((second < first) & (second < third), values[1])
        .otherwise(values[2])
    )


def nearest_station_number() -> Column:
    """Return the number (1 to 3) of the nearest station, as defined by the marts."""
    return _nearest_station_value([F.lit(number) for number in (1, 2, 3)])


def nearest_station_name() -> Column:
    """Return the name of the nearest station, as defined by the marts."""
    return _nearest_station_value([F.col(name) for name in STATION_NAMES])


def nearest_station_distance() -> Column:
    """Return the distance in miles to the nearest station, as defined by the marts."""
    return _nearest_station_value([F.col(name) for name in STATION_DISTANCES])


def min_distance_station_number() -> Column:
    """Return the number of the first station at the minimum distance; null if all are null."""
    return F.array_position(
        F.array(*STATION_DISTANCES), F.least(*STATION_DISTANCES)
    ).cast("int")


def total_distance() -> Column:
    """Sum the three station distances in miles, rounded to two decimals; null if any is null."""
    first, second, third = map(F.col, STATION_DISTANCES)
    return F.round(first + second + third, 2)
