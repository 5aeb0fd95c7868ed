"""Joins of fact-sized rows to the station dimension.

The dimension grows with the number of stations, so Spark chooses between a
broadcast and a shuffle join by its size; adaptive execution splits the
partition of a station with many readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_station(facts: DataFrame, dim: DataFrame, columns: list[str], on: str = "station_sk",
                 how: str = "inner") -> DataFrame:
    """Join dimension ``columns`` onto fact-sized rows by ``on``."""
    return facts.join(dim.select(on, *columns), on, how)
