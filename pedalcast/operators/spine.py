"""The dense hourly backbone: every wall-clock hour of a year, per system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_spine_bounds


def year_hours(year: int):
    """Column expression: the array of every wall-clock hour of ``year`` (timestamp_ntz).

    Daylight saving is ignored: 8,760 hours, or 8,784 in a leap year.
    """
    start, end = year_spine_bounds(year)
    return F.sequence(
        F.lit(start).cast("timestamp_ntz"),
        F.lit(end).cast("timestamp_ntz"),
        F.expr("INTERVAL 1 HOUR"),
    )


def hour_spine(keys: DataFrame, year: int, key_cols: list[str] | None = None) -> DataFrame:
    """One row per key row and per hour of ``year``.

    ``keys`` is a table of series keys (systems, or weather stations); each key row is
    expanded by a generator, so the spine is built where the keys are, with no join.
    """
    cols = key_cols or keys.columns
    return keys.select(*cols, F.explode(year_hours(year)).alias("hour"))
