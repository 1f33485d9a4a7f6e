"""Weather: cleaning of routine reports and the complete, gap-filled hourly series.

Each station's series is at most one year of hours (8,784 rows), so the gap-filling
windows are partitioned by station: a task holds one station-year at a time however
many stations there are, and the work spreads over the cluster by station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import clean_measurement, fahrenheit_to_celsius, mph_to_kmh
from ..functions.timeparse import floor_to_hour, report_time, wall_clock_hours
from .spine import hour_spine

MEASURES = ["temp", "rhum", "wspd"]
ROUTINE_REPORT = "FM-15"
WEATHER_SOURCE = "noaa_lcd"
# Fill stages recorded in weather_quality_flag.
OBSERVED, INTERPOLATED, CARRIED, FALLBACK = 0, 1, 2, 3


def routine_reports(reports: DataFrame) -> DataFrame:
    """Reports whose trimmed type is exactly ``FM-15``."""
    return reports.filter(F.btrim(F.col("report_type"), F.lit(" \t\r\n")) == F.lit(ROUTINE_REPORT))


def first_reports(reports: DataFrame) -> DataFrame:
    """(station, hour, report_ts, temp, rhum, wspd): the routine report that stands for each hour, metric units.

    Keeps reports whose trimmed type is exactly ``FM-15`` and whose time is a real
    date-time; the earliest report of the hour wins, kept whole even when its measures
    are null, with ties going to the smallest (temp, rhum, wspd), nulls first.  The
    choice is a plain ``min`` over a struct, so Spark aggregates map-side.
    """
    parsed = routine_reports(reports).select(
        "station",
        report_time(F.col("report_date")).alias("report_ts"),
        fahrenheit_to_celsius(clean_measurement(F.col("temp_text"))).alias("temp"),
        clean_measurement(F.col("rhum_text")).alias("rhum"),
        mph_to_kmh(clean_measurement(F.col("wspd_text"))).alias("wspd"),
    ).filter(F.col("report_ts").isNotNull())
    first = (
        parsed.withColumn("hour", floor_to_hour(F.col("report_ts")))
        .groupBy("station", "hour")
        .agg(F.min(F.struct("report_ts", *MEASURES)).alias("r"))
    )
    return first.select("station", "hour", "r.report_ts", *[F.col(f"r.{m}").alias(m) for m in MEASURES])


def clean_weather_observations(reports: DataFrame) -> DataFrame:
    """One cleaned routine observation per (station, hour), without the time of its report."""
    return first_reports(reports).drop("report_ts")


def stations_of(systems: DataFrame) -> DataFrame:
    return systems.select(F.col("weather_station").alias("station")).distinct()


def station_observation_grid(systems: DataFrame, observations: DataFrame, year: int) -> DataFrame:
    """Every hour of ``year`` for every station a system uses, with that hour's observation."""
    grid = hour_spine(stations_of(systems), year)
    obs = observations.filter(F.year("hour") == year)
    return grid.join(obs, ["station", "hour"], "left").withColumn(
        "h", wall_clock_hours(F.col("hour"), f"{year}-01-01")
    )


def _neighbours(df: DataFrame, measures: list[str]) -> DataFrame:
    """Adds, per measure, the nearest earlier-or-same and later-or-same observed value and hour.

    Both directions use a running frame (unbounded preceding to current row), the later
    one over descending hours, so each is a single linear pass over the sorted station.
    """
    fwd = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("station").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cols = {}
    for m in measures:
        at = F.when(F.col(m).isNotNull(), F.col("h"))
        cols[f"{m}_v0"] = F.last(m, ignorenulls=True).over(fwd)
        cols[f"{m}_h0"] = F.last(at, ignorenulls=True).over(fwd)
        cols[f"{m}_v1"] = F.last(m, ignorenulls=True).over(bwd)
        cols[f"{m}_h1"] = F.last(at, ignorenulls=True).over(bwd)
    return df.withColumns(cols)


def _interpolated(m: str) -> tuple[Column, Column]:
    v, v0, v1 = F.col(m), F.col(f"{m}_v0"), F.col(f"{m}_v1")
    h, h0, h1 = F.col("h"), F.col(f"{m}_h0"), F.col(f"{m}_h1")
    value = (
        F.when(v.isNotNull(), v)
        .when(v0.isNull() & v1.isNull(), F.lit(0.0))
        .when(v0.isNull(), v1)
        .when(v1.isNull(), v0)
        .otherwise(v0 + (v1 - v0) * (h - h0) / (h1 - h0))
    )
    stage = F.when(v.isNotNull(), F.lit(OBSERVED)).when(v0.isNull() & v1.isNull(), F.lit(FALLBACK)).otherwise(
        F.lit(INTERPOLATED)
    )
    return value, stage


def hourly_weather(systems: DataFrame, observations: DataFrame, year: int) -> DataFrame:
    """Complete hourly weather per station for ``year`` with a fill flag.

    Each measure on its own: an observation is kept (stage 0); a gap is interpolated
    linearly in time between the nearest observations, edges taking the nearest one
    (stage 1); a measure never observed that year is 0.0 (stage 3).  The flag is the
    highest stage of the three measures.
    """
    grid = _neighbours(station_observation_grid(systems, observations, year), MEASURES)
    values, stages = {}, []
    for m in MEASURES:
        value, stage = _interpolated(m)
        values[m] = value
        stages.append(stage)
    return grid.select(
        "station",
        "hour",
        *[values[m].alias(m) for m in MEASURES],
        F.greatest(*stages).cast("tinyint").alias("weather_quality_flag"),
        F.lit(WEATHER_SOURCE).alias("weather_source"),
    )


def hourly_weather_by_system(systems: DataFrame, weather: DataFrame, year: int) -> DataFrame:
    """The series of :func:`hourly_weather` once for each system; systems that share a station get equal values."""
    spine = hour_spine(systems.select("system_code", F.col("weather_station").alias("station")), year)
    return spine.join(weather, ["station", "hour"]).select("system_code", "hour", *MEASURES, "weather_quality_flag", "weather_source")


def weather_fill_forward_backward(systems: DataFrame, observations: DataFrame, year: int) -> DataFrame:
    """Gaps take the last earlier observation, else the first later one; never observed stays null."""
    grid = _neighbours(station_observation_grid(systems, observations, year), MEASURES)
    filled = {m: F.coalesce(F.col(m), F.col(f"{m}_v0"), F.col(f"{m}_v1")) for m in MEASURES}
    was_filled = [F.col(m).isNull() & filled[m].isNotNull() for m in MEASURES]
    return grid.select(
        "station",
        "hour",
        *[filled[m].alias(m) for m in MEASURES],
        F.when(was_filled[0] | was_filled[1] | was_filled[2], 1).otherwise(0).cast("tinyint").alias("filled_flag"),
    )


def weather_fill_median(systems: DataFrame, observations: DataFrame, year: int) -> DataFrame:
    """Gaps take the station's median observation of the year, or 0.0 when there is none.

    The median is an exact aggregate over the station's window (at most one year of
    hourly values), so no extra join is needed.
    """
    grid = station_observation_grid(systems, observations, year)
    station = Window.partitionBy("station")
    filled = {m: F.coalesce(F.col(m), F.median(m).over(station), F.lit(0.0)) for m in MEASURES}
    any_gap = F.col(MEASURES[0]).isNull() | F.col(MEASURES[1]).isNull() | F.col(MEASURES[2]).isNull()
    return grid.select(
        "station",
        "hour",
        *[filled[m].alias(m) for m in MEASURES],
        F.when(any_gap, 1).otherwise(0).cast("tinyint").alias("filled_flag"),
    )
