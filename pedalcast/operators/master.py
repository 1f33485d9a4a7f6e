"""The master table: one complete row per system and wall-clock hour of the year."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.measures import apparent_temperature
from .spine import hour_spine

# Column order and types of the master table.
MASTER_SCHEMA = [
    ("system_code", "string"),
    ("hour", "timestamp_ntz"),
    ("temp", "double"),
    ("rhum", "double"),
    ("wspd", "double"),
    ("weather_quality_flag", "tinyint"),
    ("weather_source", "string"),
    ("casual_count", "bigint"),
    ("registered_count", "bigint"),
    ("is_imputed_rides", "tinyint"),
    ("total_rentals", "bigint"),
    ("hour_of_day", "smallint"),
    ("day_of_week", "smallint"),
    ("is_weekend", "tinyint"),
    ("month", "smallint"),
    ("season", "string"),
    ("season_code", "tinyint"),
    ("time_of_day", "string"),
    ("quarter", "string"),
    ("holiday", "tinyint"),
    ("workingday", "tinyint"),
    ("atemp", "double"),
    ("run_generated_at", "string"),
]
MASTER_COLUMNS = [c for c, _ in MASTER_SCHEMA]
# Flags published as booleans in the SQL-facing table.
BOOLEAN_FLAGS = ["is_imputed_rides", "is_weekend", "holiday", "workingday"]
# Columns allowed to be null in the published table.
NULLABLE_COLUMNS = ["temp", "rhum", "wspd"]


def run_timestamp() -> str:
    """The run's UTC start time in ISO-8601, computed once per run on the driver."""
    return datetime.now(timezone.utc).isoformat()


def add_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar parts, season, part of day, holiday and working-day flags from ``hour``."""
    hod = F.hour("hour").cast("smallint")
    dow = cal.day_of_week(F.col("hour"))
    month = F.month("hour").cast("smallint")
    with_parts = df.withColumns(
        {
            "hour_of_day": hod,
            "day_of_week": dow,
            "is_weekend": (dow >= 5).cast("tinyint"),
            "month": month,
            "season": cal.season(month),
            "time_of_day": cal.time_of_day(hod),
            "quarter": F.concat(F.lit("Q"), F.quarter("hour").cast("string")),
            "hour_date": F.to_date("hour"),
        }
    ).withColumn("season_code", cal.season_code(F.col("season")))
    # The holiday table is at most 11 dates a year, so broadcasting it is bounded.
    days = F.broadcast(holidays.select(F.col("holiday_date").alias("hour_date"), F.lit(1).alias("_hol")))
    flagged = with_parts.join(days, "hour_date", "left")
    return flagged.withColumns(
        {
            "holiday": F.coalesce(F.col("_hol"), F.lit(0)).cast("tinyint"),
        }
    ).withColumn(
        "workingday", ((F.col("is_weekend") == 0) & (F.col("holiday") == 0)).cast("tinyint")
    ).drop("_hol", "hour_date")


def build_master(
    spark: SparkSession,
    systems: DataFrame,
    hourly_counts: DataFrame,
    weather: DataFrame,
    year: int,
    run_generated_at: str | None = None,
) -> DataFrame:
    """Spine of every system-hour, left-joined to its station's weather and its trip counts.

    An hour without a counts row gets 0/0 and ``is_imputed_rides`` 1; an hour whose trips
    were all ``other`` has a counts row of 0/0 and keeps the flag 0.  Counts outside the
    year drop out here.  The weather table is the station series of :func:`hourly_weather`.
    """
    run_at = run_generated_at or run_timestamp()
    spine = hour_spine(systems.select("system_code", "weather_station"), year)
    wx = weather.withColumnRenamed("station", "weather_station")
    counts = hourly_counts.filter(F.year("hour") == year).select(
        "system_code", "hour", F.col("casual_count").alias("_c"), F.col("registered_count").alias("_r")
    )
    joined = spine.join(wx, ["weather_station", "hour"], "left").join(counts, ["system_code", "hour"], "left")
    casual = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    registered = F.coalesce(F.col("_r"), F.lit(0)).cast("long")
    base = joined.withColumns(
        {
            "is_imputed_rides": F.col("_c").isNull().cast("tinyint"),
            "casual_count": casual,
            "registered_count": registered,
            "total_rentals": casual + registered,
            "weather_quality_flag": F.coalesce(F.col("weather_quality_flag"), F.lit(0)).cast("tinyint"),
            "weather_source": F.coalesce(F.col("weather_source"), F.lit("unknown")),
        }
    )
    holidays = cal.holiday_calendar(spark, year, year)
    full = add_calendar(base, holidays).withColumns(
        {
            "atemp": apparent_temperature(F.col("temp"), F.col("rhum"), F.col("wspd")),
            "run_generated_at": F.lit(run_at),
        }
    )
    return full.select(*[F.col(c).cast(t).alias(c) for c, t in MASTER_SCHEMA])


def with_boolean_flags(master: DataFrame) -> DataFrame:
    """The master with its 0/1 flags as booleans, as published for SQL use."""
    return master.withColumns({c: (F.col(c) == 1) for c in BOOLEAN_FLAGS if c in master.columns})
