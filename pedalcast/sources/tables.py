"""Readers of the raw input tables.

Inputs are Parquet tables in one folder: ``systems``, ``trip_files``, ``trip_records``
and ``weather_reports``.  Each reader selects only the columns the jobs use, so the
Parquet scan prunes the rest (``ReadSchema`` in the plan lists just these columns).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIP_FIELDS = [f"f{i:02d}" for i in range(1, 13)]

# Declared schemas of the raw tables (no inference pass over the files).
SYSTEMS_SCHEMA = (
    "system_code string, system_name string, city string, weather_station string, tz_name string, "
    "opened_on date, dock_count int"
)
TRIP_FILES_SCHEMA = "source_file string, system_code string, header_names array<string>, delivered_at timestamp"
TRIP_RECORDS_SCHEMA = "record_id bigint, system_code string, source_file string, line_no bigint, " + ", ".join(
    f"{f} string" for f in TRIP_FIELDS
)
WEATHER_REPORTS_SCHEMA = (
    "station string, report_type string, report_date string, hourly_dry_bulb_temperature string, "
    "hourly_relative_humidity string, hourly_wind_speed string, hourly_precipitation string, remarks string"
)
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SYSTEMS_SCHEMA).parquet(table_path(data_dir, "systems")).select("system_code", "weather_station")


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRIP_FILES_SCHEMA).parquet(table_path(data_dir, "trip_files")).select(
        "source_file", "system_code", "header_names", "delivered_at"
    )


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRIP_RECORDS_SCHEMA).parquet(table_path(data_dir, "trip_records"))


def weather_texts(reports: DataFrame) -> DataFrame:
    """The columns of raw weather reports that the jobs use, under short names."""
    return reports.select(
        "station",
        "report_type",
        "report_date",
        F.col("hourly_dry_bulb_temperature").alias("temp_text"),
        F.col("hourly_relative_humidity").alias("rhum_text"),
        F.col("hourly_wind_speed").alias("wspd_text"),
    )


def read_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_texts(spark.read.schema(WEATHER_REPORTS_SCHEMA).parquet(table_path(data_dir, "weather_reports")))


def read_rain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = spark.read.schema(WEATHER_REPORTS_SCHEMA).parquet(table_path(data_dir, "weather_reports"))
    return reports.select("station", "report_type", "report_date", F.col("hourly_precipitation").alias("rain_text"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(table_path(data_dir, "events")).select("event_id", "ts", "event_type")
