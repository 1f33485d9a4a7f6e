"""The ingest job: raw trip files and weather reports to the hourly master table.

Plan shape (one scan of the large ``trip_records`` table):

1. ``trip_files`` -> header positions per file (narrow projection, no shuffle); fail when a
   file has no start or rider column.
2. ``trip_records`` joined to the positions (broadcast only below a row bound) -> parsed
   lines -> one aggregate per (system, file, hour) with map-side combine.  This small
   aggregate is materialized, then both the file audit and the hourly counts are derived
   from it, and the unmapped-rider guard runs before anything is written.
3. ``weather_reports`` -> cleaned observations -> gap-filled station series (windows
   partitioned by station, each at most one year of hours).
4. Spine of every system-hour joined to weather and counts -> calendar and holiday
   features -> the 23-column master.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import master as master_ops
from ..operators import trips as trip_ops
from ..operators import weather as weather_ops
from ..sources import tables
from .storage import materialize

DEFAULT_YEAR = 2023


@dataclass
class TripIngest:
    detected: DataFrame
    lines: DataFrame
    file_hours: DataFrame
    audit: DataFrame
    guard: DataFrame
    hourly_counts: DataFrame


def trip_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    detected = trip_ops.detect_trip_columns(tables.read_trip_files(spark, data_dir))
    lines = trip_ops.resolve_trip_lines(tables.read_trip_records(spark, data_dir), detected)
    return detected, lines


def require_sound_files(detected: DataFrame, guard: DataFrame) -> None:
    """The gate for trip files in every job: stop at unreadable headers and at too many unmapped riders."""
    trip_ops.require_resolved_columns(detected)
    trip_ops.enforce_unmapped_guard(guard)


def checked_counts(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """Hourly counts of the lines of the given files (source_file), after the gate has passed them."""
    detected, lines = trip_lines(spark, data_dir)
    detected = detected.join(files.select("source_file"), "source_file", "left_semi")
    trip_ops.require_resolved_columns(detected)
    chosen = lines.join(files.select("source_file"), "source_file", "left_semi")
    file_hours = materialize(trip_ops.file_hour_counts(chosen), "file-hour-counts")
    trip_ops.enforce_unmapped_guard(trip_ops.unmapped_ratio_guard(trip_ops.trip_file_audit(detected, file_hours)))
    return trip_ops.hourly_counts_from_file_hours(file_hours)


def ingest_trips(spark: SparkSession, data_dir: str, enforce: bool = True) -> TripIngest:
    """Header resolution, the per-file-hour aggregate, the audit, the guard and hourly counts.

    With ``enforce`` the unresolved-header check and the unmapped-rider guard raise
    :class:`~pedalcast.operators.trips.IngestError` before any result is produced.
    """
    detected, lines = trip_lines(spark, data_dir)
    if enforce:
        trip_ops.require_resolved_columns(detected)
    file_hours = materialize(trip_ops.file_hour_counts(lines), "file-hour-counts")
    audit = trip_ops.trip_file_audit(detected, file_hours)
    guard = trip_ops.unmapped_ratio_guard(audit)
    if enforce:
        trip_ops.enforce_unmapped_guard(guard)
    counts = trip_ops.hourly_counts_from_file_hours(file_hours)
    return TripIngest(detected, lines, file_hours, audit, guard, counts)


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_ops.clean_weather_observations(tables.read_weather_reports(spark, data_dir))


def hourly_weather(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    systems = tables.read_systems(spark, data_dir)
    return weather_ops.hourly_weather(systems, weather_observations(spark, data_dir), year)


def master_table(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    run_generated_at: str | None = None,
    trips: TripIngest | None = None,
) -> DataFrame:
    """The master table of ``year`` for every system, after the ingest checks pass."""
    run_generated_at = run_generated_at or master_ops.run_timestamp()
    trips = trips or ingest_trips(spark, data_dir)
    systems = tables.read_systems(spark, data_dir)
    weather = weather_ops.hourly_weather(systems, weather_observations(spark, data_dir), year)
    return master_ops.build_master(spark, systems, trips.hourly_counts, weather, year, run_generated_at)


def read_stored_master(spark: SparkSession, path: str) -> DataFrame:
    """A master table that an earlier run stored, with its declared schema."""
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in master_ops.MASTER_SCHEMA)).parquet(path)
