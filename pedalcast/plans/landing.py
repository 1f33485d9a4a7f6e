"""Landing of delivered CSV files as the raw tables that the ingest reads.

The tables are written to ``<output>/trip_files.parquet``, ``trip_records.parquet`` and
``weather_reports.parquet``, so that folder can be handed to every job as its data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.trips import IngestError, normalize_header
from ..sources import csv_folders, tables
from .storage import materialize, scratch_path

# Header of a weather file and the column of the raw weather reports that takes its values.
WEATHER_HEADERS = {
    "STATION": "station",
    "REPORT_TYPE": "report_type",
    "DATE": "report_date",
    "HourlyDryBulbTemperature": "hourly_dry_bulb_temperature",
    "HourlyRelativeHumidity": "hourly_relative_humidity",
    "HourlyWindSpeed": "hourly_wind_speed",
    "HourlyPrecipitation": "hourly_precipitation",
    "REM": "remarks",
}
REQUIRED_WEATHER_HEADERS = ["STATION", "REPORT_TYPE", "DATE"]
# Files with more columns than this are refused.
WEATHER_FILE_WIDTH = 160
# Trip lines are many and alike, so a closer packing than Spark's usual one pays.
CODEC = "zstd"


def _refuse(files: DataFrame, reason: str) -> None:
    """Raise :class:`IngestError` when ``files`` (source_file, ...) has any row, naming the first 20."""
    names = [r.source_file for r in files.select("source_file").orderBy("source_file").limit(20).collect()]
    if names:
        raise IngestError(f"{reason}: {', '.join(names)}")


def trip_lines(records: DataFrame, known: DataFrame) -> DataFrame:
    """The raw trip lines among the records of CSV files; ``known`` tells each file's system and where its header is."""
    lines = records.join(known.select("source_file", "system_code", "header_id"), "source_file").where("record_id > header_id")
    return lines.select(
        "record_id", "system_code", "source_file", (F.col("record_id") - F.col("header_id") + 1).alias("line_no"),
        *[F.get("fields", F.lit(k)).alias(c) for k, c in enumerate(tables.TRIP_FIELDS)],
    )


def land_trip_csv_files(spark: SparkSession, folder: str, owners: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the trip lines of all CSV files in ``folder`` and return them.

    ``owners`` (source_file, system_code) tells whose file each one is.  ``line_no`` counts a
    file's records, its header being 1; fields keep the file's own order.  The file table holds
    every file with its header as written, also those without trip lines.

    Stops before writing when there is no file, or when files have no owner or more columns than
    trip lines have fields.
    """
    output = output_dir or scratch_path(spark, "landed-trips")
    width = len(tables.TRIP_FIELDS)
    files = csv_folders.list_files(spark, folder).join(owners.select("source_file", "system_code"), "source_file", "left")
    _refuse(files.where("system_code is null"), "No system is known for these trip files")
    records = materialize(csv_folders.read_records(spark, folder, width + 1), "csv-records", compression=CODEC)
    headers = materialize(csv_folders.headers(records), "csv-headers")
    _refuse(headers.where(F.size("header_names") > width), f"These trip files have more than {width} columns")

    # Stored, so that Spark knows how few files there are and doesn't shuffle the records to join them.
    known = materialize(files.join(headers, "source_file", "left"), "csv-files")
    known.select(
        "source_file", "system_code", F.coalesce("header_names", F.array().cast("array<string>")).alias("header_names"), "delivered_at"
    ).write.parquet(tables.table_path(output, "trip_files"))
    trip_lines(records, known).write.option("compression", CODEC).parquet(tables.table_path(output, "trip_records"))
    return tables.read_trip_records(spark, output)


def land_weather_csv_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write the reports of all weather CSV files in ``folder`` and return them.

    Every file's columns are found by their names in its own header, without regard to case and
    punctuation; a column that a file lacks is null.  Stops before writing when there is no file,
    or when files lack the station, type or time of their reports.
    """
    output = output_dir or scratch_path(spark, "landed-weather")
    csv_folders.list_files(spark, folder)
    records = materialize(csv_folders.read_records(spark, folder, WEATHER_FILE_WIDTH + 1), "csv-records")
    headers = csv_folders.headers(records).withColumn("names", F.transform("header_names", normalize_header))
    place = {h: F.array_position("names", normalize_header(F.lit(h))) for h in WEATHER_HEADERS}
    places = materialize(
        headers.select("source_file", "header_id", F.size("names").alias("width"), *[place[h].cast("int").alias(c) for h, c in WEATHER_HEADERS.items()]),
        "csv-headers",
    )
    _refuse(places.where(F.col("width") > WEATHER_FILE_WIDTH), f"These weather files have more than {WEATHER_FILE_WIDTH} columns")
    required = [WEATHER_HEADERS[h] for h in REQUIRED_WEATHER_HEADERS]
    _refuse(places.where(F.least(*required) == 0), f"One of the columns {', '.join(REQUIRED_WEATHER_HEADERS)} is missing in these weather files")

    reports = records.join(places, "source_file").where("record_id > header_id")
    values = [F.get("fields", F.col(c) - 1).alias(c) for c in WEATHER_HEADERS.values()]
    reports.select(*values).write.parquet(tables.table_path(output, "weather_reports"))
    return spark.read.schema(tables.WEATHER_REPORTS_SCHEMA).parquet(tables.table_path(output, "weather_reports"))
