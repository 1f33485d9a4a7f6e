"""Whole jobs that write results: ingest, publishing, incremental upkeep, streaming,
exports and the run of all stages.  Each takes the raw data folder and returns a
DataFrame describing its result; output folders default to new folders under the
session's checkpoint folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..operators import master as master_ops
from ..operators import modeling, quality, summaries
from ..operators import trips as trip_ops
from ..operators import weather as weather_ops
from ..operators.trip_table import standard_trips
from ..sources import sinks, tables
from ..streaming import demand_stream, trip_stream
from . import datasets, ingest, upkeep
from .storage import materialize, scratch_path

YEAR = ingest.DEFAULT_YEAR
MASTER_TABLE = "hourly_master"


def _out(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir or scratch_path(spark, label)


def run_ingest(spark: SparkSession, data_dir: str, output_dir: str, year: int = YEAR,
               run_generated_at: str | None = None) -> DataFrame:
    """Ingest job; writes audit, quarantined trips, counts, weather, master and quality report; returns the master.

    Fails, after writing the audit and before anything else, when a file has no start or
    rider column or too many unmapped rider types.  The quality report only warns.
    """
    run_generated_at = run_generated_at or master_ops.run_timestamp()
    trips = ingest.ingest_trips(spark, data_dir, enforce=False)
    sinks.write_json(trips.audit, os.path.join(output_dir, "trip_file_audit"))
    ingest.require_sound_files(trips.detected, trips.guard)
    quarantined = trip_ops.quarantine_unparsed_trips(trips.lines)
    quarantined.write.mode("overwrite").parquet(os.path.join(output_dir, "quarantined_trips"))
    trips.hourly_counts.write.mode("overwrite").parquet(os.path.join(output_dir, "hourly_trip_counts"))
    systems = tables.read_systems(spark, data_dir)
    observations = os.path.join(output_dir, "weather_observations")
    ingest.weather_observations(spark, data_dir).write.mode("overwrite").parquet(observations)
    weather = weather_ops.hourly_weather(systems, spark.read.parquet(observations), year)
    weather.write.mode("overwrite").parquet(os.path.join(output_dir, "hourly_weather"))
    hourly_weather = spark.read.parquet(os.path.join(output_dir, "hourly_weather"))
    hourly_counts = spark.read.parquet(os.path.join(output_dir, "hourly_trip_counts"))
    master = master_ops.build_master(spark, systems, hourly_counts, hourly_weather, year, run_generated_at)
    master.write.mode("overwrite").parquet(os.path.join(output_dir, "master"))
    stored = spark.read.parquet(os.path.join(output_dir, "master"))
    sinks.write_json(quality.data_quality_report(stored, year), os.path.join(output_dir, "data_quality_report"))
    return stored


def build_hourly_master(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return run_ingest(spark, data_dir, _out(spark, output_dir, "ingest"))


def standard_trip_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all systems' trips as one typed table to a new folder and return it.

    Fails, before anything is written, when a file has no start or rider column.
    """
    files = tables.read_trip_files(spark, data_dir)
    trip_ops.require_resolved_columns(trip_ops.detect_trip_columns(files))
    trips, path = standard_trips(files, tables.read_trip_records(spark, data_dir)), _out(spark, output_dir, "trips")
    trips.write.parquet(path)
    return spark.read.schema(trips.schema).parquet(path)


def publish_master_table(spark: SparkSession, data_dir: str, table_name: str = MASTER_TABLE,
                         root: str | None = None) -> DataFrame:
    """Publish the master with boolean flags by name, once its key and required columns have been checked."""
    published = master_ops.with_boolean_flags(datasets.master(spark, data_dir))
    return sinks.publish_table(spark, published, table_name, _out(spark, root, "published"), ["system_code", "hour"], master_ops.NULLABLE_COLUMNS)


def load_master_to_database(spark: SparkSession, data_dir: str, url: str | None, table: str = MASTER_TABLE,
                            mode: str = "replace") -> None:
    if not url:
        raise ValueError("A database connection address (JDBC URL) is required")
    published = master_ops.with_boolean_flags(datasets.master(spark, data_dir))
    sinks.write_jdbc(published, url, table, mode)


def _delivered_batches(spark: SparkSession, data_dir: str, batches: int) -> list[tuple[DataFrame, DataFrame]]:
    """(files, lines) of the trip files in equal batches, in the order of their delivery.

    One pass over the trip lines sorts them by delivery, so that each batch reads only its own.
    """
    files = tables.read_trip_files(spark, data_dir)
    order = materialize(files.join(trip_stream.delivery_order(files), "source_file"), "deliveries")
    landed = scratch_path(spark, "delivered-lines")
    trip_stream.land_trip_files(spark, data_dir, landed, order.select("source_file", "delivery"))
    lines = spark.read.schema(f"{tables.TRIP_RECORDS_SCHEMA}, delivery int").parquet(landed)
    size = max(1, -(-order.count() // batches))
    spans = [F.col("delivery").between(k * size, (k + 1) * size - 1) for k in range(batches)]
    return [(order.where(span).drop("delivery"), lines.where(span).drop("delivery")) for span in spans]


def incremental_trip_counts(spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3) -> DataFrame:
    """Apply every delivered file in delivery-ordered batches; re-offering the first batch is a no-op."""
    store = _out(spark, store, "trip-count-store")
    groups = _delivered_batches(spark, data_dir, batches)
    for files, lines in groups + groups[:1]:
        result = upkeep.apply_deliveries(spark, store, files, lines)
    return result.select("system_code", "hour", "casual_count", "registered_count")


def master_incremental_upsert(spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 2) -> DataFrame:
    """Store the master from the first trip files and all weather reports, then apply the other files as they were delivered."""
    store = _out(spark, store, "master-store")
    systems, reports = tables.read_systems(spark, data_dir), tables.read_weather_reports(spark, data_dir)
    groups = _delivered_batches(spark, data_dir, batches)
    for k, (files, lines) in enumerate(groups + groups[-1:]):
        result = upkeep.update_master(spark, store, systems, files, lines, None if k else reports)
    return result.select(*master_ops.MASTER_COLUMNS)


def streaming_hourly_trip_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream every trip line in delivery order, stopping and restarting half-way."""
    work = _out(spark, work_dir, "trip-stream")
    landing, output, checkpoint = (os.path.join(work, p) for p in ("landing", "counts", "checkpoint"))
    detected = ingest.ingest_trips(spark, data_dir).detected  # stops at files that can't be read
    order = trip_stream.delivery_order(tables.read_trip_files(spark, data_dir))
    half = order.count() // 2
    trip_stream.land_trip_files(spark, data_dir, os.path.join(landing, "first"), order.filter(F.col("delivery") < half))
    trip_stream.run_until_caught_up(spark, landing, detected, output, checkpoint)
    trip_stream.land_trip_files(spark, data_dir, os.path.join(landing, "second"), order.filter(F.col("delivery") >= half))
    trip_stream.run_until_caught_up(spark, landing, detected, output, checkpoint)
    return trip_stream.current_counts(spark, output)


def streaming_demand_predictions(spark: SparkSession, data_dir: str, work_dir: str | None = None, year: int = YEAR) -> DataFrame:
    """Fit and save each system's linear model, then score the weather reports as a stream that stops and restarts half-way."""
    work = _out(spark, work_dir, "demand-stream")
    landing, output, checkpoint, models = (os.path.join(work, p) for p in ("landing", "predictions", "checkpoint", "models"))
    split_rows = modeling.with_split(materialize(datasets.master(spark, data_dir, year), "master"))
    modeling.require_both_sides(split_rows)
    demand_stream.save_linear_models(modeling.fit_rows(split_rows, with_folds=False), tables.read_systems(spark, data_dir), models)
    reports = spark.read.schema(tables.WEATHER_REPORTS_SCHEMA).parquet(tables.table_path(data_dir, "weather_reports"))
    half = F.pmod(F.xxhash64("station", "report_date"), F.lit(2))
    for part in (1, 0):
        reports.where(half == part).write.parquet(os.path.join(landing, f"part-{part}"))
        trip_stream.run_to_end(demand_stream.prediction_stream(spark, landing, models, year), output, checkpoint)
    return trip_stream.latest_rows(spark, output).select("system_code", "hour", "prediction")


# Exports ----------------------------------------------------------------------------------

# Each summary and its key columns beside system_code.
SUMMARY_TABLES = {
    "missing_summary": (quality.missing_summary, ["column_name"]),
    "numeric_summary": (summaries.numeric_summary, ["column_name"]),
    "demand_by_hour": (summaries.demand_by_hour, ["hour_of_day"]),
    "demand_by_day_of_week": (summaries.demand_by_day_of_week, ["day_of_week"]),
    "weekday_vs_weekend_hourly": (summaries.weekday_vs_weekend_hourly, ["is_weekend", "hour_of_day"]),
    "seasonal_user_mix": (summaries.seasonal_user_mix, ["season"]),
    "correlation_matrix": (summaries.correlation_matrix, ["variable"]),
    "casual_vs_registered_hourly": (summaries.casual_vs_registered_hourly, ["hour_of_day"]),
    "casual_vs_registered_by_day": (summaries.casual_vs_registered_by_day, ["day_of_week"]),
    "weather_impact_by_user_type": (summaries.weather_impact_by_user_type, ["variable"]),
    "temperature_band_by_time_of_day": (summaries.temperature_band_by_time_of_day, ["temp_band", "time_of_day"]),
}


def _summary_tables(master: DataFrame) -> dict[str, DataFrame]:
    return {name: summarize(master) for name, (summarize, _) in SUMMARY_TABLES.items()}


def write_summaries(spark: SparkSession, master_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Write every summary of a stored master as a table of its own; nothing but the master is read."""
    written = {}
    for name, summary in _summary_tables(ingest.read_stored_master(spark, master_path)).items():
        path = os.path.join(output_dir, name)
        summary.write.parquet(path)
        written[name] = spark.read.schema(summary.schema).parquet(path)
    return written


def _long_form(summary: DataFrame, name: str, key: list[str]) -> DataFrame:
    """(system_code, summary, group_key, measure, value): a row for each row and numeric column outside the key."""
    measures = [f.name for f in summary.schema.fields if isinstance(f.dataType, NumericType) and f.name not in key]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    group = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
    return summary.select("system_code", F.lit(name).alias("summary"), group.alias("group_key"), F.inline(pairs))


def summaries_from_stored_master(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the master, then write all summaries from it and return them in one long table.

    To summarize a master that is already stored, call :func:`write_summaries` alone.
    """
    out = _out(spark, output_dir, "stored-summaries")
    run_ingest(spark, data_dir, os.path.join(out, "ingest"))
    written = write_summaries(spark, os.path.join(out, "ingest", "master"), os.path.join(out, "summaries"))
    return reduce(DataFrame.unionByName, [_long_form(summary, name, SUMMARY_TABLES[name][1]) for name, summary in written.items()])


def _model_tables(master: DataFrame) -> dict[str, DataFrame]:
    """Every table about the models; each forest is fitted once."""
    split_rows = modeling.with_split(master)
    modeling.require_both_sides(split_rows)
    rows = modeling.fit_rows(split_rows, with_folds=True)
    forests = materialize(modeling.fit_forests(rows), "forests")
    predictions = materialize(modeling.test_predictions(rows, forests), "test-predictions")
    return {
        "test_predictions": predictions,
        "model_residuals": modeling.with_residuals(predictions),
        "model_metrics": modeling.model_metrics(rows, forests),
        "feature_importance": modeling.feature_importance(forests),
    }


def _written(spark: SparkSession, written: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(written, "table string, path string, rows bigint")


def export_outputs_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       include_models: bool = True) -> DataFrame:
    """CSV files with a header for counts, weather, master, every summary and model table."""
    out = _out(spark, output_dir, "csv")
    master = run_ingest(spark, data_dir, os.path.join(out, "_ingest"))
    tables_out = {
        "hourly_trip_counts": spark.read.parquet(os.path.join(out, "_ingest", "hourly_trip_counts")),
        "hourly_weather": spark.read.parquet(os.path.join(out, "_ingest", "hourly_weather")),
        "master": master,
        **_summary_tables(master),
    }
    if include_models:
        tables_out.update(_model_tables(master))
    written = []
    for name, df in tables_out.items():
        path = os.path.join(out, name)
        sinks.write_csv(df, path)
        written.append((name, path, spark.read.option("header", True).csv(path).count()))
    return _written(spark, written)


def write_json_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """File audit, quality report and model metrics as nested JSON documents."""
    out = _out(spark, output_dir, "json")
    master = run_ingest(spark, data_dir, os.path.join(out, "_ingest"))
    reports = {
        "trip_file_audit": spark.read.json(os.path.join(out, "_ingest", "trip_file_audit")),
        "data_quality_report": quality.data_quality_report(master, YEAR),
        "model_metrics": _model_tables(master)["model_metrics"],
    }
    written = []
    for name, df in reports.items():
        path = os.path.join(out, name)
        sinks.write_json(df, path)
        written.append((name, path, spark.read.json(path).count()))
    return _written(spark, written)


def run_all_stages(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   database_url: str | None = None) -> DataFrame:
    """Ingest, then summaries, then models, in one application; the first failure stops it.

    With ``database_url`` the published master is also loaded into that database.
    """
    out = _out(spark, output_dir, "run")
    master = run_ingest(spark, data_dir, os.path.join(out, "ingest"))
    written = []
    for stage, produced in (("summaries", _summary_tables(master)), ("models", _model_tables(master))):
        for name, df in produced.items():
            path = os.path.join(out, stage, name)
            df.write.mode("overwrite").parquet(path)
            written.append((f"{stage}/{name}", path, spark.read.parquet(path).count()))
    if database_url:
        sinks.write_jdbc(master_ops.with_boolean_flags(master), database_url, MASTER_TABLE)
    return _written(spark, written)
