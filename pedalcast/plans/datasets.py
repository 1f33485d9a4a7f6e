"""One function per published result: each reads the raw tables in ``data_dir`` and
returns the result as a DataFrame (lazy where possible).

``data_dir`` holds ``systems``, ``trip_files``, ``trip_records`` and
``weather_reports`` as Parquet.  The year of the master is 2023 unless a function takes
a ``year`` argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard, distributions, effects, generalization, modeling, quality, reports, stations, summaries
from ..operators import master as master_ops
from ..operators import trips as trip_ops
from ..operators import weather as weather_ops
from ..operators.spine import hour_spine
from ..operators.trip_table import standard_trips
from ..sources import tables
from . import ingest
from .storage import materialize, scratch_path

YEAR = ingest.DEFAULT_YEAR


# Ingest ---------------------------------------------------------------------------------

def detect_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.detect_trip_columns(tables.read_trip_files(spark, data_dir)).drop("system_code", "header_names")


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    detected, lines = ingest.trip_lines(spark, data_dir)
    return trip_ops.trip_file_audit(detected, trip_ops.file_hour_counts(lines))


def unmapped_ratio_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.unmapped_ratio_guard(trip_file_audit(spark, data_dir))


def member_value_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lines = ingest.trip_lines(spark, data_dir)
    return trip_ops.member_value_mapping(lines)


def quarantine_unparsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lines = ingest.trip_lines(spark, data_dir)
    return trip_ops.quarantine_unparsed_trips(lines)


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lines = ingest.trip_lines(spark, data_dir)
    return trip_ops.hourly_trip_counts(lines)


def station_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_hourly_flows(tables.read_trip_files(spark, data_dir), tables.read_trip_records(spark, data_dir))


def station_rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = standard_trips(tables.read_trip_files(spark, data_dir), tables.read_trip_records(spark, data_dir))
    return stations.station_rebalancing_needs(trips)


def hour_spine_of_systems(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return hour_spine(tables.read_systems(spark, data_dir).select("system_code"), year)


def clean_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.weather_observations(spark, data_dir)


def hourly_weather(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return ingest.hourly_weather(spark, data_dir, year)


def hourly_weather_by_system(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return weather_ops.hourly_weather_by_system(tables.read_systems(spark, data_dir), ingest.hourly_weather(spark, data_dir, year), year)


def weather_fill_forward_backward(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    systems = tables.read_systems(spark, data_dir)
    return weather_ops.weather_fill_forward_backward(systems, ingest.weather_observations(spark, data_dir), year)


def weather_fill_median(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    systems = tables.read_systems(spark, data_dir)
    return weather_ops.weather_fill_median(systems, ingest.weather_observations(spark, data_dir), year)


def master(spark: SparkSession, data_dir: str, year: int = YEAR, run_generated_at: str | None = None) -> DataFrame:
    """The hourly master of every system (lazy after the ingest checks)."""
    return ingest.master_table(spark, data_dir, year, run_generated_at)


def published_master(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The master with boolean flags, as the SQL-facing table holds it."""
    return master_ops.with_boolean_flags(master(spark, data_dir, year))


# Quality --------------------------------------------------------------------------------

def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_summary(master(spark, data_dir))


def duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_hours(master(spark, data_dir))


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_checks(master(spark, data_dir))


def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_completeness(master(spark, data_dir), YEAR)


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_distribution(master(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(master(spark, data_dir), YEAR)


# Summaries ------------------------------------------------------------------------------

def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.numeric_summary(master(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.numeric_summary_approx(master(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.demand_by_hour(master(spark, data_dir))


def demand_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.demand_by_day_of_week(master(spark, data_dir))


def weekday_vs_weekend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekday_vs_weekend_hourly(master(spark, data_dir))


def seasonal_user_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.seasonal_user_mix(master(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.correlation_matrix(master(spark, data_dir))


def casual_vs_registered_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.casual_vs_registered_hourly(master(spark, data_dir))


def casual_vs_registered_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.casual_vs_registered_by_day(master(spark, data_dir))


def rider_type_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.rider_type_by_day(master(spark, data_dir))


def weather_impact_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weather_impact_by_user_type(master(spark, data_dir))


def temperature_band_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.temperature_band_by_time_of_day(master(spark, data_dir))


# Reports over the published table -------------------------------------------------------

def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_profile(published_master(spark, data_dir))


def seasonal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_split(published_master(spark, data_dir))


def temperature_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.temperature_band_demand(published_master(spark, data_dir))


def daypart_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daypart_by_day_type(published_master(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(published_master(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hours(published_master(spark, data_dir))


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.imputation_summary(published_master(spark, data_dir))


def day_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_category_demand(published_master(spark, data_dir))


# Dashboard ------------------------------------------------------------------------------

def day_type_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.day_type_heatmap(master(spark, data_dir))


def rider_type_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.rider_type_by_hour(master(spark, data_dir))


def temp_humidity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.temp_humidity_heatmap(master(spark, data_dir))


def temperature_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.temperature_scatter(master(spark, data_dir))


# Chart statistics -----------------------------------------------------------------------

def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram_bins(master(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.density_curve(master(spark, data_dir))


def season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.season_box_stats(master(spark, data_dir))


def weather_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.weather_trend_lines(master(spark, data_dir))


# Effects --------------------------------------------------------------------------------

def rain_effect_by_rider_class(spark: SparkSession, data_dir: str) -> DataFrame:
    rain = effects.hourly_rain(tables.read_rain_reports(spark, data_dir))
    return effects.rain_effect_by_rider_class(master(spark, data_dir), tables.read_systems(spark, data_dir), rain)


def unexplained_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.unexplained_demand_days(master(spark, data_dir))


# Models ---------------------------------------------------------------------------------

def _model_rows(spark: SparkSession, data_dir: str, with_folds: bool):
    split_rows = modeling.with_split(materialize(master(spark, data_dir), "master"))
    modeling.require_both_sides(split_rows)
    return modeling.fit_rows(split_rows, with_folds=with_folds)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.chronological_split(master(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    split_rows = modeling.with_split(master(spark, data_dir))
    modeling.require_both_sides(split_rows)
    return modeling.time_series_folds(split_rows)


def forest_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.forest_design_matrix(modeling.with_split(master(spark, data_dir)))


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = modeling.linear_predictions(_model_rows(spark, data_dir, with_folds=False))
    return pred.select("system_code", "hour", "actual", pred["prediction"].alias("baseline_prediction"))


def unseen_system_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of a linear model of relative demand in systems that it wasn't fit on."""
    split_rows = modeling.with_split(materialize(master(spark, data_dir), "master"))
    modeling.require_both_sides(split_rows)
    return generalization.unseen_system_metrics(split_rows)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = modeling.forest_predictions(modeling.fit_forests(_model_rows(spark, data_dir, with_folds=False)))
    return pred.select("system_code", "hour", "actual", pred["prediction"].alias("improved_prediction"))


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _model_rows(spark, data_dir, with_folds=False)
    return modeling.test_predictions(rows, modeling.fit_forests(rows))


def model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.with_residuals(test_predictions(spark, data_dir))


def forecast_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.forecast_window(test_predictions(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _model_rows(spark, data_dir, with_folds=True)
    return modeling.model_metrics(rows, modeling.fit_forests(rows))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.feature_importance(modeling.fit_forests(_model_rows(spark, data_dir, with_folds=False)))


def save_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and score: the reloaded models' test predictions.

    ``model_dir`` defaults to a new folder under the session's checkpoint folder.
    """
    rows = _model_rows(spark, data_dir, with_folds=False)
    path = model_dir or scratch_path(spark, "models")
    modeling.save_models(rows, path)
    return modeling.score_saved_models(spark, path, rows)


def trend_bootstrap_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.trend_bootstrap_bands(master(spark, data_dir))
