"""Demand predictions that follow the weather reports as they arrive.

Each system's linear model is saved as one row: its coefficients, what stands in for missing
features, and the hours it is meant for.  The stream keeps the earliest routine report of each
station and hour in its state, without a watermark, so an earlier report that arrives late
replaces the prediction, however old its hour is.  Scoring is plain column arithmetic.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import holiday_calendar
from ..functions.measures import apparent_temperature
from ..operators import modeling
from ..operators.master import add_calendar
from ..operators.weather import first_reports
from ..sources import tables

MODEL_SCHEMA = (
    "system_code string, weather_station string, first_hour timestamp_ntz, last_hour timestamp_ntz, medians map<string,double>, coefficients array<double>"
)


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    model = modeling.fit_linear(rows)
    hours = rows.loc[rows["role"] == "test", "hour"]
    return pd.DataFrame({
        "system_code": rows["system_code"].iloc[:1], "weather_station": rows["weather_station"].iloc[:1], "first_hour": hours.min(), "last_hour": hours.max(),
        "medians": [model["encoder"]["medians"]], "coefficients": [model["coef"]],
    })


def save_linear_models(rows: DataFrame, systems: DataFrame, path: str) -> None:
    """Fit the linear model of each system on the training rows of ``fit_rows`` and write all of them to ``path``."""
    known = rows.where("fit = 0").join(systems.select("system_code", "weather_station"), "system_code")
    modeling.spread_groups(known, ["system_code"]).groupBy("system_code").applyInPandas(_fit, MODEL_SCHEMA).write.parquet(path)


def _prediction() -> Column:
    """The model's value for a row with its features, medians and coefficients."""
    numeric = [F.coalesce(F.col(c).cast("double"), F.col("medians")[c]) for c in modeling.LINEAR_NUMERIC]
    flags = [(F.col(c).cast("string") == level).cast("double") for c in modeling.LINEAR_CATEGORICAL for level in modeling.LEVELS[c]]
    return sum((F.col("coefficients")[k + 1] * x for k, x in enumerate([*numeric, *flags])), F.col("coefficients")[0])


def prediction_stream(spark: SparkSession, landing_dir: str, model_path: str, year: int, files_per_trigger: int = 4) -> DataFrame:
    """Streaming (system_code, hour, prediction) for the weather reports in ``landing_dir``, with the models saved at ``model_path``."""
    reports = (
        spark.readStream.schema(tables.WEATHER_REPORTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true").parquet(landing_dir)
    )
    models = spark.read.schema(MODEL_SCHEMA).parquet(model_path)
    observed = first_reports(tables.weather_texts(reports)).withColumnRenamed("station", "weather_station")
    hours = observed.join(models, "weather_station").where("hour between first_hour and last_hour")
    features = add_calendar(hours, holiday_calendar(spark, year, year)).withColumn("atemp", apparent_temperature(F.col("temp"), F.col("rhum"), F.col("wspd")))
    return features.select("system_code", "hour", _prediction().alias("prediction"))
