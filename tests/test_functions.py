"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.functions.measures import apparent_temperature, clean_measurement, fahrenheit_to_celsius
from pedalcast.functions.riders import rider_class
from pedalcast.functions.timeparse import report_time, start_hour
from pedalcast.operators.spine import hour_spine
from pedalcast.operators.trips import detect_trip_columns
from pedalcast.operators.weather import hourly_weather, weather_fill_forward_backward, weather_fill_median


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_start_hour_formats_and_invalid_text(spark):
    values = [
        "2023-05-06 13:07:58", "2023-05-06T13:07:58", "2023-05-06 13:07:58.123", "4/7/2023 8:39",
        "10/3/2023 14:35:20", "  2023-05-06 13:07:58 ", "NULL", "n/a", "0000-00-00 00:00:00",
        "2023-02-30 08:15:00", "2023-07-04 25:10:00", "", None, "2024-02-29 00:10", "2023-5-6 13:07",
    ]
    got = one_col(spark, values, start_hour)
    assert got == [
        datetime(2023, 5, 6, 13), datetime(2023, 5, 6, 13), datetime(2023, 5, 6, 13), datetime(2023, 4, 7, 8),
        datetime(2023, 10, 3, 14), datetime(2023, 5, 6, 13), None, None, None, None, None, None, None,
        datetime(2024, 2, 29, 0), None,
    ]


def test_skipped_daylight_saving_hour_is_kept(spark):
    # The session runs in America/New_York, where 02:00 on 2023-03-12 does not exist.
    assert one_col(spark, ["2023-03-12 02:30:00"], start_hour) == [datetime(2023, 3, 12, 2)]


def test_report_time_needs_seconds(spark):
    got = one_col(spark, ["2023-01-07T06:52:00", "2023-01-07 06:52", "", "2023-13-01T00:00:00"], report_time)
    assert got == [datetime(2023, 1, 7, 6, 52), None, None, None]


def test_rider_classes(spark):
    values = ["Casual", "casual member", "Subscriber", "Non-member", "Customer", None, " Member ", "registered",
              "Casual Rider", "Unknown", "guest", ""]
    assert one_col(spark, values, rider_class) == [
        "casual", "casual", "registered", "registered", "other", "other", "registered", "registered",
        "casual", "other", "other", "other",
    ]


def test_clean_measurement(spark):
    got = one_col(spark, ["46s", "-3", "*", "1e3", "1.2.3", "10-15", "", None, "VRB", "M", "T", "0.06s"],
                  clean_measurement)
    assert got == [46.0, -3.0, None, 13.0, None, None, None, None, None, None, None, 0.06]


def test_fahrenheit_edges_are_exact(spark):
    assert one_col(spark, [32.0, 50.0, 68.0, 86.0], fahrenheit_to_celsius, "double") == [0.0, 10.0, 20.0, 30.0]


def test_apparent_temperature(spark):
    df = spark.createDataFrame([(20.0, 50.0, 10.0), (0.0, 100.0, 0.0)], "t double, r double, w double")
    got = [r[0] for r in df.select(apparent_temperature(F.col("t"), F.col("r"), F.col("w"))).collect()]
    assert got[0] == pytest.approx(12.848242, abs=1e-6)
    assert got[1] == pytest.approx(-1.98535, abs=1e-5)


def test_time_of_day(spark):
    got = one_col(spark, [5, 6, 9, 10, 15, 16, 19, 20], cal.time_of_day, "int")
    assert got == ["night", "morning_rush", "morning_rush", "midday", "midday", "evening_rush", "evening_rush", "night"]


def test_holidays(spark):
    days = {r.holiday_date for r in cal.holiday_calendar(spark, 2017, 2017).collect()}
    assert days == {date(2017, m, d) for m, d in [(1, 2), (1, 16), (2, 20), (5, 29), (7, 4), (9, 4), (10, 9),
                                                  (11, 10), (11, 23), (12, 25)]}
    assert date(2021, 12, 31) in {r.holiday_date for r in cal.holiday_calendar(spark, 2021, 2021).collect()}


def test_spine_sizes(spark):
    keys = spark.createDataFrame([("a",)], "k string")
    assert hour_spine(keys, 2017).count() == 8760
    assert hour_spine(keys, 2024).count() == 8784
    assert hour_spine(keys, 2017).filter(F.col("hour") == F.lit("2017-03-12 02:00:00").cast("timestamp_ntz")).count() == 1


def test_header_detection(spark):
    files = spark.createDataFrame(
        [("a.csv", "S", ["Start date", "Member type"]), ("b.csv", "S", ["usertype", "STARTED-AT"]),
         ("c.csv", "S", ["started_at", "member_casual"]), ("d.csv", "S", ["START-DATE", "x", "start_date", "Rider Type "])],
        "source_file string, system_code string, header_names array<string>",
    )
    got = {r.source_file: (r.start_column, r.start_position, r.member_column, r.member_position)
           for r in detect_trip_columns(files).collect()}
    assert got["a.csv"] == ("Start date", 1, "Member type", 2)
    assert got["b.csv"] == ("STARTED-AT", 2, "usertype", 1)
    assert got["c.csv"] == ("started_at", 1, None, None)
    assert got["d.csv"] == ("start_date", 3, "Rider Type ", 4)


def _station_obs(spark, temps):
    rows = [("S1", datetime(2023, 1, 1, h), t, 50.0, 5.0) for h, t in enumerate(temps)]
    return spark.createDataFrame(rows, "station string, hour timestamp_ntz, temp double, rhum double, wspd double")


def test_interpolation_example(spark):
    systems = spark.createDataFrame([("X", "S1")], "system_code string, weather_station string")
    obs = _station_obs(spark, [None, 10.0, None, None, 16.0, None])
    got = hourly_weather(systems, obs, 2023).orderBy("hour").limit(6).collect()
    assert [r.temp for r in got] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    assert [r.weather_quality_flag for r in got] == [1, 0, 1, 1, 0, 1]
    ffill = weather_fill_forward_backward(systems, obs, 2023).orderBy("hour").limit(6).collect()
    assert [r.temp for r in ffill] == [10.0, 10.0, 10.0, 10.0, 16.0, 16.0]


def test_never_observed_measure_is_zero_with_flag_three(spark):
    systems = spark.createDataFrame([("X", "S1")], "system_code string, weather_station string")
    obs = _station_obs(spark, [1.0, 2.0]).withColumn("rhum", F.lit(None).cast("double"))
    rows = hourly_weather(systems, obs, 2023).collect()
    assert len(rows) == 8760
    assert all(r.rhum == 0.0 and r.weather_quality_flag == 3 for r in rows)
    med = weather_fill_median(systems, obs, 2023).orderBy("hour").limit(3).collect()
    assert [r.temp for r in med] == [1.0, 2.0, 1.5] and [r.rhum for r in med] == [0.0, 0.0, 0.0]
    assert not any(math.isnan(r.temp) for r in med)
