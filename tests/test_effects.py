"""Rain, unusual days and station needs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pedalcast.operators.stations import station_rebalancing_needs
from pedalcast.operators.trip_table import standard_trips
from pedalcast.sources.tables import TRIP_FIELDS, TRIP_RECORDS_SCHEMA

MASTER = "system_code string, hour timestamp_ntz, total_rentals long, temp double, atemp double, rhum double, wspd double, holiday int, month int, day_of_week int"


def _days(draw, code, demand):
    first = dt.datetime(2023, 1, 1)
    days = [first + dt.timedelta(days=k) for k in range(365)]
    return [(code, d + dt.timedelta(hours=h), demand(d), float(draw.normal(10, 5)), float(draw.normal(8, 5)), 60.0, float(draw.normal(9, 2)), int(d.day == 4), d.month, d.weekday()) for d in days for h in (3, 15)]


def _lines(spark, header, lines):
    files = spark.createDataFrame([("f.csv", "A", header)], "source_file string, system_code string, header_names array<string>")
    rows = [(k, "A", "f.csv", k, *line, *[None] * (len(TRIP_FIELDS) - len(line))) for k, line in enumerate(lines)]
    return standard_trips(files, spark.createDataFrame(rows, TRIP_RECORDS_SCHEMA))


def test_trips_are_typed(spark):
    header = ["Started At", "End time", "Start Station #", "End station name", "Duration (sec)", "Rider type"]
    trips = _lines(spark, header, [
        (" 2023-03-12T02:30:05.1234569 ", "3/12/2023 3:01", " X1 ", " ", "1,234.5", "Casual"),
        ("2023-03-12 02:30", "2023-02-30 10:00", None, "Main St", "1e3", None),
        ("yesterday", "2023-03-12 02:30", "X1", "Main St", "1", "Member"),
    ])
    first, second = sorted(trips.collect())
    assert first.started_at == dt.datetime(2023, 3, 12, 2, 30, 5, 123456) and first.ended_at == dt.datetime(2023, 3, 12, 3, 1)
    assert (first.start_station_id, first.start_station_name, first.end_station_id, first.end_station_name) == ("X1", None, None, None)
    assert (first.duration_seconds, first.rider_class, first.bike_id) == (1234.5, "casual", None)
    assert (second.ended_at, second.start_station_id, second.end_station_name, second.duration_seconds, second.rider_class) == (None, None, "Main St", None, "other")


def test_station_needs_follow_the_balance_over_the_day(spark):
    header = ["Start date", "End date", "Start station number", "End station number", "Member type"]
    trips = _lines(spark, header, [
        ("2023-05-01 08:00:00", "2023-05-01 08:30:00", "X", "Y", "Member"),
        ("2023-05-01 08:10:00", "2023-05-01 09:00:00", "X", "X", "Member"),
        ("2023-05-01 09:00:00", "2023-05-02 00:05:00", "X", "Y", "Member"),  # leaves as another bike arrives
        ("2023-05-01 23:00:00", None, "Y", None, "Member"),
    ])
    found = {(r.station_id, r.day.day): tuple(r)[3:] for r in station_rebalancing_needs(trips).collect()}
    assert found == {("X", 1): (3, 1, 2, 0, -2), ("Y", 1): (1, 1, 0, 1, 0), ("Y", 2): (0, 1, 0, 1, 1)}
