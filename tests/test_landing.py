"""Landing of CSV folders.  All files are made up for the tests."""

from __future__ import annotations

import csv
import os

import pytest

from pedalcast.operators.trips import IngestError
from pedalcast.plans import datasets, landing
from pedalcast.sources.csv_folders import NoFilesError


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)


TRIPS = {
    "2023 Q1+a.csv": [
        ["Start date", "Bike, number", "Member type"],
        ["2023-01-01 10:00:00", ' "W1,\r\n2" ', "Casual"],
        ["2023-01-01 10:00:00", ' "W1,\r\n2" ', "Casual"],
        ["", "", ""],
        ["2023-01-01 11:00:00", "NULL", "  member\n"],
    ],
    "b.csv": [["usertype", "started_at"], ["Customer", "2023-01-02 10:00:00"], ["Subscriber", "\\"]],
    "only-header.csv": [["a", "started_at", "", "usertype"]],
}


def test_records_are_joined_to_a_file_list_known_to_be_small(spark, tmp_path, monkeypatch):
    sizes, trip_lines = [], landing.trip_lines

    def noted(records, known):
        sizes.append(int(str(known._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())))
        return trip_lines(records, known)

    monkeypatch.setattr(landing, "trip_lines", noted)
    for k in range(30):
        _write(str(tmp_path), f"{k}.csv", [["started_at", "usertype"], *[["2023-01-02 10:00:00", "Customer"]] * 200])
    owners = spark.createDataFrame([(f"{k}.csv", "SYS-1") for k in range(30)], "source_file string, system_code string")
    assert landing.land_trip_csv_files(spark, str(tmp_path), owners).count() == 6000
    assert sizes[0] < 100_000


def test_trip_files_come_back_unchanged(spark, tmp_path):
    folder, output = str(tmp_path / "in"), str(tmp_path / "out")
    for name, rows in TRIPS.items():
        _write(folder, name, rows)
    _write(folder, "notes.txt", [["not", "a", "trip file"]])
    owners = spark.createDataFrame([(n, f"SYS-{k}") for k, n in enumerate(TRIPS)] + [("absent.csv", "SYS-9")], "source_file string, system_code string")
    landed = landing.land_trip_csv_files(spark, folder, owners, output).collect()
    assert len({r.record_id for r in landed}) == len(landed) == 6
    found = {(r.source_file, r.line_no): (r.system_code, [r[f"f{k:02d}"] for k in range(1, 13)]) for r in landed}
    expected = {
        (name, k + 1): (f"SYS-{s}", [x or None for x in row] + [None] * (12 - len(row)))
        for s, (name, rows) in enumerate(TRIPS.items()) for k, row in enumerate(rows) if k
    }
    assert found == expected
    files = {r.source_file: r.header_names for r in spark.read.parquet(f"{output}/trip_files.parquet").collect()}
    assert files == {name: rows[0] for name, rows in TRIPS.items()}
    counts = {(r.system_code, r.hour.hour, r.casual_count, r.registered_count) for r in datasets.hourly_trip_counts(spark, output).collect()}
    assert counts == {("SYS-0", 10, 2, 0), ("SYS-0", 11, 0, 1), ("SYS-1", 10, 0, 0)}


def test_unusable_trip_folders_are_refused(spark, tmp_path):
    nobody = spark.createDataFrame([], "source_file string, system_code string")
    _write(str(tmp_path / "none"), "notes.txt", [["x"]])
    with pytest.raises(NoFilesError):
        landing.land_trip_csv_files(spark, str(tmp_path / "none"), nobody)
    _write(str(tmp_path / "in"), "a.csv", [["started_at", "usertype"]])
    with pytest.raises(IngestError, match="a.csv"):
        landing.land_trip_csv_files(spark, str(tmp_path / "in"), nobody)
    _write(str(tmp_path / "wide"), "w.csv", [[f"c{k}" for k in range(13)]])
    with pytest.raises(IngestError, match="w.csv"):
        landing.land_trip_csv_files(spark, str(tmp_path / "wide"), spark.createDataFrame([("w.csv", "SYS-1")], nobody.schema))


def test_weather_columns_are_found_by_name(spark, tmp_path):
    folder = str(tmp_path / "in")
    names = list(landing.WEATHER_HEADERS)
    one = ["XW1", "FM-15 ", "2023-01-01T00:52:00", "46s", "*", "", "T", 'a, "b"\nc']
    two = ["XW2", "SOD  ", "2023-01-01T23:59:00", None, " ", "VRB", "0.00", "x"]
    _write(folder, "one.csv", [names, one, one])
    _write(folder, "two.csv", [["extra", *reversed(names)], ["e", *reversed(two)]])
    _write(folder, "short.csv", [["date", "station", "report type"], ["d", "XW3", "FM-12"]])
    landed = sorted((tuple(r) for r in landing.land_weather_csv_files(spark, folder, str(tmp_path / "out")).collect()), key=str)
    expected = [tuple(x or None for x in row) for row in (one, one, two)] + [("XW3", "FM-12", "d", *[None] * 5)]
    assert landed == sorted(expected, key=str)
    _write(folder, "bad.csv", [["STATION", "REM"], ["XW4", "x"]])
    with pytest.raises(IngestError, match="bad.csv"):
        landing.land_weather_csv_files(spark, folder)
    with pytest.raises(NoFilesError):
        landing.land_weather_csv_files(spark, str(tmp_path / "out"))
