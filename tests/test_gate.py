"""Trip files that can't be read right stop every job before it stores anything.

The tables are those of the smallest folder, altered for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pedalcast.operators.trips import IngestError, enforce_unmapped_guard, unmapped_ratio_guard
from pedalcast.plans import jobs

TABLES = ("systems", "trip_files", "trip_records", "weather_reports")


@pytest.fixture(scope="module")
def unreadable(spark, sf0001, tmp_path_factory):
    """The input tables with the headers of one file made unreadable."""
    folder = str(tmp_path_factory.mktemp("unreadable"))
    for name in TABLES:
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "trip_files":
            last = table.orderBy(F.desc("delivered_at"), F.desc("source_file")).first().source_file
            headers = F.when(F.col("source_file") == last, F.transform("header_names", lambda h: F.concat(F.lit("?x"), h)))
            table = table.withColumn("header_names", F.coalesce(headers, "header_names"))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, last


def test_stream_and_ingest_stop(spark, unreadable, tmp_path):
    folder, bad = unreadable
    with pytest.raises(IngestError, match=bad):
        jobs.streaming_hourly_trip_counts(spark, folder, str(tmp_path / "stream"))
    with pytest.raises(IngestError, match=bad):
        jobs.build_hourly_master(spark, folder, str(tmp_path / "ingest"))
    assert sorted(os.listdir(tmp_path / "ingest")) == ["trip_file_audit"]


def test_guard_names_every_file_above_one_in_twenty(spark):
    audit = spark.createDataFrame(
        [(f"f{k:03}", "S", (10, 8, 2)) for k in range(60)] + [("ok", "S", (10, 9, 1)), ("none", "S", (0, 0, 0))],
        "trip_file string, system_code string, member_counts struct<casual:long,registered:long,other:long>",
    )
    with pytest.raises(IngestError) as error:
        enforce_unmapped_guard(unmapped_ratio_guard(audit))
    assert all(f"f{k:03}" in str(error.value) for k in range(60)) and "ok" not in str(error.value)


def _measures(spark, values):
    return spark.createDataFrame([("S", int(v), v, v, v) for v in values], "system_code string, total_rentals long, temp double, rhum double, wspd double")
