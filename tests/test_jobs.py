"""Jobs that keep state or write tables: their results equal the plain batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pedalcast.operators.master import MASTER_COLUMNS
from pedalcast.plans import datasets, jobs
from pedalcast.plans.reference_sql import reference_sql

from .compare import assert_same, duckdb_result

COUNT_KEY = ["system_code", "hour"]


def test_master_upsert_equals_full_build(spark, sf001, scratch_dir):
    got = jobs.master_incremental_upsert(spark, sf001, os.path.join(scratch_dir, "upsert"), batches=3)
    cols = [c for c in MASTER_COLUMNS if c != "run_generated_at"]
    expected = duckdb_result(sf001, reference_sql("temperature_scatter").replace(
        "SELECT system_code, hour, season, temp, total_rentals FROM master", "SELECT " + ", ".join(cols) + " FROM master"))
    assert_same(got.select(*cols), expected, COUNT_KEY)


def test_quarantine_and_valid_lines_cover_every_line(spark, sf001):
    quarantined = datasets.quarantine_unparsed_trips(spark, sf001).count()
    audit = datasets.trip_file_audit(spark, sf001).agg(
        F.sum(F.col("member_counts.casual") + F.col("member_counts.registered") + F.col("member_counts.other"))
    ).first()[0]
    total = spark.read.parquet(os.path.join(sf001, "trip_records.parquet")).count()
    assert quarantined + audit == total and quarantined > 0


def test_build_writes_outputs(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    master = jobs.build_hourly_master(spark, sf0001, out)
    assert master.columns == MASTER_COLUMNS
    for name in ["trip_file_audit", "hourly_trip_counts", "hourly_weather", "master", "data_quality_report"]:
        assert os.path.isdir(os.path.join(out, name))
    report = spark.read.json(os.path.join(out, "data_quality_report")).collect()
    assert {r.status for r in report} <= {"pass", "warn"}
