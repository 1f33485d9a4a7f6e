"""Summaries from a stored master, and stored tables that are kept current by key."""

from __future__ import annotations

import math

from pedalcast.plans import datasets, jobs


def test_summaries_of_a_stored_master_equal_their_own_jobs(spark, sf0001, tmp_path):
    rows = jobs.summaries_from_stored_master(spark, sf0001, str(tmp_path))
    assert all(f"{tmp_path}/summaries/" in file for file in rows.inputFiles())
    found = {(r.system_code, r.summary, r.group_key, r.measure): r.value for r in rows.collect()}
    expected = {}
    for name, (_, key) in jobs.SUMMARY_TABLES.items():
        for row in getattr(datasets, name)(spark, sf0001).collect():
            for column, value in row.asDict().items():
                if column not in (*key, "system_code", "day_label", "day_type"):
                    expected[row.system_code, name, "|".join(str(row[k]) for k in key), column] = value
    assert found.keys() == expected.keys() and len(jobs.SUMMARY_TABLES) == 11
    for place, value in expected.items():
        assert found[place] == value or math.isclose(found[place], value, rel_tol=1e-9, abs_tol=1e-9), place


def test_summaries_read_the_stored_master_alone(spark, sf0001, tmp_path):
    jobs.run_ingest(spark, sf0001, str(tmp_path / "ingest"))
    master = str(tmp_path / "ingest" / "master")
    for summary in jobs._summary_tables(jobs.ingest.read_stored_master(spark, master)).values():
        assert summary.inputFiles() and all(f"{master}/" in file for file in summary.inputFiles())


def _changes(spark, *rows):
    return {"t": spark.createDataFrame(rows, "a int, b string, v int")}
