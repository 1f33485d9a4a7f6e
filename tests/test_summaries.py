"""Summaries without a single exact answer, checked against their stated promises."""

from __future__ import annotations

import numpy as np
import pytest

from pedalcast.plans import datasets


def test_numeric_summary_approx_brackets_ranks(spark, sf0001):
    exact = datasets.numeric_summary(spark, sf0001).toPandas().set_index(["system_code", "column_name"]).sort_index()
    approx = datasets.numeric_summary_approx(spark, sf0001).toPandas().set_index(["system_code", "column_name"]).sort_index()
    assert list(exact.index) == list(approx.index) and len(exact) == 3 * 16
    for c in ["count", "mean", "std", "min", "max"]:
        np.testing.assert_allclose(approx[c].to_numpy(float), exact[c].to_numpy(float), rtol=1e-12, equal_nan=True)
    master = datasets.master(spark, sf0001).toPandas()
    for (code, column), row in approx.iterrows():
        values = np.sort(master.loc[master.system_code == code, column].dropna().to_numpy(float))
        n = values.size
        for q, v in [(0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])]:
            assert v in set(values)
            below = np.searchsorted(values, v, side="left")
            at_most = np.searchsorted(values, v, side="right")
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n, (code, column, q, v)


def test_residuals_are_actual_minus_prediction(spark, sf0001):
    rows = datasets.model_residuals(spark, sf0001).toPandas()
    assert len(rows) == 3 * 1752
    np.testing.assert_allclose(rows["baseline_residual"], rows["actual"] - rows["baseline_prediction"], rtol=0, atol=0)
    np.testing.assert_allclose(rows["improved_residual"], rows["actual"] - rows["improved_prediction"], rtol=0, atol=0)
    assert rows["improved_prediction"].between(0, rows["actual"].max() * 10 + 1).all()


@pytest.mark.parametrize("name", ["trend_bootstrap_bands", "data_quality_report"])
def test_shapes(spark, sf0001, name):
    df = getattr(datasets, name)(spark, sf0001).toPandas()
    if name == "trend_bootstrap_bands":
        master = datasets.master(spark, sf0001).toPandas()
        varying = sum(int(g[x].nunique() > 1) for _, g in master.groupby("system_code") for x in ["temp", "rhum", "wspd"])
        assert len(df) == 2 * varying * 100
        assert (df["lower"] <= df["fit"] + 1e-9).all() and (df["fit"] <= df["upper"] + 1e-9).all()
    else:
        assert len(df) == 3 and set(df["status"]) <= {"pass", "warn"}
        assert all(len(m) == 23 for m in df["missing_by_column"])
