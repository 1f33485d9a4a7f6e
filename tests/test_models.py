"""Models: split and fold arithmetic, least squares against numpy, forest invariants."""

from __future__ import annotations

import pickle
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pedalcast.plans import datasets


@pytest.fixture(scope="module")
def master_pdf(spark, sf0001):
    return datasets.master(spark, sf0001).toPandas()


def test_split_and_folds(spark, sf0001):
    split = datasets.chronological_split(spark, sf0001).toPandas()
    for _, g in split.groupby("system_code"):
        assert (g["split"] == "train").sum() == 7008 and (g["split"] == "test").sum() == 1752
        assert g[g["split"] == "test"]["hour"].min() == datetime(2023, 10, 20)
    folds = datasets.time_series_folds(spark, sf0001).toPandas()
    for _, g in folds.groupby("system_code"):
        g = g.sort_values("fold")
        assert list(g["train_rows"]) == [1168, 2336, 3504, 4672, 5840]
        assert list(g["test_rows"]) == [1168] * 5


def test_linear_baseline_matches_numpy_least_squares(spark, sf0001, master_pdf):
    got = datasets.fit_linear_baseline(spark, sf0001).toPandas()
    for code, g in master_pdf.groupby("system_code"):
        g = g.sort_values("hour").reset_index(drop=True)
        onehots = [(g["season"] == s).astype(float) for s in ["fall", "spring", "summer", "winter"]]
        onehots += [(g["workingday"] == w).astype(float) for w in [0, 1]]
        X = np.column_stack([np.ones(len(g)), g["temp"], g["hour_of_day"], g["atemp"], *onehots])
        X[7008:, 4:8] *= np.array([(g["season"][:7008] == s).any() for s in ["fall", "spring", "summer", "winter"]])
        coef, *_ = np.linalg.lstsq(X[:7008], g["total_rentals"][:7008].astype(float), rcond=None)
        expected = X[7008:] @ coef
        mine = got[got.system_code == code].sort_values("hour")["baseline_prediction"].to_numpy()
        np.testing.assert_allclose(mine, expected, rtol=1e-6, atol=1e-9)


def _hours(rows):
    """Made-up features of every kind: continuous, with few values, with two, and constant."""
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.normal(size=rows), rng.integers(0, 24, rows), rng.integers(0, 2, rows), np.ones(rows)])
    return X, np.round(np.abs(5 * X[:, 0] + X[:, 1] * X[:, 2]))


def test_model_queries_agree(spark, sf0001):
    preds = datasets.test_predictions(spark, sf0001).toPandas().sort_values(["system_code", "hour"])
    saved = datasets.save_models(spark, sf0001).toPandas().sort_values(["system_code", "hour"])
    assert len(preds) == 3 * 1752
    np.testing.assert_array_equal(preds["improved_prediction"].to_numpy(), saved["improved_prediction"].to_numpy())
    np.testing.assert_allclose(preds["baseline_prediction"].to_numpy(), saved["baseline_prediction"].to_numpy(),
                               rtol=0, atol=0)
    imp = datasets.feature_importance(spark, sf0001).toPandas()
    for _, g in imp.groupby("system_code"):
        assert len(g) == 17 and g["importance"].sum() == pytest.approx(1.0) and (g["importance"] >= 0).all()
        assert sorted(g["rank"]) == list(range(1, 18))
    window = datasets.forecast_window(spark, sf0001).toPandas()
    assert (window.groupby("system_code").size() == 336).all()


def test_density_matches_brute_force(spark, sf0001, master_pdf):
    got = datasets.density_curve(spark, sf0001).toPandas()
    g = master_pdf[master_pdf.system_code == "SYS-0001"]
    x = g["temp"].to_numpy(float)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    mine = got[(got.system_code == "SYS-0001") & (got.variable == "temp")].sort_values("point")
    np.testing.assert_allclose(mine["density"].to_numpy(), dens, rtol=1e-9)
    np.testing.assert_allclose(mine["scaled_count"].to_numpy(), dens * n * (x.max() - x.min()) / 40, rtol=1e-9)
    assert isinstance(mine, pd.DataFrame)
