"""Models of relative demand in unseen systems, on made-up systems, against fits of each one by itself."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pedalcast.operators.generalization import unseen_system_metrics
from pedalcast.operators.modeling import MissingColumnsError, fit_rows, with_split

SEASONS = ["fall", "spring", "summer", "winter"]
SCHEMA = "system_code string, hour timestamp_ntz, split string, total_rentals long, temp double, hour_of_day int, atemp double, season string, workingday int"


def _rows(draw, code, size, n=60):
    rows = []
    for k in range(n):
        temp, hour, season, working = float(draw.normal(10, 8)), k % 24, SEASONS[k % 4], int(k % 3 > 0)
        demand = size * max(0, 30 + temp + hour + 5 * working + int(draw.normal(0, 4)))
        rows.append((code, dt.datetime(2023, 1, 1) + dt.timedelta(hours=k), "train" if k < 45 else "test", int(demand), temp, hour, temp - 2 + float(draw.normal()), season, working))
    return rows


def _design(rows):
    return np.array([[1, r[4], r[5], r[6], *[r[7] == s for s in SEASONS], r[8] == 0, r[8] == 1] for r in rows], float)


def test_metrics_match_direct_fits(spark):
    draw = np.random.RandomState(5)
    systems = {code: _rows(draw, code, size) for code, size in (("A", 1), ("B", 40), ("C", 7))}
    closed = [(*r[:3], 0, *r[4:]) for r in _rows(draw, "closed", 1)]
    found = {r.system_code: r for r in unseen_system_metrics(spark.createDataFrame(sum(systems.values(), []) + closed, SCHEMA)).collect()}
    assert found.keys() == systems.keys()
    target = {code: np.array([r[3] for r in rows]) / np.mean([r[3] for r in rows[:45]]) for code, rows in systems.items()}
    for code, rows in systems.items():
        others = [c for c in systems if c != code]
        tested, actual = _design(rows[45:]), target[code][45:]
        by_others = tested @ np.linalg.lstsq(np.concatenate([_design(systems[c][:45]) for c in others]), np.concatenate([target[c][:45] for c in others]), rcond=None)[0]
        by_own = tested @ np.linalg.lstsq(_design(rows[:45]), target[code][:45], rcond=None)[0]
        off = actual - by_others
        expected = [np.sqrt(np.mean(off**2)), np.abs(off).mean(), 1 - (off**2).sum() / ((actual - actual.mean()) ** 2).sum(), np.sqrt(np.mean((actual - by_own) ** 2))]
        assert [found[code][c] for c in ("rmse", "mae", "r2", "own_rmse")] == pytest.approx(expected, rel=1e-8) and found[code].train_systems == 2


def test_a_single_system_has_nothing_to_learn_from(spark):
    rows = _rows(np.random.RandomState(1), "A", 1)
    assert unseen_system_metrics(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert unseen_system_metrics(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_error_lists_all_missing_columns(spark):
    master = spark.createDataFrame([], SCHEMA).drop("atemp", "season")
    with pytest.raises(MissingColumnsError, match="atemp, season"):
        unseen_system_metrics(master)
    with pytest.raises(MissingColumnsError, match="atemp, day_of_week, holiday, is_weekend, rhum, season, time_of_day, wspd"):
        fit_rows(with_split(master.drop("split")))
