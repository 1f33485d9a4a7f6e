"""How well the linear demand model carries over to systems that it hasn't seen.

Systems differ in size, so the target is demand relative to a system's own mean.  Least squares
needs no more of the rows than the sums of products of their features.  These are added up once
for each system; what a model without that system needs is the total of all less its own, so as
many models are fit as there are systems, in a single pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .modeling import LEVELS, LINEAR_CATEGORICAL, LINEAR_NUMERIC, TARGET, error_metrics, require_columns

_SINGULAR = 1e-11  # share of the largest eigenvalue below which a direction counts as undetermined


def _features() -> list[Column]:
    """The linear model's design: intercept, numeric features, then a 0/1 column for each category."""
    flags = [(F.col(c).cast("string") == level).cast("double") for c in LINEAR_CATEGORICAL for level in LEVELS[c]]
    return [F.lit(1.0), *[F.col(c).cast("double") for c in LINEAR_NUMERIC], *flags]


def _solve(upper: np.ndarray, with_target: np.ndarray) -> np.ndarray:
    """Least-squares coefficients from the upper half of the matrix of products; directions that the rows leave open get none."""
    products = np.zeros((len(with_target), len(with_target)))
    products[np.triu_indices(len(with_target))] = upper
    products += np.triu(products, 1).T
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1
    values, axes = np.linalg.eigh(products / np.outer(scale, scale))
    kept = values > _SINGULAR * values[-1]
    return axes[:, kept] @ ((axes[:, kept].T @ (with_target / scale)) / values[kept]) / scale


def unseen_system_metrics(split_rows: DataFrame) -> DataFrame:
    """(system_code, train_systems, rmse, mae, r2, own_rmse) from master rows with their split.

    Each system's test rows are predicted by a model fit on all other systems' training rows;
    ``own_rmse`` is that of a model fit on the system's own.  Systems without demand in their
    training rows are left out everywhere, and a system without others has no row.  Features
    are complete in a master; a null counts as the mean of the system's training rows.
    """
    require_columns(split_rows, ["system_code", "hour", "split", TARGET, *LINEAR_NUMERIC, *LINEAR_CATEGORICAL])
    training = F.when(F.col("split") == "train", F.col(TARGET))
    per_system = Window.partitionBy("system_code")
    rows = split_rows.withColumn("_mean", F.avg(training).over(per_system)).where("_mean > 0")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.avg(F.when(F.col("split") == "train", F.col(c))).over(per_system), F.lit(0.0)) for c in LINEAR_NUMERIC}
    x = _features()
    rows = rows.withColumns(filled).select(
        "system_code", "split", (F.col(TARGET) / F.col("_mean")).alias("actual"), *[F.coalesce(v, F.lit(0.0)).alias(f"x{k}") for k, v in enumerate(x)]
    )
    upper = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = rows.where("split = 'train'").groupBy("system_code").agg(
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in upper]).alias("products"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col("actual")) for i in range(len(x))]).alias("with_target"),
    )
    # One row: how many systems there are, and their sums added up.
    total = sums.agg(
        F.count("*").alias("systems"), *[F.sum(F.col("products")[k]).alias(f"p{k}") for k in range(len(upper))], *[F.sum(F.col("with_target")[k]).alias(f"t{k}") for k in range(len(x))]
    ).first()
    if total.systems < 2:
        sums = sums.limit(0)
    every = np.array([total[f"p{k}"] or 0.0 for k in range(len(upper))]), np.array([total[f"t{k}"] or 0.0 for k in range(len(x))])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [(np.array(p), np.array(t)) for p, t in zip(batch["products"], batch["with_target"], strict=True)]
            yield pd.DataFrame({
                "system_code": batch["system_code"],
                "others": [_solve(every[0] - p, every[1] - t) for p, t in both],
                "own": [_solve(p, t) for p, t in both],
            })

    models = sums.mapInPandas(fit, "system_code string, others array<double>, own array<double>")
    tested = rows.where("split = 'test'").join(models, "system_code")
    by_others, by_own = (sum((F.col(f"x{k}") * F.col(m)[k] for k in range(1, len(x))), F.col(m)[0]) for m in ("others", "own"))
    own = F.sqrt(F.avg(F.pow(F.col("actual") - by_own, 2))).alias("own_rmse")
    found = tested.withColumn("prediction", by_others).groupBy("system_code").agg(*error_metrics(), own)
    return found.select("system_code", F.lit(total.systems - 1).cast("long").alias("train_systems"), "rmse", "mae", "r2", "own_rmse")
