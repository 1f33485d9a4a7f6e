"""Demand models per system: time-ordered split, expanding folds, design matrix, a least
squares baseline and a random forest, their predictions, metrics and importances.

Each system's model sees only that system's hours (at most one year), so fitting is a
set of many small independent problems.  Spark assigns the rows of each (system, fit)
to one group and runs the fit in that group's task (``applyInPandas``): the linear
baseline solves least squares with numpy; the forest is split into fixed chunks of
seeded trees fit as separate groups, whose predictions Spark then averages.  Rows are
replicated once per fit (final fit plus one per fold), a bounded factor.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import SEASONS, TIMES_OF_DAY
from ..models.design import apply_least_squares, encode, fit_encoder, fit_least_squares, transform
from ..models.forest import fit_trees
from ..plans.storage import materialize

TEST_SIZE = 0.2
FOLDS = 5
FOREST_TREES = 300
FOREST_SEED = 42
# Fixed number of tree chunks per forest (independent of cluster size, so results repeat).
FOREST_CHUNKS = 10
# Features of the forest and of the linear baseline.
FOREST_NUMERIC = ["temp", "atemp", "rhum", "wspd", "hour_of_day", "day_of_week", "is_weekend", "holiday", "workingday"]
FOREST_CATEGORICAL = ["season", "time_of_day"]
LINEAR_NUMERIC = ["temp", "hour_of_day", "atemp"]
LINEAR_CATEGORICAL = ["season", "workingday"]
# Sorted category domains of the categorical features.
LEVELS = {"season": sorted(SEASONS), "time_of_day": sorted(TIMES_OF_DAY), "workingday": ["0", "1"]}
TARGET = "total_rentals"
MODEL_NAMES = {"baseline": "baseline_linear_regression", "improved": "improved_random_forest"}


class SplitError(ValueError):
    pass


class MissingColumnsError(ValueError):
    """Raised when a master lacks columns that the models need."""


def require_columns(master: DataFrame, required: list[str]) -> None:
    """One error that lists every required column that ``master`` lacks."""
    missing = [c for c in required if c not in master.columns]
    if missing:
        raise MissingColumnsError(f"The master lacks these columns: {', '.join(missing)}")


def feature_names(numeric: list[str], categorical: list[str]) -> list[str]:
    return [f"num__{c}" for c in numeric] + [f"cat__{c}_{v}" for c in categorical for v in LEVELS[c]]


# Split and folds ------------------------------------------------------------------------

def with_split(master: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Master rows with their 0-based hour position per system and 'train' / 'test'.

    The first floor(n (1 - test_size)) hours of each system train.  Positions come from
    a window per system (one system-year per partition), never a global row number.
    """
    require_columns(master, ["system_code", "hour"])
    per_system = Window.partitionBy("system_code")
    ordered = per_system.orderBy("hour")
    n = F.count(F.lit(1)).over(per_system)
    cut = F.floor(n.cast("double") * F.lit(1.0 - test_size)).cast("long")
    return (
        master.withColumns({"position": (F.row_number().over(ordered) - 1).cast("int"), "_n": n})
        .withColumn("_cut", cut)
        .withColumn("split", F.when(F.col("position") < F.col("_cut"), "train").otherwise("test"))
    )


def require_both_sides(split_rows: DataFrame) -> None:
    """Fail when any system would have no training or no test rows."""
    bad = (
        split_rows.select("system_code", "_n", "_cut")
        .filter((F.col("_cut") <= 0) | (F.col("_cut") >= F.col("_n")))
        .select("system_code")
        .distinct()
        .collect()
    )
    if bad:
        raise SplitError("Chronological split leaves an empty side for: " + ", ".join(r.system_code for r in bad))


def chronological_split(master: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    rows = with_split(master, test_size)
    require_both_sides(rows)
    return rows.select("system_code", "hour", "position", "split")


def _fold_bounds(split_rows: DataFrame, folds: int) -> DataFrame:
    """Per system and fold: training rows end (= test start) and test end positions."""
    n_train = split_rows.filter(F.col("split") == "train").groupBy("system_code").agg(
        F.count(F.lit(1)).alias("n_train")
    )
    size = F.floor(F.col("n_train") / F.lit(folds + 1)).cast("long")
    return (
        n_train.withColumn("size", size)
        .select("system_code", "n_train", "size", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
        .withColumns(
            {
                "test_start": F.col("n_train") - (F.lit(folds) - F.col("fold") + 1) * F.col("size"),
                "test_end": F.col("n_train") - (F.lit(folds) - F.col("fold")) * F.col("size"),
            }
        )
    )


def time_series_folds(split_rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """First and last hour and row count of each fold's training and test rows, per system."""
    bounds = _fold_bounds(split_rows, folds).filter(F.col("size") > 0)
    probes = bounds.select(
        "system_code",
        "fold",
        "test_start",
        "size",
        F.inline(
            F.array(
                F.struct(F.lit("train_first").alias("role"), F.lit(0).cast("long").alias("position")),
                F.struct(F.lit("train_last").alias("role"), (F.col("test_start") - 1).alias("position")),
                F.struct(F.lit("test_first").alias("role"), F.col("test_start").alias("position")),
                F.struct(F.lit("test_last").alias("role"), (F.col("test_end") - 1).alias("position")),
            )
        ),
    )
    hours = split_rows.filter(F.col("split") == "train").select(
        "system_code", F.col("position").cast("long").alias("position"), "hour"
    )
    found = probes.join(hours, ["system_code", "position"], "left")

    def pick(role: str):
        return F.max(F.when(F.col("role") == role, F.col("hour")))

    return found.groupBy("system_code", "fold").agg(
        pick("train_first").alias("train_first_hour"),
        pick("train_last").alias("train_last_hour"),
        F.first("test_start").cast("long").alias("train_rows"),
        pick("test_first").alias("test_first_hour"),
        pick("test_last").alias("test_last_hour"),
        F.first("size").cast("long").alias("test_rows"),
    )


def fit_rows(split_rows: DataFrame, folds: int = FOLDS, with_folds: bool = True) -> DataFrame:
    """Rows of every fit with their role: fit 0 is the final train/test split, fits 1..k the folds."""
    columns = [TARGET, *sorted(set(FOREST_NUMERIC + FOREST_CATEGORICAL + LINEAR_NUMERIC + LINEAR_CATEGORICAL))]
    require_columns(split_rows, columns)
    base = split_rows.select("system_code", "hour", "position", "split", *columns)
    final = base.withColumns({"fit": F.lit(0), "role": F.col("split")})
    if not with_folds:
        return final.drop("split")
    bounds = _fold_bounds(split_rows, folds).select("system_code", "fold", "test_start", "test_end")
    # The fold table is k rows per system: a bounded, small table.
    per_fold = (
        base.filter(F.col("split") == "train")
        .join(bounds, "system_code")
        .filter(F.col("position") < F.col("test_end"))
        .withColumns(
            {
                "fit": F.col("fold").cast("int"),
                "role": F.when(F.col("position") < F.col("test_start"), "train").otherwise("test"),
            }
        )
        .drop("fold", "test_start", "test_end")
    )
    return final.unionByName(per_fold).drop("split")


# Fits -----------------------------------------------------------------------------------

_PRED_SCHEMA = "system_code string, fit int, hour timestamp_ntz, actual bigint, prediction double"


def _linear_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows sorted by hour with workingday as a category label."""
    pdf = pdf.sort_values("hour")
    return pdf.assign(workingday=pdf["workingday"].astype("Int64").astype("string"))


def _fit_linear(frame: pd.DataFrame) -> dict:
    train = frame[(frame["role"] == "train").to_numpy()]
    enc = fit_encoder(train, LINEAR_NUMERIC, LINEAR_CATEGORICAL, LEVELS)
    coef = fit_least_squares(transform(train, enc), train[TARGET].to_numpy(dtype=float))
    return {"encoder": enc, "coef": coef}


def _linear_group(pdf: pd.DataFrame) -> pd.DataFrame:
    frame = _linear_frame(pdf)
    is_train = (frame["role"] == "train").to_numpy()
    model = _fit_linear(frame)
    pred = apply_least_squares(model["coef"], transform(frame[~is_train], model["encoder"]))
    pdf = frame
    test = pdf[~is_train]
    return pd.DataFrame(
        {"system_code": test["system_code"], "fit": test["fit"], "hour": test["hour"],
         "actual": test[TARGET].astype("int64"), "prediction": pred}
    )


def linear_predictions(rows: DataFrame) -> DataFrame:
    """Least-squares baseline fit on each (system, fit)'s training rows, scored on its test rows."""
    keys = ["system_code", "fit"]
    return spread_groups(rows, keys).groupBy(*keys).applyInPandas(_linear_group, _PRED_SCHEMA)


def _forest_design(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    is_train = (pdf["role"] == "train").to_numpy()
    return encode(pdf, is_train, FOREST_NUMERIC, FOREST_CATEGORICAL, LEVELS), is_train


_FIT_SCHEMA = (
    "system_code string, fit int, chunk int, hour timestamp_ntz, actual bigint, prediction double, feature string, importance double"
)


def _forest_chunk_group(n_trees: int, seed: int):
    names = feature_names(FOREST_NUMERIC, FOREST_CATEGORICAL)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        X, is_train = _forest_design(pdf)
        forest = fit_trees(X[is_train], pdf[TARGET].to_numpy(dtype=float)[is_train], n_trees, seed, int(pdf["chunk"].iloc[0]))
        test = pdf[~is_train]
        scored = test[["hour"]].assign(actual=test[TARGET].astype("Int64"), prediction=forest.predict(X[~is_train]))
        weights = pd.DataFrame({"feature": names, "importance": forest.importances})
        return pd.concat([scored, weights], ignore_index=True).assign(**{c: pdf[c].iloc[0] for c in ("system_code", "fit", "chunk")})

    return run


def _chunked(rows: DataFrame, chunks: int) -> DataFrame:
    return rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))


def ordered_mean(order_col: str, value_col: str):
    """Mean of ``value_col`` summed in ``order_col`` order, so the result never depends on
    the order rows reach the aggregate (a plain ``avg`` may differ in the last bit)."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"), F.col(value_col).alias("v"))))
    total = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["v"])
    return total / F.size(items)


def spread_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition rows by their fit group into a fixed number of partitions.

    Fit groups are small in bytes but costly in compute; adaptive execution would
    otherwise coalesce their shuffle into a few partitions and run the fits one after
    another.  An explicit partition count is kept as is, and the following grouping on
    the same keys reuses this partitioning without another shuffle.
    """
    n = max(8, 8 * rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(n, *keys)


def fit_forests(rows: DataFrame, n_trees: int = FOREST_TREES, seed: int = FOREST_SEED, chunks: int = FOREST_CHUNKS) -> DataFrame:
    """Fit each (system, fit) forest once; everything that is reported of it comes from this table.

    A forest grows in ``chunks`` seeded parts, each in a task of its own.  A part returns its
    predictions for the test hours (rows with an hour) and its feature importances (rows with
    a feature).
    """
    keys = ["system_code", "fit", "chunk"]
    return spread_groups(_chunked(rows, chunks), keys).groupBy(*keys).applyInPandas(_forest_chunk_group(n_trees // chunks, seed), _FIT_SCHEMA)


def forest_predictions(forests: DataFrame) -> DataFrame:
    """The mean of the parts' predictions for each test hour of :func:`fit_forests`."""
    return forests.filter(F.col("hour").isNotNull()).groupBy("system_code", "fit", "hour").agg(
        F.first("actual").alias("actual"), ordered_mean("chunk", "prediction").alias("prediction")
    )


def feature_importance(forests: DataFrame) -> DataFrame:
    """Mean over the final forest's trees of each tree's normalized impurity decrease, renormalized to sum 1."""
    parts = forests.filter((F.col("fit") == 0) & F.col("feature").isNotNull())
    summed = parts.groupBy("system_code", "feature").agg(F.sum("importance").alias("s"))
    total = F.sum("s").over(Window.partitionBy("system_code"))
    normalized = summed.withColumn("importance", F.when(total > 0, F.col("s") / total).otherwise(F.lit(0.0)))
    order = Window.partitionBy("system_code").orderBy(F.col("importance").desc(), F.col("feature"))
    return normalized.select(
        "system_code", "feature", "importance", F.row_number().over(order).alias("rank")
    )


def test_predictions(rows: DataFrame, forests: DataFrame) -> DataFrame:
    """Both models' predictions for every test hour of the final split (fit 0)."""
    final = rows.filter(F.col("fit") == 0)
    base = linear_predictions(final).select("system_code", "hour", "actual", F.col("prediction").alias("baseline_prediction"))
    forest = forest_predictions(forests.filter(F.col("fit") == 0)).select(
        "system_code", "hour", F.col("prediction").alias("improved_prediction")
    )
    return base.join(forest, ["system_code", "hour"])


def with_residuals(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {
            "baseline_residual": F.col("actual") - F.col("baseline_prediction"),
            "improved_residual": F.col("actual") - F.col("improved_prediction"),
        }
    )


def forecast_window(predictions: DataFrame, hours: int = 24 * 14) -> DataFrame:
    """The first ``hours`` test predictions per system in time order."""
    order = Window.partitionBy("system_code").orderBy("hour")
    return predictions.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= hours).drop("_r")


def error_metrics() -> list[Column]:
    """rmse, mae and r2 of ``prediction`` against ``actual``; r2 is null when the actual values are constant."""
    err = F.col("actual") - F.col("prediction")
    explained = F.lit(1.0) - F.sum(err * err) / F.var_pop("actual") / F.count(F.lit(1))
    return [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(F.max("actual") > F.min("actual"), explained).alias("r2"),
    ]


def model_metrics(rows: DataFrame, forests: DataFrame) -> DataFrame:
    """Test metrics (fit 0) and the mean and population deviation over folds, per model."""
    linear = linear_predictions(rows).withColumn("model", F.lit(MODEL_NAMES["baseline"]))
    forest = forest_predictions(forests).withColumn("model", F.lit(MODEL_NAMES["improved"]))
    # Stored, since both the test metrics and the folds' come from it.
    per_fit = materialize(linear.unionByName(forest).groupBy("system_code", "model", "fit").agg(*error_metrics()), "fit-metrics")
    test = per_fit.filter(F.col("fit") == 0).drop("fit")
    cv = per_fit.filter(F.col("fit") > 0).groupBy("system_code", "model").agg(
        *[F.avg(m).alias(f"cv_{m}_mean") for m in ["rmse", "mae", "r2"]],
        *[F.stddev_pop(m).alias(f"cv_{m}_std") for m in ["rmse", "mae", "r2"]],
    )
    cols = ["cv_rmse_mean", "cv_rmse_std", "cv_mae_mean", "cv_mae_std", "cv_r2_mean", "cv_r2_std"]
    return test.join(cv, ["system_code", "model"], "left").select("system_code", "model", "rmse", "mae", "r2", *cols)


# Persistence -----------------------------------------------------------------------------

_MODEL_SCHEMA = "system_code string, model string, chunk int, payload binary"


def fit_linear(rows: pd.DataFrame) -> dict:
    """The linear model of one system's rows: its encoder and coefficients."""
    return _fit_linear(_linear_frame(rows))


def _save_linear_group(pdf: pd.DataFrame) -> pd.DataFrame:
    model = fit_linear(pdf)
    return pd.DataFrame({"system_code": [pdf["system_code"].iloc[0]], "model": ["baseline"], "chunk": [0],
                         "payload": [pickle.dumps(model)]})


def _save_forest_group(n_trees: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        train = pdf[(pdf["role"] == "train").to_numpy()]
        enc = fit_encoder(train, FOREST_NUMERIC, FOREST_CATEGORICAL, LEVELS)
        chunk = int(pdf["chunk"].iloc[0])
        forest = fit_trees(transform(train, enc), train[TARGET].to_numpy(dtype=float), n_trees, seed, chunk)
        return pd.DataFrame({"system_code": [pdf["system_code"].iloc[0]], "model": ["improved"], "chunk": [chunk],
                             "payload": [pickle.dumps({"encoder": enc, "forest": forest})]})

    return run


def save_models(
    rows: DataFrame, path: str, n_trees: int = FOREST_TREES, seed: int = FOREST_SEED, chunks: int = FOREST_CHUNKS
) -> None:
    """Fit both models of each system (final split) and write them, with their imputation
    and encoding, as a Parquet table of (system_code, model, chunk, payload) at ``path``.

    Writing again overwrites the earlier copy.
    """
    final = rows.filter(F.col("fit") == 0)
    linear = spread_groups(final, ["system_code"]).groupBy("system_code").applyInPandas(_save_linear_group, _MODEL_SCHEMA)
    forest = spread_groups(_chunked(final, chunks), ["system_code", "chunk"]).groupBy("system_code", "chunk").applyInPandas(
        _save_forest_group(n_trees // chunks, seed), _MODEL_SCHEMA
    )
    linear.unionByName(forest).write.mode("overwrite").parquet(path)


def _score_group(keys, rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    out = {"system_code": [], "model": [], "chunk": [], "hour": [], "actual": [], "prediction": []}
    if rows.empty or models.empty:
        return pd.DataFrame(out)
    payload = pickle.loads(models["payload"].iloc[0])
    kind = models["model"].iloc[0]
    if kind == "baseline":
        frame = _linear_frame(rows)
        pred = apply_least_squares(payload["coef"], transform(frame, payload["encoder"]))
    else:
        frame = rows.sort_values("hour")
        pred = payload["forest"].predict(transform(frame, payload["encoder"]))
    return pd.DataFrame({"system_code": frame["system_code"], "model": kind, "chunk": int(models["chunk"].iloc[0]),
                         "hour": frame["hour"], "actual": frame[TARGET].astype("int64"), "prediction": pred})


def score_saved_models(spark, path: str, rows: DataFrame) -> DataFrame:
    """Reload the saved models and score the test rows of the final split.

    Test rows and model payloads meet by (system_code, model, chunk) in a co-grouped
    pandas function, so each payload is read once per group, never copied per row.  Both
    sides are spread alike, since scoring takes longer than the size of the rows suggests.
    """
    keys = ["system_code", "model", "chunk"]
    models = spread_groups(spark.read.parquet(path), keys)
    test = rows.filter((F.col("fit") == 0) & (F.col("role") == "test"))
    # A separate read of the small model table, so the two sides of the co-group differ.
    chunks = spark.read.parquet(path).groupBy("system_code", "model").agg(F.max("chunk").alias("_m"))
    keyed = test.join(chunks, "system_code").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("_m")))
    ).drop("_m")
    scored = (
        spread_groups(keyed, keys).groupBy(*keys)
        .cogroup(models.groupBy(*keys))
        .applyInPandas(
            _score_group, "system_code string, model string, chunk int, hour timestamp_ntz, actual bigint, prediction double"
        )
    )
    per_model = scored.groupBy("system_code", "model", "hour").agg(
        F.first("actual").alias("actual"), ordered_mean("chunk", "prediction").alias("prediction")
    )
    return per_model.groupBy("system_code", "hour").agg(
        F.first("actual").alias("actual"),
        F.max(F.when(F.col("model") == "baseline", F.col("prediction"))).alias("baseline_prediction"),
        F.max(F.when(F.col("model") == "improved", F.col("prediction"))).alias("improved_prediction"),
    )


def forest_design_matrix(split_rows: DataFrame) -> DataFrame:
    """The forest's features per system-hour with imputation and encoding from training rows.

    Medians and category sets are per-system aggregates over training rows, joined back
    by system (one row per system), so this stays a Spark job over the whole table.
    """
    train = split_rows.filter(F.col("split") == "train")
    stats = train.groupBy("system_code").agg(
        *[F.median(F.col(c).cast("double")).alias(f"med__{c}") for c in FOREST_NUMERIC],
        *[F.mode(c, True).alias(f"mode__{c}") for c in FOREST_CATEGORICAL],
        *[F.collect_set(c).alias(f"seen__{c}") for c in FOREST_CATEGORICAL],
    )
    joined = split_rows.join(stats, "system_code")
    cols = [
        F.coalesce(F.col(c).cast("double"), F.col(f"med__{c}"), F.lit(0.0)).alias(f"num__{c}") for c in FOREST_NUMERIC
    ]
    for c in FOREST_CATEGORICAL:
        v = F.coalesce(F.col(c), F.col(f"mode__{c}"))
        for level in LEVELS[c]:
            hit = (v == F.lit(level)) & F.array_contains(F.col(f"seen__{c}"), F.lit(level))
            cols.append(F.when(hit, 1.0).otherwise(0.0).alias(f"cat__{c}_{level}"))
    return joined.select("system_code", "hour", *cols)
